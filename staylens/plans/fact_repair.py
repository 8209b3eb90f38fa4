"""Splitting the gold fact table into sound rows and a quarantine, by rules that apply in order.

``repeat``: rows with one fact id are copies, and one stays.  ``orphan``: a key points to nothing in its dimension; a null
key is no fault.  ``same_month``: of a property's facts in one month the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.plans.validation import FOREIGN_KEYS, orphan_keys
from staylens.session import materialize
from staylens.sources import sinks

RULES = ("repeat", "orphan", "same_month")


def judged_facts(t) -> DataFrame:
    """Each fact once, with its number of ``copies`` and the ``reason`` why it goes, if it does."""
    facts = t.fact_ocorrencias
    columns = facts.columns
    once = facts.groupBy("srk_fact_id").agg(F.any_value(F.struct(*columns)).alias("row"), F.count("*").alias("copies")).select("row.*", "copies")
    once = materialize(once.withColumn("orphan", F.lit(False)), "facts-once")
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == "fact_ocorrencias":
            # keys are counted first, so a host with many facts is one key; those that point to nothing are few
            keys = once.select(column).distinct()
            gone = orphan_keys(keys, t.table(parent), column, parent_column).withColumn("_gone", F.lit(True))
            once = once.join(gone, column, "left").withColumn("orphan", F.col("orphan") | F.col("_gone").isNotNull()).drop("_gone")
    # a fact without a property has no month to share; its own id keeps such facts from meeting in one task
    alone = F.when(F.col("orphan") | F.col("srk_property_id").isNull(), F.col("srk_fact_id"))
    place = F.row_number().over(Window.partitionBy("srk_property_id", "ano", "mes", alone).orderBy("srk_fact_id"))
    reason = F.when(F.col("orphan"), "orphan").when(place > 1, "same_month")
    return materialize(once.select(*columns, "copies", reason.alias("reason")), "judged-facts")


def repair_facts(t) -> dict[str, DataFrame]:
    """The repaired ``fact_ocorrencias``, ``fact_quarantine`` with every removed row and its ``reason``, and
    ``fact_repairs`` with the number of rows that each rule removed."""
    judged = judged_facts(t)
    columns = t.fact_ocorrencias.columns
    copies = judged.where("copies > 1").withColumn("_copy", F.explode(F.sequence(F.lit(2).cast("long"), "copies")))
    removed = judged.where("reason is not null").select(*columns, "reason").union(copies.select(*columns, F.lit("repeat")))
    counts = judged.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeat"), *(F.count_if(F.col("reason") == r).alias(r) for r in RULES[1:]))
    return {"fact_ocorrencias": judged.where("reason is null").select(*columns), "fact_quarantine": removed,
            "fact_repairs": counts.unpivot([], list(RULES), "reason", "rows_removed")}


def publish_repaired_facts(t, database: str, root: str) -> dict[str, str]:
    """Write the three tables of ``repair_facts`` and show them in ``database``."""
    return sinks.publish_layer(t.spark, database, root, repair_facts(t), reset=False)


GOLD_FACT_REPAIR_SQL = """
WITH once AS (SELECT DISTINCT ON (srk_fact_id) * FROM fact_ocorrencias),
linked AS (SELECT * FROM once WHERE (srk_host_id IS NULL OR srk_host_id IN (SELECT srk_host_id FROM dim_hosts))
           AND (srk_property_id IS NULL OR srk_property_id IN (SELECT srk_property_id FROM dim_properties))
           AND (srk_location_id IS NULL OR srk_location_id IN (SELECT srk_location_id FROM dim_locations))
           AND (srk_review_id IS NULL OR srk_review_id IN (SELECT srk_review_id FROM dim_reviews)))
SELECT * FROM linked QUALIFY row_number() OVER (PARTITION BY srk_property_id, ano, mes ORDER BY srk_fact_id) = 1"""
