"""The corpus operators as queries over the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import chat_format, class_model, conversation_repair, exact_dedup, filter_audit, language_id, license_scan, near_dedup, quality_rules, sequence_packing, source_mixing, token_codes
from staylens.llm.turns import digests
from staylens.session import materialize, scratch_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: simple counts, histogram distances from its language, and whether it is kept."""
    return quality_rules.quality_report(_documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document with the same text that stays (the one with the largest id) and the group's size."""
    return exact_dedup.exact_copies(_documents(spark, folder), keep_last=True)


def license_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: license phrases, where they stand, and the licenses that they name."""
    return license_scan.scan_licenses(_documents(spark, folder))


#: Target weights among siblings for a mixed corpus: English half of each domain, the other languages a sixth each.
LANGUAGE_WEIGHTS = {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0}


def mixing_path() -> dict[str, Column]:
    """The tree of a mixed corpus: short or long form, language, source."""
    form = F.when(F.col("n_chars") < 2000, "short").otherwise("long")
    return {"domain": form, "language": F.col("lang"), "origin": F.col("source")}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix with half of the corpus's tokens, at most two epochs, and how often each is used."""
    taken = source_mixing.mix(_documents(spark, folder), mixing_path(), LANGUAGE_WEIGHTS, share=0.5, epochs=2)
    return taken.select("_row.doc_id", "domain", "language", "origin", "tokens", "budget", "copies")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token files with random access, and report what the files hold per document."""
    path = scratch_path(spark, "tokens")
    token_codes.write_tokens(_documents(spark, folder), path, _tokenizer("byte_bpe_50k.json"), end=2)
    return token_codes.read_tokens(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all texts into training sequences of 2,048 tokens."""
    return pack_tokens(_documents(spark, folder))


def pack_tokens(docs: DataFrame) -> DataFrame:
    return sequence_packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end=0, capacity=2048)


def _fold(n: int) -> Column:
    """A document's fold of ``n``, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    found = language_id.identify(_documents(spark, folder), training=_fold(4) != 2)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by word counts and by word classes, learned from four of five folds."""
    found = class_model.score(_documents(spark, folder), training=_fold(5) != 1)
    return found.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near duplicates (five-word shingles, similarity 0.8 or more)."""
    return near_dedup.near_duplicates(_documents(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, order of five filters and step: documents kept, removed and lost to earlier filters.

    The filters: A under 100 words, B under 80 % distinct words, C over 10 % capitals, D odd symbols, E older copies."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    filters = dict(zip("ABCD", filter_audit.text_failures(F.col("text"))))
    return filter_audit.audit(docs, filters, F.col("lang"), labels, copies="E")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each of ``conversations``: missing turns, faults, the cheapest repair of its ``turns``, and a digest of the
    repaired turns as ``role:text`` lines."""
    report, repaired = conversation_repair.repair(turns)
    numbers = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"))
    lines = repaired.select("conv_id", "block", "at", F.concat_ws(":", "role", "text").alias("repaired"))
    found = digests(lines, ["block", "at"], ["repaired"], between="\n").select("conv_id", "repaired_sha256")
    rows = conversations.join(numbers, "conv_id", "left").join(report, "conv_id", "left").join(found, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return rows.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text as chats, write them, and report what the written chats hold: turns, their
    digest, and the length and digest of what is learned from them."""
    content = chat_format.text_part(F.coalesce("text", F.lit("")))
    chats = materialize(chat_format.format_chats(turns.select("conv_id", "turn", "role", content.alias("content"))), "chats")
    said = chat_format.read_turns(chats).select("conv_id", "block", "at", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turns"), F.lit(None).cast("string").alias("loss"))
    learned = chat_format.read_learned(chats).select("conv_id", "block", "at", F.lit(None).cast("string").alias("turns"), F.col("text").alias("loss"))
    found = digests(said.union(learned), ["block", "at"], ["turns", "loss"])
    ends = F.regexp_count("chat", F.lit(chat_format.END.replace("|", r"\|")))
    sizes = chats.groupBy("conv_id").agg(F.sum(ends).cast("long").alias("n_turns"), F.sum(F.char_length("chat")).alias("formatted_chars"))
    return sizes.join(found, "conv_id").select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
