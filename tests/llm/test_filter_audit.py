"""The filter audit against a plain Python version that runs the filters in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from staylens.llm import filter_audit

DOCS = "doc_id long, text string, lang string, row string, part string"


def audit(spark, rows, labels):
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS)
    labels = spark.createDataFrame(labels, "doc_id long, good boolean, toxic boolean")
    filters = dict(zip("ABCD", filter_audit.text_failures(F.col("text"), min_words=5)))
    return filter_audit.audit(docs, filters, F.col("lang"), labels, copies="E")


def failures(text: str, is_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [len(words) < 5, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), is_copy]
    return "".join(letter for letter, failed in zip("ABCDE", tests) if failed)


def in_every_order(rows, good, toxic):
    oldest = {}
    for i, text, _ in rows:
        oldest[text or ""] = min(oldest.get(text or "", (2,)), (i is not None, i or 0))
    failing = [(lang or "", failures(text or "", (i is not None, i or 0) > oldest[text or ""]), i in good, i in toxic) for i, text, lang in rows]
    shapley, found = Counter(), {}
    for part in {r[0] for r in failing}:
        for order in permutations("ABCDE"):
            left, gone = [r for r in failing if r[0] == part], []
            for step, letter in enumerate(order, 1):
                removed = [r for r in left if letter in r[1]]
                redundant = sum(letter in r[1] for r in gone)
                alone = sum(r[1] == letter for r in failing if r[0] == part)
                left, gone = [r for r in left if letter not in r[1]], gone + removed
                shapley[part, letter] += len(removed)
                found[part, "".join(order), step] = [len(left), len(removed), redundant, alone, sum(r[2] for r in removed), sum(r[3] for r in removed)]
    return {(part, order, step): (*counts, shapley[part, order[step - 1]]) for (part, order, step), counts in found.items()}


def test_equals_running_the_filters_in_every_order(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["one", "two", "Three", "FOUR", "5 %", "six", "seven", "eight"], k=rng.randint(1, 12))) for _ in range(60)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr"])) for i in range(200)]
    rows += [(None, None, None), (None, "", "en"), (7, texts[0], "fr"), (7, texts[0], "fr"), (500, "word " * 20_000, "en")]
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(150)] + [(3, False, True), (None, True, True), (4, None, None)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit(spark, rows, labels).collect()}
    assert got == in_every_order(rows, {i for i, g, _ in labels if g and i is not None}, {i for i, _, t in labels if t and i is not None})


def test_empty_table(spark):
    assert audit(spark, [], [(1, True, False)]).isEmpty()
