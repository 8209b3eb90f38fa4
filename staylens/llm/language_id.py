"""Language identification with interpolated Kneser-Ney models of characters.

One model per language is learned from a bounded sample of labelled documents.  Words are read with a space on either
side, so a word's probability doesn't depend on its neighbours and each distinct word of a batch is scored once.
The models share sorted arrays of n-gram hashes; a row holds the n-gram's probability in every language.  A text gets
the language with the lowest cross-entropy per character.  It is rejected if that entropy is higher than nearly all of
the language's own sample documents have, or if it has no letter.

Odd input: null text, and text without a letter, is ``und`` with score 0; null labels are not learned from; without
any labelled text every document is ``und``; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.skew import join_groups
from staylens.session import materialize

ORDER = 4
UNKNOWN = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")  # letters, and number signs such as ½ and ²
_MIX = np.uint64(0x9E3779B97F4A7C15)


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text))


def _padded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased words, each after ``ORDER - 1`` spaces and before one, and each word's length."""
    text = "".join(" " * (ORDER - 1) + w + " " for w in words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), np.fromiter(map(len, words), np.int64, len(words))


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order from 1 the hash of the n-gram that ends at each scored character, and each character's word."""
    codes, sizes = _padded(words)
    word = np.repeat(np.arange(len(words)), sizes + 1)
    ends = np.arange(len(word)) + (word + 1) * (ORDER - 1)
    hashes, value = [], np.zeros(len(word), np.uint64)
    for n in range(ORDER):  # the newest character goes in first, so a hash of n + 1 extends that of n
        value = (value ^ codes[ends - n] + np.uint64(n + 1)) * _MIX
        value ^= value >> np.uint64(29)
        hashes.append(value)
    return hashes, word


def _contexts(words: list[str]) -> list[np.ndarray]:
    """For each order from 2 the hash of the characters before each scored character."""
    codes, sizes = _padded(words)
    word = np.repeat(np.arange(len(words)), sizes + 1)
    ends = np.arange(len(word)) + (word + 1) * (ORDER - 1)
    hashes, value = [], np.full(len(word), 77, np.uint64)
    for n in range(1, ORDER):
        value = (value ^ codes[ends - n] + np.uint64(n + 1)) * _MIX
        value ^= value >> np.uint64(29)
        hashes.append(value)
    return hashes


@dataclass
class CharacterModels:
    """``grams[n]`` are sorted hashes with a row of log2 probabilities in ``scores[n]``; ``contexts`` and ``backoffs``
    hold the log2 weights with which an unseen n-gram falls back to the next shorter one."""

    languages: list[str]
    grams: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    worst: np.ndarray | None = None

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word."""
        hashes, word = _grams(words)
        contexts = _contexts(words)
        bits, open_ = np.zeros((len(word), len(self.languages)), np.float32), np.arange(len(word))
        for n in range(ORDER - 1, -1, -1):
            at, found = _find(self.grams[n], hashes[n][open_])
            bits[open_[found]] -= self.scores[n][at[found]]
            open_ = open_[~found]
            if n and len(open_):
                at, found = _find(self.contexts[n - 1], contexts[n - 1][open_])
                bits[open_[found]] -= self.backoffs[n - 1][at[found]]
        bits[open_] += 20.0  # a character that no language has
        starts = np.searchsorted(word, np.arange(len(words)))
        return np.add.reduceat(bits, starts, axis=0) if len(words) else np.zeros((0, len(self.languages)), np.float32)

    def entropies(self, texts: pa.Array) -> np.ndarray:
        """Bits per character of each text in each language; infinite for texts without a word."""
        words = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
        flat = words.flatten().dictionary_encode()
        names = [w.strip() for w in flat.dictionary.to_pylist()]
        sizes = np.array([len(w) + 1 for w in names], np.float32)
        table = np.column_stack([self.word_bits(names), sizes])[flat.indices.to_numpy(zero_copy_only=False)]
        table = np.vstack([table.astype(np.float64), np.zeros(len(self.languages) + 1)])
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        total = np.add.reduceat(table, offsets[:-1], axis=0)
        total[offsets[:-1] == offsets[1:]] = 0
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(total[:, -1:] > 0, total[:, :-1] / total[:, -1:], np.inf)


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def learn(samples: list[tuple[str, str]], discount: float = 0.75, rejected: float = 0.001) -> CharacterModels:
    """Models from pairs of text and language.  ``rejected`` is the share of the sample that rejection may hit."""
    texts = defaultdict(list)
    for text, language in samples:
        texts[language].append(text)
    languages = sorted(texts)
    tables, contexts = [[] for _ in range(ORDER)], [[] for _ in range(ORDER - 1)]
    for language in languages:
        words = [w for text in texts[language] for w in text.lower().split()]
        hashes, before = _grams(words)[0], _contexts(words)
        distinct, first, counts = zip(*(np.unique(h, return_index=True, return_counts=True) for h in hashes))
        probability = None
        for n in range(ORDER):
            # the highest order counts occurrences, the others how many different characters precede the n-gram
            weight = counts[n] if n == ORDER - 1 else np.bincount(np.searchsorted(distinct[n], hashes[n][first[n + 1]]), minlength=len(distinct[n]))
            if n == 0:
                probability = (weight + 0.1) / (weight.sum() + 0.1 * (len(weight) + 1000))
            else:
                context, which = np.unique(before[n - 1][first[n]], return_inverse=True)
                total, kinds = np.bincount(which, weight), np.bincount(which)
                backoff = discount * kinds / total
                shorter = np.searchsorted(distinct[n - 1], hashes[n - 1][first[n]])
                probability = np.maximum(weight - discount, 0) / total[which] + backoff[which] * probability[shorter]
                contexts[n - 1].append((context, np.log2(backoff)))
            tables[n].append((distinct[n], np.log2(probability)))

    def merged(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([k for k, _ in parts]))
        values = np.full((len(keys), len(parts)), missing, np.float32)
        for column, (k, v) in enumerate(parts):
            values[np.searchsorted(keys, k), column] = v
        return keys, values

    weights = [merged(x, 0.0) for x in contexts]
    scores = [merged(tables[0], -14.0)]
    models = CharacterModels(languages, [scores[0][0]], [scores[0][1]], [k for k, _ in weights], [v for _, v in weights])
    for n in range(1, ORDER):
        keys, values = merged(tables[n], np.nan)
        _fill_missing(models, samples, n, keys, values)
        models.grams.append(keys)
        models.scores.append(values)
    bits = models.entropies(pa.array([text for text, _ in samples]))
    own = np.array([languages.index(language) for _, language in samples])
    models.worst = np.array([np.quantile(bits[own == i, i], 1 - rejected) for i in range(len(languages))])
    return models


def _fill_missing(models: CharacterModels, samples: list[tuple[str, str]], n: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Give each n-gram that a language lacks its fallback: the context's weight times the shorter n-gram."""
    words = sorted({w for text, _ in samples for w in text.lower().split()})
    hashes, contexts = _grams(words)[0], _contexts(words)
    _, first = np.unique(hashes[n], return_index=True)
    shorter = models.scores[n - 1][np.searchsorted(models.grams[n - 1], hashes[n - 1][first])]
    weight = models.backoffs[n - 1][np.searchsorted(models.contexts[n - 1], contexts[n - 1][first])]
    np.copyto(values, shorter + weight, where=np.isnan(values))


def sample_documents(docs: DataFrame, per_language: int, seed: int = 1) -> list[tuple[str, str]]:
    """About ``per_language`` different labelled texts of each language, chosen by hash; rare languages give all they have."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = materialize(labelled.groupBy("lang").agg(F.count("*").alias("_n"), F.approx_count_distinct(F.xxhash64("text")).alias("_texts")), "languages")
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    chosen = (F.col("_n") <= per_language) | (draw * F.col("_texts") < per_language)
    rows = join_groups(labelled, counts, "lang", "_n").where(chosen).select("text", "lang").distinct().collect()
    return sorted((r["text"], r["lang"]) for r in rows)


def identify(docs: DataFrame, training: Column, per_language: int = 300) -> DataFrame:
    """One row for each document: ``doc_id``, ``lang_pred``, ``score`` (0 to 1: how sure the choice is) and
    ``rejected``.  Only rows where ``training`` holds are learned from; predictions read the text alone."""
    samples = sample_documents(docs.where(training), per_language)
    models = docs.sparkSession.sparkContext.broadcast(learn(samples) if samples else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = models.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                known = np.array([has_letter(t or "") for t in rows["text"].to_pylist()]) & (m is not None)
                names, score, rejected = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows)), ~known
                if known.any():
                    bits = m.entropies(rows["text"].filter(pa.array(known)))
                    best = bits.argmin(axis=1)
                    lowest = bits.min(axis=1)
                    names[known] = np.array(m.languages, object)[best]
                    score[known] = 1 / np.exp2(lowest[:, None] - bits).sum(axis=1)
                    rejected[known] = lowest > m.worst[best]
                yield pa.record_batch({"doc_id": rows["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": score, "rejected": rejected})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")
