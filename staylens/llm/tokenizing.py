"""Encoding Arrow batches of whole texts with a ``tokenizers`` file.

Words repeat, so each batch is cut into pieces that the tokenizer can never join, every distinct piece is encoded
once, and the ids are put together again.  A cut lies before white space or ASCII punctuation that follows a letter,
digit or sign; byte-level tokenizers and those that split at white space start a new pre-token there.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Encoded pieces that a Python worker remembers; past this it keeps those that came again, which costs time and never changes ids.
REMEMBERED_PIECES = 400_000
#: Bytes of text that are encoded together.
BATCH_BYTES = 4 << 20

_WHITE = np.isin(np.arange(256), [9, 10, 13, 32])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))
_SIGN = np.isin(np.arange(256), range(33, 127))
# a space, then ASCII letters and two-byte letters of Latin script
_SPACED_WORD = re.compile(rb" (?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+").fullmatch


class Encoder:
    """Ids of a tokenizer file's vocabulary for whole texts, without special tokens."""

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        zero = self.tokenizer.encode(" 0", add_special_tokens=False).ids
        self.zero = zero[0] if len(zero) == 1 else None
        self.known: dict[bytes, bytes] = {}
        self.again: set[bytes] = set()  # those of them that later texts held too

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and how many each text has; null counts as empty."""
        texts = pa.array(texts, pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
        ends = offsets - offsets[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        cut = _cuts(data)
        cut[ends[:-1][np.diff(ends) > 0]] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        found = self._lookup(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, starts = np.frombuffer(b"".join(found), np.uint32), np.cumsum(sizes) - sizes
        code = pieces.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[code]
        totals = np.append(0, np.cumsum(lengths))
        where = np.repeat(starts[code] - totals[:-1], lengths) + np.arange(totals[-1])
        return ids[where], np.diff(totals[np.searchsorted(cuts, ends)])

    def _lookup(self, pieces: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {p: ids for p, ids in self.known.items() if p in self.again}
            self.again = set()
        known = self.known.keys()
        new = [p for p in pieces if p not in known]
        if len(new) < len(pieces):
            self.again.update(known & pieces)
        words, others = [], []
        for p in new:
            (words if _SPACED_WORD(p) else others).append(p)
        for i in range(0, len(words), 10_000):
            self._learn_words(words[i: i + 10_000])
        for i in range(0, len(others), 10_000):
            self._learn(others[i: i + 10_000])
        return [self.known[p] for p in pieces]

    def _learn(self, pieces: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        self.known.update((p, np.array(e.ids, np.uint32).tobytes()) for p, e in zip(pieces, encoded))

    def _learn_words(self, words: list[bytes]) -> None:
        """Encodes words a hundred at a time, each followed by a zero.  A new pre-token starts at every space between them,
        and the words hold no digits, so the zeros' id shows where each word ends."""
        texts = [(b" 0".join(words[i: i + 100]) + b" 0").decode() for i in range(0, len(words), 100)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.zero) if self.zero is not None else []
        if len(ends) != len(words):  # this tokenizer takes zeros apart, or makes some of other characters
            return self._learn(words)
        data, starts = ids.tobytes(), [0, *(4 * ends + 4).tolist()]
        self.known.update((p, data[a: b]) for p, a, b in zip(words, starts, (4 * ends).tolist()))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Marks the UTF-8 bytes at which a new pre-token is sure to start; the first is left unmarked."""
    before, now = data[:-1], data[1:]
    # a two-byte letter ends in a byte over 127 whose leading byte is at least 0xC3; no white space looks like that
    accented = np.append(False, (data >= 0xC3) & (data <= 0xDF))[: len(before)] & (before >= 128)
    return np.append(False, (_WHITE[now] & (_SIGN[before] | accented)) | (_MARK[now] & _LETTER[before]))


@lru_cache(maxsize=2)
def encoder(file: str) -> Encoder:
    """One encoder per Python worker, which keeps what it remembers from task to task."""
    return Encoder(file)


def encoded_documents(batches: Iterator[pa.RecordBatch], file: str, end: int, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches of about ``BATCH_BYTES`` with the ids of each row's text, closed by the id ``end``."""
    encode = encoder(file).encode
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1):
            if len(part):
                rows = batch.slice(part[0], len(part))
                ids, counts = encode(rows[text])
                yield rows, [np.append(x, np.uint32(end)) for x in np.split(ids, np.cumsum(counts)[:-1])]


def crc(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
