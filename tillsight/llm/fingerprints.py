"""SimHash fingerprints: 64 bits that differ little between texts with mostly the same shingles."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from tillsight.llm.texts import text_values


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    ASCII letters are lower-cased, words are separated by ASCII white space, and
    each run of ``shingle_words`` words is hashed, repeats included. A bit is set
    if it is set in more than half of the hashes. A text with fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    n = max(1, len(words) - shingle_words + 1)
    ends = starts[min(shingle_words, len(words)) :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts[:n], ends)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def simhash_column(text_column: str, shingle_words: int):
    """A column with the fingerprint of each text; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text, shingle_words) for text in text_values(texts)], pa.int64())

    return fingerprint(F.col(text_column))
