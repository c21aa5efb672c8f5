"""Quality rules on words and lines, and on lines that a host repeats across its documents.

Headers, footers and notices occur in many documents of one host. Lines are
normalised and hashed, the distinct documents that hold each line are counted
per host, lines above a share of the host's documents are taken out, and a
document with too little left is rejected.

Copies of one document must not make its own lines look like boilerplate, so
documents of a host with the same text count once. Any difference makes another
document: pages that share a long menu often differ in a single line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import document_key, list_column, stored, text_values

SYMBOLS = "#*$%&|<>"
ASCII_SPACES = " \t\n\v\f\r"
REPEAT_WINDOW = 8

#: A line is frequent in a host from this many documents on, and above this share of the host's documents.
LEAST_DOCUMENTS, LARGEST_SHARE = 5, 0.01
#: A document is depleted if less than this share of its words is left without frequent lines.
LEAST_LEFT = 0.3


def repeated_words(words: list, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more, the first included.

    ``window`` must be a power of two: runs are numbered by doubling their length.
    """
    if len(words) <= window:
        return 0
    numbers: dict = {}
    runs = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    length = 1
    while length < window:
        pairs = runs[:-length] * (len(words) + 1) + runs[length:]
        runs = np.unique(pairs, return_inverse=True)[1]
        length *= 2
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    if not len(starts):
        return 0
    gaps = np.diff(starts)
    return int(np.minimum(gaps, window).sum()) + window


def line_hashes(text: str) -> tuple[list[int], list[int]]:
    """For each distinct normalised line: its hash and its words over all occurrences."""
    words: dict[int, int] = {}
    for line in text.split("\n"):
        parts = line.lower().split()
        if parts:
            digest = xxhash.xxh3_64_intdigest(" ".join(parts).encode()) >> 1
            words[digest] = words.get(digest, 0) + len(parts)
    return list(words), list(words.values())


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``_lines`` and ``_text_hash``.

    Words are separated by ASCII white space. A null text counts as empty, for
    which all are zero. The last two are for :func:`frequent_lines`.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    line_type = "array<struct<line:bigint,words:bigint>>"

    @F.arrow_udf(f"struct<{','.join(f'{c}:bigint' for c in counts)},_lines:{line_type}>")
    def measure(texts: pa.Array) -> pa.Array:
        rows, lines, lengths = [], ([], []), []
        for text in text_values(texts):
            words = text.encode().split()
            with_words = [line for line in text.split("\n") if line.strip(ASCII_SPACES)]
            rows.append(
                (
                    len(words),
                    len(text) - sum(map(text.count, ASCII_SPACES)),
                    sum(map(text.count, SYMBOLS)),
                    len(with_words) - len(set(with_words)),
                    repeated_words(words),
                )
            )
            found = line_hashes(text)
            for column, values in zip(lines, found):
                column += values
            lengths.append(len(found[0]))
        flat = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in lines], ["line", "words"])
        columns = [pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(counts)
        return pa.StructArray.from_arrays([*columns, list_column(flat, lengths, flat.type)], [*counts, "_lines"])

    text_hash = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    measured = docs.withColumns({"_measures": measure(F.col(text_column)), "_text_hash": text_hash})
    return measured.withColumns({c: F.col(f"_measures.{c}") for c in (*counts, "_lines")}).drop("_measures")


def frequent_lines(measured: DataFrame, host_column: str, least: int, share: float) -> DataFrame:
    """``host`` and ``line`` of lines held by ``least`` or more documents and over ``share`` of the host's.

    Documents of a host with the same text are one, as holders of a line and in the host's size.
    """
    rows = measured.select(F.col(host_column).alias("host"), "_text_hash", F.col("_lines.line").alias("lines"))
    texts = rows.groupBy("host", "_text_hash").agg(F.first("lines").alias("lines"))
    sizes = texts.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    held = texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line")
    held = held.agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= least)
    same_host = held["host"].eqNullSafe(sizes["host"])
    return held.join(sizes, same_host).where(F.col("holders") > share * F.col("documents")).select(held["host"], "line")


def line_frequency_verdicts(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    largest_share: float = LARGEST_SHARE,
    least_left: float = LEAST_LEFT,
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Each row without its text, with its measures, ``words_left``, ``frequent``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated runs.
    ``kept``: the base rules hold and at least ``least_left`` of the words lie
    outside the host's frequent lines. ``frequent`` has the hashes of the
    document's frequent lines. Rows with a null host form one host. Null and
    empty texts fail. Repeated rows each give a row.
    """
    # the other columns travel in one, so that their names can't clash with those used here
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    rows = docs.select(others.alias("others"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    measured = stored(text_measures(rows).drop("text"))
    frequent = frequent_lines(measured, "host", least_documents, largest_share).withColumnsRenamed(
        {"host": "_host", "line": "_line"}
    )
    rows = measured.withColumn("_row", F.monotonically_increasing_id())
    lines = rows.select("_row", "host", F.inline("_lines"))
    same = F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line"))
    # the few documents' lines that are frequent are summed before they meet the rows again
    removed = lines.join(frequent, same).groupBy("_row")
    removed = removed.agg(F.sum("words").alias("_removed"), F.collect_list("line").alias("frequent"))
    verdicts = rows.join(removed, "_row", "left")
    words_left = F.col("n_words") - F.coalesce("_removed", F.lit(0))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdicts = verdicts.withColumns({"words_left": words_left, "base_failed": failed})
    verdicts = verdicts.withColumn("kept", ~failed & (words_left >= least_left * F.col("n_words")))
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "words_left", "frequent"]
    columns = [
        F.col(f"others.`{c}`") for c in docs.columns if c not in (text_column, *new, "base_failed", "kept")
    ]
    return verdicts.select(*columns, *new, "base_failed", "kept")


def without_lines(text_column: str, line_hashes_column: str):
    """The text without the lines whose normalised form has one of the given hashes."""

    @F.arrow_udf("string")
    def drop(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        out = []
        for text, unwanted in zip(texts.to_pylist(), hashes.to_pylist()):
            if text and unwanted:
                unwanted = set(unwanted)
                lines = [(line, " ".join(line.lower().split()).encode()) for line in text.split("\n")]
                text = "\n".join(x for x, y in lines if not y or xxhash.xxh3_64_intdigest(y) >> 1 not in unwanted)
            out.append(text)
        return pa.array(out, pa.string())

    return drop(F.col(text_column), F.col(line_hashes_column))


def apply_line_frequency_rules(
    docs: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the host's frequent lines taken out of their texts.

    See :func:`line_frequency_verdicts` for the rules.
    """
    host, text = F.col(f"`{host_column}`").alias("host"), F.col(f"`{text_column}`").alias("text")
    key = F.struct(host, document_key(id_column, text_column).alias("document")).alias("key")
    verdicts = line_frequency_verdicts(docs.select(key, host, text), host_column="host")
    kept = verdicts.where("kept").select("key", "frequent").dropDuplicates(["key"])
    joined = docs.select(F.struct("*").alias("row"), key).join(kept, "key")
    joined = joined.select("row", without_lines(f"row.`{text_column}`", "frequent").alias("left"))
    return joined.select(*[F.col("left" if c == text_column else f"row.`{c}`").alias(c) for c in docs.columns])
