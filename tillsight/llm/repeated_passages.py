"""Removal of passages that occur more than once in a corpus.

Texts are cut into units (lines, the sentences in them, and parts of long
sentences), each unit is normalised and hashed, and digests are grouped over the
whole corpus. Long sentences are cut where their words say so, not at fixed
places, so a passage is cut alike wherever it starts and ends: of any repeated
passage at most ``LONGEST_PART`` words at either end are missed. The unit
of the first-ranked document stays; later ones are removed where they form a
passage, that is where neighbouring repeated units together have enough words.
Chance repeats of short sentences therefore stay.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import document_key, list_column, stored, text_values

#: A unit ends at a line break, after a full stop, and before a capital that follows a space.
UNIT_BREAK = re.compile(r"\n|(?<=[.!?]) | (?=[A-ZÀ-ÖØ-Þ])")
_MARKS = " \t\r.,;:!?\"'()|*#$%&"
_WORD = re.compile(r"\S+")

#: Sentences with more words are cut into parts of so many words at most.
LONGEST_PART = 14
#: A part is compared together with its neighbours up to so many words, as two or three words recur by chance.
LEAST_COMPARED = 8


def part_ends(words: list[str]) -> list[int]:
    """Where the parts of a sentence end: after the word with the smallest hash of each ``LONGEST_PART`` in a row."""
    hashes = [xxhash.xxh32_intdigest(word.strip(_MARKS)) for word in words]
    ends, smallest = [], -1
    for last in range(LONGEST_PART - 1, len(words)):
        first = last - LONGEST_PART + 1
        if smallest < first:
            # the last one of equal hashes, so that the choice depends on these words alone
            smallest = min(range(last, first - 1, -1), key=hashes.__getitem__)
        elif hashes[last] <= hashes[smallest]:
            smallest = last
        if not ends or ends[-1] != smallest + 1:
            ends.append(smallest + 1)
    return ends if ends and ends[-1] == len(words) else [*ends, len(words)]


def units_of(text: str) -> list[tuple[int, int, str]]:
    """First character, end and compared form of each unit; together they cover the text."""
    edges = [0, *(match.end() for match in UNIT_BREAK.finditer(text))]
    if edges[-1] < len(text):
        edges.append(len(text))
    units = []
    for a, b in zip(edges, edges[1:]):
        words = text[a:b].lower().split()
        if len(words) <= LONGEST_PART:
            units.append((a, b, " ".join(words).strip(_MARKS)))
            continue
        places = [match.start() for match in _WORD.finditer(text, a, b)]
        first = 0
        for end in part_ends(words):
            compared = " ".join(words[max(0, min(first, end - LEAST_COMPARED)) : end])
            if end < LEAST_COMPARED:
                # the line break keeps apart the parts that are filled up to the same words
                compared += "\n" + " ".join(words[end:LEAST_COMPARED])
            until = places[end] if end < len(words) else b
            units.append((places[first] if first else a, until, compared.strip(_MARKS)))
            first = end
    return units


def repeated_spans(text: str, seen_before: set[int], min_words: int) -> list[tuple[int, int]]:
    """Character spans of passages whose units occurred before, in another document or earlier in this one.

    ``seen_before`` has the numbers of the units known from earlier documents.
    """
    spans: list[tuple[int, int]] = []
    own: set[str] = set()
    start, words = None, 0
    for k, (a, b, unit) in enumerate([*units_of(text), (len(text), len(text), None)]):
        if unit is not None and (k in seen_before or unit in own or not unit):
            start = a if start is None else start
            words += len(text[a:b].strip(_MARKS).split())
        else:
            if words >= min_words:
                spans.append((start, a))
            start, words = None, 0
        own.add(unit)
    return spans


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with every repeated passage removed from its text but at its first occurrence.

    Documents are ranked by id, null ids first, ties by text hash. Adds
    ``removed_spans``: first character and end of each removed passage in the
    original text, in order. Null texts stay null, and texts may become empty;
    no row is dropped. Rows equal in id and text are one document and stay
    alike. An input column ``removed_spans`` is replaced.
    """

    @F.arrow_udf("array<bigint>")
    def digests(texts: pa.Array) -> pa.Array:
        values, counts = [], []
        for text in text_values(texts):
            own: set[str] = set()
            units = units_of(text)
            for _, _, unit in units:
                # only a document's first occurrence of a unit can be the first one of the corpus
                values.append(None if not unit or unit in own else xxhash.xxh3_64_intdigest(unit.encode()) - (1 << 63))
                own.add(unit)
            counts.append(len(units))
        return list_column(values, counts, pa.int64())

    # the input row travels in one column, so that its names can't clash with those used here
    keyed = docs.select(F.struct("*").alias("row"), document_key(id_column, text_column).alias("key"))
    # stored before the sort, which reads its input twice
    hashed = stored(keyed.select("key", digests(F.col(f"row.`{text_column}`")).alias("digests")))
    # sorted by rank, so that the number given to each row ranks it too
    ranked = stored(hashed.orderBy("key")).withColumn("rank", F.monotonically_increasing_id())
    units = ranked.select("rank", F.posexplode("digests").alias("unit", "digest")).where("digest is not null")
    first = units.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    later = units.join(first, "digest").where("rank > first").groupBy("rank").agg(F.collect_list("unit").alias("later"))
    # equal rows have the same units; the first of them knows which occurred in documents before
    repeats_itself = F.exists("digests", lambda digest: digest.isNull())
    known = ranked.select("rank", "key", repeats_itself.alias("repeats_itself")).join(later, "rank", "left")
    # null where nothing in the text occurred before, so that it needn't be cut into units again
    known = known.withColumn("later", F.coalesce("later", F.when(F.col("repeats_itself"), F.array().cast("array<int>"))))
    known = known.groupBy("key").agg(F.min_by("later", "rank").alias("later"))

    @F.arrow_udf("struct<text:string,spans:array<struct<start:int,end:int>>>")
    def cut(texts: pa.Array, later_units: pa.Array) -> pa.Array:
        kept, starts, ends, counts = [], [], [], []
        for text, later in zip(texts.to_pylist(), later_units.to_pylist()):
            spans = [] if later is None else repeated_spans(text or "", set(later), min_words)
            edges = [0, *(x for span in spans for x in span), len(text or "")]
            kept.append(text and "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            starts += [a for a, _ in spans]
            ends += [b for _, b in spans]
            counts.append(len(spans))
        flat = pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["start", "end"])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), list_column(flat, counts, flat.type)], ["text", "spans"]
        )

    joined = keyed.join(known, "key", "left").select("row", cut(F.col(f"row.`{text_column}`"), F.col("later")).alias("cut"))
    columns = [F.col("cut.text" if c == text_column else f"row.`{c}`").alias(c) for c in docs.columns if c != "removed_spans"]
    return joined.select(*columns, F.col("cut.spans").alias("removed_spans"))
