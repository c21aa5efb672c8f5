"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized once, cut only where they exceed a sequence, and the
pieces are packed by length: pieces above a third of a sequence fit at most
twice into one, so they are matched in pairs, the longest with the longest
partner that fits; shorter pieces then go, longest first, to the fullest
sequence that still has room.

Only the number of pieces of each length decides how sequences are filled. The
driver plans on that histogram (at most one row per length), and every task
looks up the place of its pieces from their rank among pieces of that length.
"""

from __future__ import annotations

import functools
import json
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.texts import list_column, stored, text_values

#: Words, numbers, runs of signs and white space as byte-level BPE vocabularies of this family split them.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Pieces of one length are ranked in groups of about this many rows, so no task ranks more.
ROWS_PER_RANKING = 500_000


def _bytes_of_symbols() -> dict[str, int]:
    """The printable symbol that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=4)
def byte_bpe_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE ``tokenizer.json`` file.

    Raises ``ValueError`` if ids don't follow merge order, which the encoder needs.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        spec = json.load(file)
    symbols = _bytes_of_symbols()
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    vocab = spec["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merged = [vocab[a + b] for a, b in merges]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"{tokenizer_json}: token ids don't follow the order of merges")
    ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=4)
def _library_tokenizer(tokenizer_json: str, plain: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_json)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def byte_bpe_ids(tokenizer_json: str, text: str, plain: bool = False) -> np.ndarray:
    """A text's token ids; with ``plain``, the names of special tokens are ordinary text.

    Texts that are too much for the fast encoder, such as a million spaces in a
    row, are left to the tokenizers library.
    """
    try:
        allowed = set() if plain else "all"
        return byte_bpe_encoding(tokenizer_json).encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
    except ValueError:
        found = _library_tokenizer(tokenizer_json, plain).encode(text, add_special_tokens=False)
        return np.array(found.ids, np.uint32)


def token_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2, text_column: str = "text"
) -> DataFrame:
    """The token pieces of each document: all input columns but the text, then piece, start, length, ids_crc32.

    A document is its text's token ids and ``end_id``. A document of more than
    ``capacity`` tokens is cut so that only its first piece can be shorter than
    ``capacity``. A null or empty text gives one piece of one token. Input
    columns named like a new column are replaced. ``ids_crc32`` is the CRC-32
    of the piece's ids as little-endian 32-bit integers.
    """
    piece_type = "array<struct<start:bigint,length:bigint,ids_crc32:bigint>>"

    @F.arrow_udf(piece_type)
    def pieces_of(texts: pa.Array) -> pa.Array:
        starts, lengths, sums, counts = [], [], [], []
        for text in text_values(texts):
            ids = np.append(byte_bpe_ids(tokenizer_json, text), end_id).astype("<u4")
            first = len(ids) % capacity or capacity
            edges = [0, *range(first, len(ids) + 1, capacity)]
            for start, end in zip(edges, edges[1:]):
                starts.append(start)
                lengths.append(end - start)
                sums.append(zlib.crc32(ids[start:end].tobytes()))
            counts.append(len(edges) - 1)
        flat = pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (starts, lengths, sums)], ["start", "length", "ids_crc32"]
        )
        return list_column(flat, counts, flat.type)

    new = ("piece", "start", "length", "ids_crc32")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_column and c not in new]
    exploded = docs.select(*kept, F.posexplode(pieces_of(F.col(text_column))).alias("piece", "_piece"))
    return exploded.select(*kept, "piece", "_piece.start", "_piece.length", "_piece.ids_crc32")


class _Plan:
    """Sequences under construction, in groups of equal gap, and where ranks of each length go."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.placed: dict[int, int] = defaultdict(int)
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sizes: list[int] = []
        self.segments: list[tuple[int, int, int, int, int]] = []

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def put(self, length: int, first: int, n: int, each: int, gap: int) -> None:
        """The next ``n * each`` pieces of ``length`` go to ``n`` sequences from ``first`` on, which have ``gap`` left."""
        self.segments.append((length, self.placed[length], first, each, self.capacity - gap))
        self.placed[length] += n * each
        self.leave(first, n, gap - each * length)

    def leave(self, first: int, n: int, gap: int) -> None:
        if n and gap:
            if not self.gaps[gap]:
                insort(self.sizes, gap)
            self.gaps[gap].append((first, n))

    def take(self, at_least: int) -> tuple[int, int, int] | None:
        """A group of the fullest sequences with room for ``at_least`` tokens: gap, first sequence, number."""
        at = bisect_left(self.sizes, at_least)
        if at == len(self.sizes):
            return None
        gap = self.sizes[at]
        first, n = self.gaps[gap].pop()
        if not self.gaps[gap]:
            self.sizes.pop(at)
        return gap, first, n


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences from the number of pieces of each length.

    Returns segments (length, first rank, first sequence, pieces per sequence,
    offset): pieces of ``length`` from ``first rank`` on lie ``pieces per
    sequence`` to a sequence, the first of them at ``offset``. Their number
    depends on the number of lengths, not on the number of pieces.
    """
    plan = _Plan(capacity)
    left = {length: n for length, n in counts.items() if n}
    if any(not 0 < length <= capacity for length in left):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")

    unmatched = sorted(length for length in left if 3 * length > capacity)
    while unmatched:
        length = unmatched[-1]
        at = bisect_right(unmatched, capacity - length) - 1
        partner = unmatched[at] if at >= 0 else None
        if partner is None or partner == length and left[length] == 1:
            if partner is not None and at > 0:  # one piece left: it pairs with the next shorter length
                partner = unmatched[at - 1]
            else:
                plan.put(length, plan.open(left[length]), left[length], 1, capacity)
                left[length] = 0
                unmatched.pop()
                continue
        if partner == length:
            n = left[length] // 2
            plan.put(length, plan.open(n), n, 2, capacity)
            left[length] -= 2 * n
        else:
            n = min(left[length], left[partner])
            first = plan.open(n)
            plan.segments.append((length, plan.placed[length], first, 1, 0))
            plan.placed[length] += n
            plan.put(partner, first, n, 1, capacity - length)
            left[length] -= n
            left[partner] -= n
        for used in {length, partner}:
            if not left[used]:
                unmatched.pop(bisect_left(unmatched, used))

    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            gap, first, n = plan.take(length) or (capacity, None, 0)
            each = gap // length
            if first is None:
                n = -(-left[length] // each)
                first = plan.open(n)
            full = min(n, left[length] // each)
            if full:
                plan.put(length, first, full, each, gap)
                left[length] -= full * each
            if full < n and left[length]:
                plan.put(length, first + full, 1, left[length], gap)
                left[length] = 0
                full += 1
            plan.leave(first + full, n - full, gap)
    return plan.segments


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Sequences hold at most ``capacity`` tokens and have no gaps between pieces.
    Input columns with those two names are replaced. No row is compared with
    another: rows are numbered within their length, in groups of bounded size.
    An empty table gives an empty table. Lengths outside 1 to ``capacity``
    raise ``ValueError``.
    """
    # the input row travels in one column, so that its names can't clash with those used here
    pieces = stored(pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"), "length"))
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    # one row per length reaches the driver, so at most ``capacity`` rows
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    segments = sorted(plan_sequences(counts, capacity))
    rank_bits = 1 << 40
    keys = np.array([s[0] * rank_bits + s[1] for s in segments], np.int64)
    places = np.array(segments, np.int64).reshape(-1, 5)

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place_of(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = (np.asarray(x.to_numpy(zero_copy_only=False), np.int64) for x in (lengths, ranks))
        _, from_rank, first, each, offset = places[np.searchsorted(keys, length * rank_bits + rank, "right") - 1].T
        nth, within = np.divmod(rank - from_rank, each)
        return pa.StructArray.from_arrays(
            [pa.array(first + nth), pa.array(offset + within * length)], ["sequence_id", "offset"]
        )

    groups = F.array(*[F.lit(counts.get(n, 0) // ROWS_PER_RANKING + 1) for n in range(1, capacity + 1)])
    pieces = pieces.withColumn("group", F.pmod("row", F.element_at(groups, F.col("length").cast("int"))))
    sizes = pieces.groupBy("length", "group").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    in_group = F.row_number().over(Window.partitionBy("length", "group").orderBy("row")) - 1
    ranked = pieces.withColumn("rank", in_group).join(sizes, ["length", "group"])
    placed = ranked.withColumn("place", place_of("length", F.col("rank") + F.col("before")))
    return placed.select("piece.*", "place.sequence_id", "place.offset")


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2, text_column: str = "text"
) -> DataFrame:
    """Documents cut into token pieces and packed: see :func:`token_pieces` and :func:`pack_pieces`."""
    return pack_pieces(token_pieces(docs, tokenizer_json, capacity, end_id, text_column), capacity)
