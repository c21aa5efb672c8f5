"""Aligning the tokens of two tokenizers over a corpus, and how usual each link between them is.

Where tokens of both end at the same byte, a text is cut into groups; the tokens
of a group are linked. For each pair of token ids, the documents that hold it
linked are counted, and a document's links are judged by those counts.

Most pairs are two ids of the same bytes. These are counted in one vector as long
as the vocabulary. Only the other pairs are shuffled, and not document by
document: a task's documents form blocks, a block sends each of its pairs once,
and gets their counts back.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.packing import byte_bpe_encoding, byte_bpe_ids
from tillsight.llm.texts import stored, text_values

#: Pairs of documents and links after which a block is complete; it is held in memory at once.
BLOCK_LINKS = 3_000_000
#: Groups with more links than this are reduced to their distinct ids first.
LARGE_GROUP = 10_000


class Aligner:
    """Alignment of texts between a byte-level BPE and a SentencePiece vocabulary."""

    def __init__(self, byte_json: str, piece_model: str):
        self.byte_json = byte_json
        encoding = byte_bpe_encoding(byte_json)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.token_bytes = [b""] * encoding.n_vocab
        for token in encoding.token_byte_values():
            self.token_bytes[encoding.encode_single_token(token)] = token
        # of pieces with equal bytes, the first; groups of one token and another such piece count as other pairs
        by_bytes: dict[bytes, int] = {}
        for i, value in enumerate(self.piece_bytes):
            by_bytes.setdefault(value, i)
        self.same = np.array([by_bytes.get(value, -1) for value in self.token_bytes], np.int64)
        self.sizes = [np.array([len(value) for value in values]) for values in (self.token_bytes, self.piece_bytes)]
        self.all_pairs = len(self.token_bytes) * len(self.piece_bytes)
        # how ids are written: within a group of tokens, at its end, and the same for pieces
        vocabularies = (self.token_bytes, ",|"), (self.piece_bytes, ",;")
        self.written = [f"{i}{sign}" for values, signs in vocabularies for sign in signs for i in range(len(values))]

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both ids of a text after a space, or None if one of them doesn't give its bytes back."""
        whole = (" " + text).encode()
        tokens = byte_bpe_ids(self.byte_json, " " + text, plain=True).astype(np.int64)
        pieces = self.pieces.encode(text)
        if b"".join(map(self.token_bytes.__getitem__, tokens.tolist())) != whole:
            return None
        if b"".join(map(self.piece_bytes.__getitem__, pieces)) != whole:
            return None
        return tokens, np.array(pieces, np.int64)

    def align(self, text: str) -> tuple[list[int], str, np.ndarray, np.ndarray]:
        """Tokens, pieces, groups and links; the digest of the groups; then each pair linked, and how often."""
        ids = self._ids(text) if text else None
        if ids is None:
            return [0, 0, 0, 0], "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = [np.cumsum(size[found]) for size, found in zip(self.sizes, ids)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        # where each group ends among tokens and among pieces, and how many of them it has
        after = [np.searchsorted(end, cuts) + 1 for end in ends]
        n, m = (np.diff(edge, prepend=0) for edge in after)

        codes, first_code, places = [], 0, []
        for found, edge, before, values in zip(ids, after, (after[1] - m, after[0]), (self.token_bytes, self.piece_bytes)):
            code = first_code + found
            code[edge - 1] += len(values)
            codes.append(code)
            first_code += 2 * len(values)
            # a token is written after the pieces of earlier groups, a piece after the tokens of its own group too
            places.append(np.arange(len(found)) + np.repeat(before, np.diff(edge, prepend=0)))
        line = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for code, place in zip(codes, places):
            line[place] = code
        groups = "".join(map(self.written.__getitem__, line.tolist()))[:-1]

        links = n * m
        small = links <= LARGE_GROUP
        pair, times = self._large_groups(ids, after, np.flatnonzero(~small), n, m)
        size, width = links[small], m[small]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        row, column = np.divmod(within, np.repeat(width, size))
        token = ids[0][np.repeat((after[0] - n)[small], size) + row]
        piece = ids[1][np.repeat((after[1] - m)[small], size) + column]
        pair.append(token * len(self.piece_bytes) + piece)
        times.append(np.ones(len(token), np.int64))
        pair, times = np.concatenate(pair), np.concatenate(times)
        order = np.argsort(pair)
        pair, times = pair[order], times[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        counts = [len(ids[0]), len(ids[1]), len(cuts), int(links.sum())]
        return counts, hashlib.sha256(groups.encode()).hexdigest(), pair[first], np.add.reduceat(times, first)

    def _large_groups(self, ids, after, groups, n, m) -> tuple[list, list]:
        """Pairs of groups with very many links, from their distinct ids."""
        pair, times = [], []
        for g in groups:
            (token, token_times), (piece, piece_times) = (
                np.unique(found[edge[g] - size[g] : edge[g]], return_counts=True) for found, edge, size in zip(ids, after, (n, m))
            )
            pair.append((token[:, None] * len(self.piece_bytes) + piece).ravel())
            times.append((token_times[:, None] * piece_times).ravel())
        return pair, times


@functools.lru_cache(maxsize=1)
def aligner(byte_json: str, piece_model: str) -> Aligner:
    return Aligner(byte_json, piece_model)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokenizers(
    docs: DataFrame, byte_json: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how usual its links are.

    The id column, then ``n_a`` and ``n_b`` (tokens of the byte-level vocabulary,
    of a space and the text, and of the SentencePiece vocabulary), ``n_groups``,
    ``n_links``, ``n_best`` (links that are the most usual ones of their first
    token), ``count_sum`` (documents that hold a link, summed over links) and
    ``groups_sha256``. A text that is null or empty, or that one tokenizer doesn't
    give back byte by byte, has zeros and an empty digest. Equal rows count as
    documents of their own. Other columns of ``docs`` are left out.
    """
    id_field = T.StructField(id_column, docs.schema[id_column].dataType)
    counts = [T.StructField(name, T.LongType()) for name in COUNTS]
    digest = T.StructField("groups_sha256", T.StringType())
    links = [T.StructField("block", T.LongType()), T.StructField("pairs", T.BinaryType()), T.StructField("times", T.BinaryType())]
    aligned_type = T.StructType([id_field, *counts, digest, *links])

    block_links = BLOCK_LINKS

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_json, piece_model)
        block, held = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            blocks, found = [], []
            for text in text_values(batch.column(1)):
                found.append(both.align(text))
                if held > block_links:
                    block, held = block + 1, 0
                held += len(found[-1][2])
                blocks.append(block)
            numbers, digests, pairs, times = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *[pa.array(column, pa.int64()) for column in np.array(numbers, np.int64).reshape(-1, 4).T],
                    pa.array(digests, pa.string()),
                    pa.array(blocks, pa.int64()),
                    pa.array([pair.astype("<i8").tobytes() for pair in pairs], pa.binary()),
                    pa.array([n.astype("<i4").tobytes() for n in times], pa.binary()),
                ],
                aligned_type.names,
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents by pair for each block, and by token for pairs of the same bytes, which have no block."""
        both, names = aligner(byte_json, piece_model), ["block", "pair", "docs"]
        same_bytes = np.zeros(len(both.same), np.int64)
        current, held = None, []

        def block_rows() -> pa.RecordBatch:
            pair, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), current)), pa.array(pair), pa.array(n)], names)

        for batch in batches:
            for block, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if block != current and held:
                    yield block_rows()
                    held = []
                current, pair = block, np.frombuffer(packed, "<i8")
                token, piece = np.divmod(pair, len(both.piece_bytes))
                same = both.same[token] == piece
                same_bytes[token[same]] += 1
                held.append(pair[~same])
        if held:
            yield block_rows()
        token = np.flatnonzero(same_bytes)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(token), pa.int64()), pa.array(token), pa.array(same_bytes[token])], names
        )

    aligned = stored(docs.select(id_column, text_column).mapInArrow(align, aligned_type))
    counted = stored(aligned.select("block", "pairs").mapInArrow(count, "block bigint, pair bigint, docs bigint"))
    others = counted.where("block IS NOT NULL")
    usual = stored(others.groupBy("pair").agg(F.sum("docs").alias("docs")))
    both = aligner(byte_json, piece_model)
    # one row for each token of the vocabulary at most
    same_bytes, highest = np.zeros((2, len(both.same)), np.int64)
    for token, n in counted.where("block IS NULL").groupBy("pair").agg(F.sum("docs")).collect():
        same_bytes[token] = n
    pieces = len(both.piece_bytes)
    for token, n in usual.groupBy(F.floor(F.col("pair") / pieces)).agg(F.max("docs")).collect():
        highest[token] = n
    vectors = docs.sparkSession.sparkContext.broadcast((both.same, same_bytes, np.maximum(same_bytes, highest)))

    judged = T.StructType([id_field, *counts, *[T.StructField(n, T.LongType()) for n in ("n_best", "count_sum")], digest])

    def judge(block: pa.Table, known: pa.Table) -> pa.Table:
        same, same_bytes, highest = vectors.value
        order = np.argsort(known["pair"].to_numpy())
        known_pair, known_docs = known["pair"].to_numpy()[order], known["docs"].to_numpy()[order]
        best, sums = [], []
        for packed, packed_times in zip(block["pairs"].to_pylist(), block["times"].to_pylist()):
            pair, times = np.frombuffer(packed, "<i8"), np.frombuffer(packed_times, "<i4").astype(np.int64)
            token, piece = np.divmod(pair, pieces)
            n = same_bytes[token]
            other = same[token] != piece
            n[other] = known_docs[np.searchsorted(known_pair, pair[other])]
            best.append(int(times[n == highest[token]].sum()))
            sums.append(int((times * n).sum()))
        columns = [block[name] for name in (id_column, *COUNTS)]
        return pa.table([*columns, pa.array(best, pa.int64()), pa.array(sums, pa.int64()), block["groups_sha256"]], judged.names)

    of_blocks = others.select("block", "pair").join(usual, "pair").groupBy("block")
    return aligned.groupBy("block").cogroup(of_blocks).applyInArrow(judge, judged)
