"""Packing documents on the fly into a few open windows per task.

Each task reads its documents once and keeps a fixed number of windows open. A
document goes to the fullest window that still has room for it. If none has, the
fullest window of all takes what fits, is written out, and the search goes on
with the rest. At the end, the windows still open in all tasks, a few each, are
joined into full ones. No document is shuffled, and a task's memory doesn't
depend on how many documents it reads.

The last tokens don't fill a window. They go to windows that hold a power of two
each, which need no padding.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillsight.llm.texts import stored, text_values

#: Windows that a task keeps open.
OPEN_WINDOWS = 16
#: Words that a Python worker remembers with their ids, and texts encoded at a time.
WORDS_KEPT, TEXTS_AT_ONCE = 500_000, 500

_BEYOND_LATIN = re.compile("[̀-\U0010ffff]").search
_LETTERS = re.compile("[a-zà-öø-ÿ]+").fullmatch
_WORD_AND_SIGN = re.compile("[^ ]*[0-9A-Za-zà-öø-ÿ][.,:;!?]").fullmatch


class WordEncoder:
    """Token ids of texts for tokenizers that drop white space and lower the case.

    White space always ends a token there, so a text's ids are those of its
    words one after another, and each distinct word is encoded once. A sign at
    the end of a word is a token of its own. Words of letters go to the
    tokenizer many at a time: the last token of each is marked as a word's end.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_json)
        self.known: dict[str, bytes] = {"": b""}
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array([name is not None and name.endswith("</w>") for name in names])

    def _learn(self, words: Iterable[str]) -> None:
        words = [word for word in words if word not in self.known]
        plain = [word for word in words if _LETTERS(word)]
        [found] = self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) == len(plain):
            encoded = ids.tobytes()
            self.known.update((word, encoded[start:end]) for word, start, end in zip(plain, [0, *ends], ends))
            words = [word for word in words if word not in self.known]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            parts = []
            for text in texts[i : i + TEXTS_AT_ONCE]:
                # beyond Latin letters, lower case may change how marks combine with them
                text = text if _BEYOND_LATIN(text) else text.lower()
                parts.append(text.replace("\n", " ").split(" "))
            if len(self.known) > WORDS_KEPT:
                self.known = {"": b""}
            new = {word for word in set().union(*parts) if word not in self.known}
            signed = {word for word in new if _WORD_AND_SIGN(word)}
            self._learn({word[:-1] for word in signed} | {word[-1] for word in signed} | (new - signed))
            for word in signed:
                self.known[word] = self.known[word[:-1]] + self.known[word[-1]]
            yield from (b"".join(map(self.known.__getitem__, words)) for words in parts)


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


class Window:
    """A window under construction: its pieces as (document, start, length, ids) in order."""

    __slots__ = ("room", "pieces")

    def __init__(self, capacity: int):
        self.room = capacity
        self.pieces: list[tuple] = []

    def add(self, document, start: int, ids: bytes) -> None:
        self.pieces.append((document, start, len(ids) // 4, ids))
        self.room -= len(ids) // 4


def fill_windows(documents: Iterable[tuple[object, bytes]], capacity: int, most_open: int) -> Iterator[tuple[bool, Window]]:
    """Windows from documents' ids, with whether they are full. Those that aren't come last, at most ``most_open``."""
    open_windows: list[Window] = []
    for document, ids in documents:
        start, end = 0, len(ids) // 4
        while start < end:
            left = end - start
            fitting = [w for w in open_windows if w.room >= left]
            if fitting:
                window = min(fitting, key=lambda w: w.room)
            elif left >= capacity or len(open_windows) < most_open:
                window = Window(capacity)
                open_windows.append(window)
            else:
                window = min(open_windows, key=lambda w: w.room)
            taken = min(left, window.room)
            window.add(document, start, ids[4 * start : 4 * (start + taken)])
            start += taken
            if not window.room:
                open_windows.remove(window)
                yield True, window
    yield from ((False, window) for window in open_windows)


def window_end(position: int, total: int, capacity: int) -> tuple[int, int]:
    """Start and end of the window that holds a ``position`` among ``total`` tokens written one after another.

    Windows are full up to the last ``total % capacity`` tokens; these are split into powers of two, largest first.
    """
    start = position // capacity * capacity
    if start + capacity <= total:
        return start, start + capacity
    left = total - start
    while True:
        size = 1 << (left.bit_length() - 1)
        if position < start + size:
            return start, start + size
        start, left = start + size, left - size


def pack_into_windows(
    docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The pieces of all documents and their places in windows of at most ``capacity`` tokens.

    The id column, then start, length, ids_crc32, doc_tokens, sequence_id and
    offset. A document is its text's token ids and ``end_id``; a null or empty
    text has that id only. Every window is full or holds a power of two of
    tokens. Equal rows are packed as often as they occur. Other columns of
    ``docs`` are left out.
    """
    id_field = T.StructField(id_column, docs.schema[id_column].dataType)
    numbers = [T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    packed = T.StructType([id_field, *numbers])
    # ids are kept only for the pieces of windows that a task leaves open
    held = T.StructType([*packed.fields, T.StructField("ids", T.BinaryType())])
    end = int(end_id).to_bytes(4, "little")

    def table(rows: list[tuple], schema: T.StructType, id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        kinds = [id_type, *[pa.int64()] * len(numbers), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kinds = word_encoder(tokenizer_json), []

        def documents():
            for batch in batches:
                kinds[:] = [batch.schema.field(0).type]
                for document, ids in zip(batch.column(0).to_pylist(), encoder.encode(text_values(batch.column(1)))):
                    yield (document, len(ids) // 4 + 1), ids + end

        task = TaskContext.get().partitionId()
        rows, number, left_open = [], (task + 1) << 33, 0
        for full, window in fill_windows(documents(), capacity, OPEN_WINDOWS):
            offset = 0 if full else left_open
            for (document, tokens), start, length, ids in window.pieces:
                rows.append((document, start, length, zlib.crc32(ids), tokens, number if full else task, offset, None if full else ids))
                offset += length
            number, left_open = number + full, left_open if full else offset
            if len(rows) >= 5000:
                yield table(rows, held, kinds[0])
                rows = []
        if rows:
            yield table(rows, held, kinds[0])

    pieces = stored(docs.select(id_column, text_column).mapInArrow(fill, held))
    left = pieces.where("ids IS NOT NULL")
    # one row for each task
    sizes = sorted(left.groupBy("sequence_id").agg(F.sum("length")).collect())
    total, before = 0, {}
    for task, size in sizes:
        before[task] = total
        total += size

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for document, start, length, _, tokens, task, offset, ids in zip(*[c.to_pylist() for c in batch.columns]):
                done = 0
                while done < length:
                    position = before[task] + offset + done
                    first, last = window_end(position, total, capacity)
                    size = min(length - done, last - position)
                    crc = zlib.crc32(ids[4 * done : 4 * (done + size)])
                    rows.append((document, start + done, size, crc, tokens, first, position - first))
                    done += size
            yield table(rows, packed, batch.schema.field(0).type)

    return pieces.where("ids IS NULL").drop("ids").unionByName(left.mapInArrow(join, packed))
