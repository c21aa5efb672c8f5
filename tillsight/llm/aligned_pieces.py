"""SentencePiece encoding that keeps, for every piece, its bytes in the original text.

The library's ids refer to a normalised text. To point back to the original,
the text is normalised here a second time by the model's own rules: at each
position the longest entry of the compiled character map is replaced, and each
byte written remembers the byte it came from. Piece lengths then cut the
normalised bytes, and the remembered positions give the original spans.
"""

from __future__ import annotations

import functools
import hashlib
import re
import struct

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import list_column, text_values

SPACE = "\N{LOWER ONE EIGHTH BLOCK}".encode()


def _fields(message: bytes):
    """Field numbers and values of a protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = varint(at)
        if tag & 7 == 0:
            value, at = varint(at)
        else:
            size, at = (8, at) if tag & 7 == 1 else (4, at) if tag & 7 == 5 else varint(at)
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


class CharacterMap:
    """A compiled character map: a double-array trie of source prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        if not self.units:
            return None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = offset(self.units[0]), None
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= offset(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(0, found[1])]


class Normalizer:
    """A model's normalisation, with the source position of every byte it writes."""

    def __init__(self, model: bytes):
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        self.characters = CharacterMap(spec.get(2, b""))
        self.dummy_prefix, self.squeeze, self.escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes and one source position for each, then the end of the source used."""
        space = SPACE if self.escape else b" "
        if not self.characters.units and not self.squeeze:
            return self._spaces_only(text, space)
        parts: list[tuple[int, bytes]] = []
        at = 0
        while at < len(text):
            length, to = self.characters.longest(text, at) or (_character_length(text[at]), None)
            parts.append((at, text[at : at + length] if to is None else to))
            at += length
        end = len(text)
        if self.squeeze:
            while parts and not parts[0][1].strip(b" "):
                parts.pop(0)
            while parts and not parts[-1][1].strip(b" "):
                end = parts.pop()[0]
        out, source = bytearray(), []
        if parts and self.dummy_prefix:
            out += space
            source += [parts[0][0]] * len(space)
        after_space = self.squeeze
        for at, to in parts:
            if after_space:
                to = to.lstrip(b" ")
            after_space = self.squeeze and (to.endswith(b" ") if to else after_space)
            if self.squeeze:
                to = re.sub(rb" +", b" ", to)
            to = to.replace(b" ", space)
            out += to
            source += [at] * len(to)
        return bytes(out), np.array([*source, end])

    def _spaces_only(self, text: bytes, space: bytes) -> tuple[bytes, np.ndarray]:
        """The same where the character map is empty: each byte stands for itself but spaces."""
        source = np.repeat(np.arange(len(text)), np.where(np.frombuffer(text, np.uint8) == 32, len(space), 1))
        prefix = space if text and self.dummy_prefix else b""
        return prefix + text.replace(b" ", space), np.concatenate(
            [np.zeros(len(prefix), int), source, np.array([len(text)])]
        )


def _character_length(first: int) -> int:
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


class AlignedEncoder:
    """A SentencePiece model that gives ids and original byte spans.

    The model must spell unknown characters as bytes; others raise ``ValueError``.
    """

    def __init__(self, model_path: str):
        with open(model_path, "rb") as file:
            model = file.read()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        if not any(self.processor.is_byte(i) for i in range(size)):
            raise ValueError(f"{model_path}: the model has no byte pieces")
        self.normalize = Normalizer(model)
        self.piece_bytes = np.array(
            [1 if self.processor.is_byte(i) else len(self.processor.id_to_piece(i).encode()) for i in range(size)]
        )

    def encode(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids, and the first and the end byte of each piece in the text's UTF-8 bytes."""
        ids = self.processor.encode(text)
        normalized, source = self.normalize(text.encode())
        edges = np.concatenate([[0], np.cumsum(self.piece_bytes[ids])]).astype(int) if ids else np.zeros(1, int)
        if edges[-1] != len(normalized):
            raise ValueError("pieces don't cover the normalised text")
        return ids, source[edges[:-1]], source[edges[1:]]


@functools.lru_cache(maxsize=4)
def load_encoder(model_path: str) -> AlignedEncoder:
    return AlignedEncoder(model_path)


def encode_with_spans(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends``: piece ids and their byte spans in the text.

    Whole texts are encoded without begin or end ids. A null or empty text gives
    empty lists. Input columns with the three names are replaced.
    """

    @F.arrow_udf("struct<ids:array<int>,starts:array<int>,ends:array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(model_path)
        rows = [encoder.encode(text) for text in text_values(texts)]
        counts = [len(ids) for ids, _, _ in rows]
        flat = [np.concatenate([np.asarray(row[k], np.int32) for row in rows] or [[]]) for k in range(3)]
        return pa.StructArray.from_arrays(
            [list_column(x.astype(np.int32), counts, pa.int32()) for x in flat], ["ids", "starts", "ends"]
        )

    pieces = docs.withColumn("_pieces", encode(F.col(text_column)))
    return pieces.withColumns({c: F.col(f"_pieces.{c}") for c in ("ids", "starts", "ends")}).drop("_pieces")


def encoding_digests(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Add what is needed to compare an encoding of a whole corpus without storing its pieces.

    ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas),
    ``decoded_sha256`` (the text decoded from the ids), ``source_bytes``, the
    bytes that the pieces' spans cover, and ``spans_sha256``: first and end byte
    of each piece in order, as little-endian 32-bit integers. Null and empty
    texts have no ids.
    Input columns with these names are replaced.
    """

    names = ["n_tokens", "ids_sha256", "decoded_sha256", "source_bytes", "spans_sha256"]

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string,source_bytes:bigint,spans_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(model_path)
        rows = []
        for text in text_values(texts):
            ids, starts, ends = encoder.encode(text)
            decoded = encoder.processor.decode(ids) if ids else ""
            sums = (hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), decoded))
            spans = hashlib.sha256(np.column_stack([starts, ends]).astype("<i4").tobytes()).hexdigest()
            rows.append((len(ids), *sums, int((ends - starts).sum()), spans))
        columns = list(zip(*rows)) or [[]] * len(names)
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    digests = docs.withColumn("_digests", digest(F.col(text_column)))
    return digests.withColumns({c: F.col(f"_digests.{c}") for c in names}).drop("_digests")
