"""Packing into open windows: ids, places and padding."""

import os
import random
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import text
from tillsight.llm import window_packing

# made-up texts with letters whose case or marks behave oddly
ODD = [
    "ΣΑΣ, Σ. J̌a İx. İ! K Å", "it's 'quoted'. 'S 'RE we'll.", "a.-b ?! x.. é. É, ß: ẞ;", "<|endoftext|> a<|startoftext|>, b",
    "tab\tand\rreturn\x0b\x0c\x1c\x85 x  y　z", "漢字かな交じり文。 1234 5,6 ٣.", "\U0001f600\U0001f600. é. ́a", "\x00 a\x00b.", "ª. º, ²: ¼;",
]


def test_word_ids_are_the_tokenizers(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(5)
    letters = "aÀé'.,!? \n\tΣİ́̌J1½_-<|>\xa0字ǅK"
    texts = ODD + [text(i) for i in range(30)] + ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(5000)]
    found = list(window_packing.WordEncoder(path).encode(texts))
    for words, ids in zip(texts, found):
        want = tokenizer.encode(words, add_special_tokens=False).ids
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == want, words


@pytest.mark.parametrize("seed", range(20))
def test_windows_are_full_but_for_the_open_ones(seed):
    rng = random.Random(seed)
    capacity, most_open = rng.choice([4, 16, 50]), rng.choice([1, 3, 8])
    docs = [(i, bytes(4 * rng.choice([1, 2, 5, 30, 200]))) for i in range(rng.randint(0, 60))]
    windows = list(window_packing.fill_windows(docs, capacity, most_open))
    assert [full for full, _ in windows] == sorted((full for full, _ in windows), reverse=True)
    assert sum(not full for full, _ in windows) <= most_open
    assert all((window.room == 0) == full for full, window in windows)
    placed = defaultdict(list)
    for _, window in windows:
        for document, start, length, _ in window.pieces:
            placed[document].append((start, length))
    for document, ids in docs:
        pieces = sorted(placed[document])
        assert [start for start, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) == len(ids) // 4


def test_the_last_windows_hold_powers_of_two():
    for total in range(1, 70):
        ends, position = [], 0
        while position < total:
            start, end = window_packing.window_end(position, total, 16)
            assert start == position and all(window_packing.window_end(p, total, 16) == (start, end) for p in range(start, end))
            ends.append(end - start)
            position = end
        assert position == total
        assert all(n == 16 for n in ends[: total // 16]) and all(n & (n - 1) == 0 for n in ends)


def test_every_id_lies_in_one_piece_without_padding(spark, odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = odd_documents.union(spark.createDataFrame([(100 + i, text(i, i), "c", "x", 1, "f") for i in range(60)], odd_documents.schema))
    rows = window_packing.pack_into_windows(docs.repartition(5), path, capacity=300).collect()
    tokenizer = Tokenizer.from_file(path)
    want, got = defaultdict(int), defaultdict(int)
    for row in docs.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        want[row["doc_id"]] += len(ids)
        if want[row["doc_id"]] == len(ids):
            encoded = b"".join(i.to_bytes(4, "little") for i in ids)
            for piece in rows:
                if piece["doc_id"] == row["doc_id"] and row["doc_id"] not in (None, 5):
                    assert piece.doc_tokens == len(ids)
                    assert piece.ids_crc32 == zlib.crc32(encoded[4 * piece.start : 4 * (piece.start + piece.length)])
    windows = defaultdict(list)
    for row in rows:
        got[row["doc_id"]] += row.length
        windows[row.sequence_id].append((row.offset, row.length))
    assert got == want
    for pieces in windows.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        size = sum(n for _, n in pieces)
        assert size == 300 or size < 300 and size & (size - 1) == 0
    assert window_packing.pack_into_windows(no_documents, path).count() == 0
