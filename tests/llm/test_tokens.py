"""Tokenizing, spans, counts and packing against the tokenizer libraries and plain versions."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from tests.llm.conftest import text
from tillsight.llm import aligned_pieces, packing, word_pieces

PIECES = "piece_bpe_32k.model"


def texts_of(df):
    return [row["text"] for row in df.collect()]


def test_pieces_have_the_tokenizers_ids_and_fill_sequences_without_gaps(spark, odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = odd_documents.union(spark.createDataFrame([(100 + i, text(i, i), "c", "x", 1, "f") for i in range(60)], odd_documents.schema))
    rows = packing.pack_documents(docs.select("doc_id", "text", "length"), path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for row in docs.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 64 or 64
        edges = [0, *range(first, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(edges, edges[1:])):
            sum_ = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b]))
            expected[(row["doc_id"], piece, a, b - a, sum_)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 64 + 1


@pytest.mark.parametrize("seed", range(30))
def test_planned_sequences_hold_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([3, 7, 64, 100])
    counts = {n: rng.randint(0, 9) for n in range(1, capacity + 1) if rng.random() < 0.6}
    left, filled = Counter(), defaultdict(int)
    segments = sorted(packing.plan_sequences(counts, capacity))
    ends = {}
    for number, (length, rank, first, each, offset) in enumerate(segments):
        after = segments[number + 1] if number + 1 < len(segments) else (0, 0)
        ends[number] = after[1] if after[0] == length else counts[length]
        for k in range(rank, ends[number]):
            filled[first + (k - rank) // each] += length
            left[length] += 1
    assert left == Counter({k: v for k, v in counts.items() if v})
    assert max(filled.values(), default=0) <= capacity
    large = sum(n for length, n in counts.items() if 2 * length > capacity)
    assert len(filled) <= max(large, 1.25 * sum(k * v for k, v in counts.items()) / capacity + 2) + sum(
        n for length, n in counts.items() if 3 * length > capacity and 2 * length <= capacity
    )


def test_nothing_to_pack(no_documents, tokenizer_dir):
    assert packing.pack_documents(no_documents, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0


def plain_spans(library, ids, source: bytes) -> bytes:
    """The spans of pieces laid end to end; a mark for a space may also stand for itself, or for the space put first."""
    mark = "\N{LOWER ONE EIGHTH BLOCK}"
    spans, at = b"", 0
    for place, i in enumerate(ids):
        start, piece = at, library.id_to_piece(i)
        if place == 0:
            piece = piece.removeprefix(mark)
        if library.is_byte(i):
            at += 1
        else:
            for character in piece:
                written = character.encode()
                at += 1 if character == mark and not source.startswith(written, at) else len(written)
        spans += start.to_bytes(4, "little") + at.to_bytes(4, "little")
    return spans


def test_encoding_equals_the_library_and_spans_rebuild_the_text(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, PIECES)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in aligned_pieces.encode_with_spans(odd_documents, path).collect():
        source = (row["text"] or "").encode()
        assert row["ids"] == library.encode(row["text"] or "")
        assert b"".join(source[a:b] for a, b in zip(row["starts"], row["ends"])) == source
    for row in aligned_pieces.encoding_digests(odd_documents, path).collect():
        ids = library.encode(row["text"] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((library.decode(ids) if ids else "").encode()).hexdigest()
        assert row["source_bytes"] == len((row["text"] or "").encode())
        assert row["spans_sha256"] == hashlib.sha256(plain_spans(library, ids, (row["text"] or "").encode())).hexdigest()
    assert aligned_pieces.encode_with_spans(no_documents, path).count() == 0


def test_normalisation_by_character_map_equals_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    ours = aligned_pieces.Normalizer(library.serialized_model_proto())
    for sample in ["ｈｅｌｌｏ  ① ﬁ", "  two  spaces ", "", "   ", "Å é 가\t½x", "plain", "　ﬁ　ﬂ­ end"]:
        normalized, source = ours(sample.encode())
        expected, offsets = library.normalize(sample, with_offsets=True)
        assert normalized.decode() == expected
        starts = [len(expected[:k].encode()) for k in range(len(expected))]
        characters = [len(sample.encode()[: source[k]].decode()) for k in starts]
        assert characters == offsets[: len(expected)]


def test_word_piece_counts_equal_a_greedy_tokenizer(odd_documents, no_documents, tokenizer_dir):
    initial, continuing = ["a", "ab", "abc", "b", "de"], ["b", "c", "cd", "bcd", "de", "e", "abx"]
    vocabulary = {piece: i for i, piece in enumerate([*initial, *("##" + p for p in continuing), "[UNK]"])}
    greedy = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=1000))
    counter, rng = word_pieces.WordPieceCounter(initial, continuing), random.Random(3)
    for _ in range(3000):
        word = "".join(rng.choices("abcdex", weights=[5, 5, 5, 4, 4, 1], k=rng.randint(1, 9)))
        tokens = greedy.encode(word).tokens
        assert counter[word] == (0 if tokens == ["[UNK]"] else len(tokens)), word
    path = os.path.join(tokenizer_dir, PIECES)
    rows = word_pieces.count_word_pieces(odd_documents, path).collect()
    assert [row["n_words"] for row in rows] == [len((row["text"] or "").split()) for row in rows]
    assert all(row["n_tokens"] >= row["n_words"] for row in rows)
    assert word_pieces.count_word_pieces(no_documents, path).count() == 0


def test_numbers_and_texts_without_spaces_count_all_their_pieces(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, PIECES)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    samples = ["2024", "97.51.17.173", "今日は天気がいいので散歩に行きます。", "\U0001f600", "ñandú"]
    docs = spark.createDataFrame([(sample,) for sample in samples], "text string")
    rows = {row.text: row for row in word_pieces.count_word_pieces(docs, path).collect()}
    assert rows["2024"].n_tokens == 5
    assert [rows[x].n_tokens for x in samples[:4]] == [len(library.encode(x)) for x in samples[:4]]
    assert all(row.n_unknown_words == 0 and row.n_tokens > 1 for row in rows.values())


def test_very_long_white_space_has_the_librarys_ids(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for space in " \n":
        words = "a" + space * 1_000_000 + "b <|endoftext|>"
        assert packing.byte_bpe_ids(path, words).tolist() == tokenizer.encode(words, add_special_tokens=False).ids
    assert len(packing.byte_bpe_ids(path, "<|endoftext|>", plain=True)) > 1
