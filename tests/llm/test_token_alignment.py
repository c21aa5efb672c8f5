"""Alignment of two tokenizers against a plain version over whole texts."""

import hashlib
import os
import random
from bisect import bisect_right
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tests.llm.conftest import text
from tillsight.llm import token_alignment
from tillsight.llm.packing import _bytes_of_symbols

# made-up texts with white space, signs and letters that tokenizers treat in their own way
ODD = [
    "a\r\n b\r.\r\r c;\r);\r\n x", "  two  spaces \n\n\n  and   more ", "<|endoftext|> </s> <0x41> <s>", "▁ already ▁there", "\x1c a.\x1c b\x00c",
    "it's 'S 're   's", "漢字かな交じり文。　全角 \U0001f600\U0001f600 é é", "tab\t\tx\t y z\xa0\xa0w \xa0v", " ", "\n", "x", "1234 5,67 ٣", "a" * 3000,
    " " * 300 + "end", "end" + " " * 300,
]


def _whole(text, tokenizer, pieces):
    """Groups of a text as (token ids, piece ids), or nothing if bytes differ."""
    if not text:
        return []
    symbols = _bytes_of_symbols()
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    a_bytes = [bytes(symbols[c] for c in tokenizer.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    ends = []
    for parts in (a_bytes, b_bytes):
        total, found = 0, []
        for part in parts:
            total += len(part)
            found.append(total)
        ends.append(found)
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple(ids[bisect_right(found, last) : bisect_right(found, cut)] for ids, found in ((a, ends[0]), (b, ends[1]))))
        last = cut
    return groups


def _expected(texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    all_groups = [_whole(text, tokenizer, pieces) for text in texts]
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in all_groups]
    docs = Counter(pair for found in links for pair in set(found))
    best = Counter()
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    for groups, found in zip(all_groups, links):
        lines = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found),
            sum(docs[pair] == best[pair[0]] for pair in found), sum(docs[pair] for pair in found),
            hashlib.sha256(lines.encode()).hexdigest() if groups else "",
        )


def test_alignment_matches_whole_texts(spark, odd_documents, no_documents, tokenizer_dir, monkeypatch):
    files = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(2)
    signs = "ab  \n\r\t.,;)'s é漢\U0001f600\xa0"
    texts = ODD + [text(i) for i in range(20)] + ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(300)]
    texts += [row["text"] for row in odd_documents.collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 100)
    got = {row[0]: tuple(row[1:]) for row in token_alignment.align_tokenizers(docs, *files).collect()}
    for i, want in enumerate(_expected(texts, tokenizer_dir)):
        assert got[i] == want, texts[i]
    assert len(got) == len(texts)
    assert token_alignment.align_tokenizers(no_documents, *files).count() == 0
    assert token_alignment.align_tokenizers(odd_documents, *files).count() == odd_documents.count()
