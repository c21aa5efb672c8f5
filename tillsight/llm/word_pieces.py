"""Token counts by greedy longest-match word pieces, in one pass over each word.

The vocabulary is a trie. Every node knows its failure link: the node reached
after the longest pieces that fit are taken off the front of its string, and
how many pieces that takes. A word is read once, character by character, and
only the counts are added up; no piece is ever built.
"""

from __future__ import annotations

import functools

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import text_values

#: Counts of so many distinct words are remembered by a worker before it starts afresh.
REMEMBERED_WORDS = 400_000


class WordPieceCounter(dict):
    """The number of word pieces of each word asked for; 0 if the vocabulary can't spell it.

    ``initial`` pieces start a word, ``continuing`` pieces follow within it. The
    longest piece that fits is taken first, and a word that then can't be ended
    counts as unknown. An empty initial piece is a mark that stands before a word
    as a token of its own, where no longer piece fits. With ``spell_bytes``, a
    character that is no piece counts as its UTF-8 bytes, so no word is unknown.
    """

    def __init__(self, initial, continuing, spell_bytes: bool = False):
        super().__init__()
        initial, continuing = set(initial), set(continuing)
        self.spell_bytes = spell_bytes
        self.next: list[dict[str, int]] = [{}, {}]
        self.fail: list[int | None] = [None, None]
        self.popped = [0, 0]
        complete = {self._add(0, piece) for piece in initial if piece}
        complete |= {self._add(1, piece) for piece in continuing if piece}
        if "" in initial:
            self.fail[0], self.popped[0] = 1, 1
        spelled = {c for piece in initial | continuing for c in piece} - continuing if spell_bytes else ()
        self._link(complete, {self._add(1, character): len(character.encode()) for character in spelled})

    def _add(self, node: int, piece: str) -> int:
        for character in piece:
            following = self.next[node].get(character)
            if following is None:
                following = self.next[node][character] = len(self.next)
                self.next.append({})
                self.fail.append(None)
                self.popped.append(0)
            node = following
        return node

    def _link(self, complete: set[int], spelled: dict[int, int]) -> None:
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for character, node in self.next[parent].items():
                    below.append(node)
                    if node in complete or node in spelled:
                        self.fail[node], self.popped[node] = 1, spelled.get(node, 1)
                        continue
                    at, count = self.fail[parent], self.popped[parent]
                    while at is not None and character not in self.next[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    if at is not None:
                        self.fail[node], self.popped[node] = self.next[at][character], count
            level = below

    def count(self, word: str) -> int:
        node, count = 0, 0
        for character in word:
            while character not in self.next[node]:
                if self.fail[node] is None:
                    break
                count += self.popped[node]
                node = self.fail[node]
            if character in self.next[node]:
                node = self.next[node][character]
            elif self.spell_bytes and node == 1:
                count += len(character.encode())
            else:
                return 0
        while node != 1:
            if self.fail[node] is None:
                return 0
            count += self.popped[node]
            node = self.fail[node]
        return count

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.count(word)
        return count


@functools.lru_cache(maxsize=4)
def load_counter(model_path: str) -> WordPieceCounter:
    """A counter over the pieces of a SentencePiece model; those with a leading space start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    space = "\N{LOWER ONE EIGHTH BLOCK}"
    initial, continuing = [p[1:] for p in pieces if p[0] == space], [p for p in pieces if space not in p]
    return WordPieceCounter(initial, continuing, spell_bytes=any(map(model.is_byte, ids)))


def count_word_pieces(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_words`` and ``n_unknown_words`` of each whole text.

    Words are separated by white space. A word that the vocabulary can't spell
    counts as one token. Null and empty texts count zero. Input columns with the
    three names are replaced.
    """

    @F.arrow_udf("struct<n_tokens:bigint,n_words:bigint,n_unknown_words:bigint>")
    def count(texts: pa.Array) -> pa.Array:
        pieces_of = load_counter(model_path).__getitem__
        tokens, words, unknown = [], [], []
        for text in text_values(texts):
            counts = list(map(pieces_of, text.split()))
            unknown.append(counts.count(0))
            tokens.append(sum(counts) + unknown[-1])
            words.append(len(counts))
        names = ["n_tokens", "n_words", "n_unknown_words"]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (tokens, words, unknown)], names)

    counted = docs.withColumn("_counts", count(F.col(text_column)))
    return counted.withColumns({c: F.col(f"_counts.{c}") for c in ("n_tokens", "n_words", "n_unknown_words")}).drop("_counts")
