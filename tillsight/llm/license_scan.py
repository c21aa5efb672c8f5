"""Licence notices in texts, found with one suffix automaton over all templates.

The automaton of the templates' words is walked once over a text. It gives the
matching statistics: for each word, how long a run of words ending there occurs
in some template. Runs that can't be extended are matches; long ones that
follow each other in the text as they do in a template are chained, so a notice
with changed or missing words is still found, with the share of it that the text
covers.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.license_texts import NOTICES, PHRASES, STATEMENTS
from tillsight.llm.texts import list_column, text_values

#: Matches of fewer words aren't chained.
LEAST_MATCH = 5
#: Words that may be missing or changed between two chained matches.
LARGEST_GAP = 12
#: A notice gives its label if a chain covers this share of it.
LEAST_COVERED = 0.5

_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode().translate(_WORD_BYTES).split()


@dataclass
class Template:
    words: list[bytes]
    label: str
    kind: str


class LicenseAutomaton:
    """A generalised suffix automaton of templates, and the templates that each state's strings end in."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, template in enumerate(templates):
            state = 0
            for at, word in enumerate(template.words):
                state = self._extend(state, self.vocabulary.setdefault(word, len(self.vocabulary)))
                self.ends[state].setdefault(number, at)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in by_length:
            for number, at in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, at)
        #: by state: complete short templates that end there, with the match length they need
        self.complete: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for number, template in enumerate(templates):
            if template.kind != "notice":
                state = 0
                for word in template.words:
                    state = self.next[state][self.vocabulary[word]]
                self.complete[state].append((number, len(template.words)))
        for state in reversed(by_length):
            self.complete[state] = self.complete[state] + self.complete[self.link[state]]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of the longest string of ``before`` followed by ``word``, set apart from longer ones."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        copy = self._state(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Complete short templates as (number, first word), and maximal long matches as (end, length, state)."""
        found, matches = [], []
        state = length = 0
        for at, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                if length >= LEAST_MATCH:
                    matches.append((at, length, state))
                state = length = 0
                continue
            if word not in self.next[state]:
                if length >= LEAST_MATCH:
                    matches.append((at, length, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
                for number, needed in self.complete[state]:
                    if length >= needed:
                        found.append((number, at + 1 - needed))
        if length >= LEAST_MATCH:
            matches.append((len(words), length, state))
        return found, matches

    def chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Notices covered by chained matches: template number, first word, end, share of the template covered."""
        running: dict[int, list[int]] = {}
        done = []

        def close(number: int) -> None:
            first, end, _, covered = running.pop(number)
            done.append((number, first, end, min(1.0, covered / len(self.templates[number].words))))

        for end, length, state in matches:
            for number, at in self.ends[state].items():
                if self.templates[number].kind != "notice":
                    continue
                first, chain = end - length, running.get(number)
                if chain and (first - chain[1] > LARGEST_GAP or at <= chain[2]):
                    close(number)
                    chain = None
                if chain is None:
                    running[number] = [first, end, at, length]
                else:
                    new = min(length, at - chain[2], end - chain[1])
                    chain[1], chain[2], chain[3] = end, at, chain[3] + new
        for number in list(running):
            close(number)
        return done


@functools.lru_cache(maxsize=1)
def license_automaton() -> LicenseAutomaton:
    short = [Template(words_of(p), label, "phrase") for p, label in PHRASES.items()]
    short += [Template(words_of(p), label, "statement") for p, label in STATEMENTS.items()]
    return LicenseAutomaton(short + [Template(words_of(text), label, "notice") for label, text in NOTICES.items()])


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add what licences each whole text names or quotes.

    ``n_words``; ``n_base``, places where a licence is cited by a known phrase,
    and ``first_word`` and ``last_word``, the smallest and largest start of
    these (null if none); ``base_labels`` of the phrases; ``labels`` of phrases,
    short statements and notices covered by half or more; ``score``, the largest
    share of a phrase, statement or notice found; ``spans``, each notice's
    covered words. Labels are distinct, sorted and joined by commas. Null and
    empty texts have no words and score zero. Input columns with these names are
    replaced.
    """
    span = "struct<label:string,first:int,end:int,covered:double>"
    new = {
        "n_words": (pa.int64(), "bigint"),
        "n_base": (pa.int64(), "bigint"),
        "first_word": (pa.int64(), "bigint"),
        "last_word": (pa.int64(), "bigint"),
        "base_labels": (pa.string(), "string"),
        "labels": (pa.string(), "string"),
        "score": (pa.float64(), "double"),
    }

    @F.arrow_udf(f"struct<{','.join(f'{c}:{kind}' for c, (_, kind) in new.items())},spans:array<{span}>>")
    def scan(texts: pa.Array) -> pa.Array:
        automaton = license_automaton()
        templates = automaton.templates
        rows, spans, counts = [], [], []
        for text in text_values(texts):
            words = words_of(text)
            found, matches = automaton.scan(words)
            chains = automaton.chains(matches)
            starts = [at for number, at in found if templates[number].kind == "phrase"]
            base = {templates[number].label for number, _ in found if templates[number].kind == "phrase"}
            labels = {templates[number].label for number, _ in found}
            labels |= {templates[number].label for number, _, _, covered in chains if covered >= LEAST_COVERED}
            score = 1.0 if found else max((covered for *_, covered in chains), default=0.0)
            places = (min(starts), max(starts)) if starts else (None, None)
            rows.append((len(words), len(starts), *places, ",".join(sorted(base)), ",".join(sorted(labels)), score))
            spans += [(templates[number].label, first, end, covered) for number, first, end, covered in chains]
            counts.append(len(chains))
        fields = [pa.string(), pa.int32(), pa.int32(), pa.float64()]
        flat = pa.StructArray.from_arrays(
            [pa.array([s[k] for s in spans], kind) for k, kind in enumerate(fields)], ["label", "first", "end", "covered"]
        )
        columns = [pa.array([row[k] for row in rows], kind) for k, (kind, _) in enumerate(new.values())]
        return pa.StructArray.from_arrays([*columns, list_column(flat, counts, flat.type)], [*new, "spans"])

    scanned = docs.withColumn("_scan", scan(F.col(text_column)))
    return scanned.withColumns({c: F.col(f"_scan.{c}") for c in (*new, "spans")}).drop("_scan")
