"""Toxicity scores by a support vector machine with a subsequence string kernel.

Two words are alike if they share subsequences of four letters, where a word's
edges count as letters and each gap costs a factor; so an insult is still
recognised with letters put in, doubled or spaced apart. The kernel is used
through landmarks (the Nyström method): insults and the ordinary words most like
them span the space in which the machine is trained. Its decision is a weighted
sum of kernels with landmarks, which is linear in the subsequences of a word, so
the sum is folded into weights of subsequences, and whole texts are scored by
array look-ups.

Training uses a bounded sample of labelled texts. Only words whose beginnings set
toxic texts apart are taken as examples of insults, as they are and in disguise.
A small logistic model then turns the strongest words of a text into its score.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import text_values

#: Labelled texts used of each class; the sample is collected by the driver, which trains.
TEXTS_PER_CLASS = 3000
LANDMARKS = 512
#: How often the machine is fitted again with the ordinary words that it took for insults.
HARDER_PASSES = 2
#: Of the machine's weights against its errors.
PENALTY = 10.0
#: Subsequences may skip up to this many letters less one at each of their gaps, each at this factor.
REACH, DECAY = 2, 0.7
#: Letters are numbered below this; those beyond a to z share the upper numbers, and the last is a word's edge.
LETTERS = 64
EDGE = LETTERS - 1
#: Subsequences share this many weights by a hash.
SLOTS = 1 << 21
#: Lengths at which the beginnings of words are compared.
BEGINNINGS = range(3, 8)
#: Texts of more words than this count less when telling words are looked for.
USUAL_WORDS = 200
#: Texts are scored in blocks of about this many characters.
BLOCK_CHARACTERS = 200_000


def _letter_numbers() -> np.ndarray:
    """By code point below 0x3000: 0 for white space, -1 for signs, which are skipped, else the letter's number."""
    numbers = np.full(0x3000, -1, np.int16)
    for code in range(0x3000):
        character = chr(code)
        if character.isspace():
            numbers[code] = 0
        elif "a" <= character <= "z":
            numbers[code] = 1 + code - ord("a")
        elif character.isalnum():
            numbers[code] = 27 + code % (EDGE - 27)
    return numbers


NUMBERS = _letter_numbers()
GAPS = list(itertools.product(range(1, REACH + 1), repeat=3))


find_words = re.compile(r"\w+").findall


@dataclass
class Words:
    """Words of some texts as runs in one array of letters; ``text`` has the text number of each word."""

    letters: np.ndarray
    starts: np.ndarray
    text: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.letters))

    def subsequences(self):
        """For each choice of gaps: the word and the slot of every subsequence with them, and their factor."""
        word = np.repeat(np.arange(len(self.starts), dtype=np.int32), self.lengths)
        letters = self.letters.astype(np.uint32)
        for a, b, c in GAPS:
            n = len(word) - a - b - c
            if n > 0:
                inside = np.flatnonzero(word[:n] == word[a + b + c :])
                code = letters[inside]
                for step in (a, a + b, a + b + c):
                    code = code * np.uint32(LETTERS) + letters[inside + step]
                slot = (code * np.uint32(2654435769)) >> np.uint32(32 - SLOTS.bit_length() + 1)
                yield word[inside], slot.astype(np.int32), DECAY ** (a + b + c - 3)

    def norms(self) -> np.ndarray:
        """The kernel's norm of a word of each length without repeated subsequences."""
        squares = sum(np.maximum(self.lengths - sum(gaps), 0) * DECAY ** (2 * (sum(gaps) - 3)) for gaps in GAPS)
        return np.sqrt(np.maximum(squares, 1))


def read_words(texts: list[str]) -> Words:
    """The texts' words in lower case without signs; single letters in a row form one word."""
    joined = "\n".join(texts).lower()
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    numbers = np.where(codes < len(NUMBERS), NUMBERS[np.minimum(codes, len(NUMBERS) - 1)], 27 + codes % (EDGE - 27))
    text_ends = np.cumsum([len(text.lower()) + 1 for text in texts])
    keep = numbers >= 0
    at, numbers = np.flatnonzero(keep), numbers[keep].astype(np.uint8)
    is_letter = numbers > 0
    first = is_letter & ~np.concatenate([[False], is_letter[:-1]])
    starts = np.flatnonzero(first)
    text = np.searchsorted(text_ends, at[starts], "right")
    letters = numbers[is_letter]
    starts = np.cumsum(is_letter)[starts] - 1 if len(starts) else starts
    single = np.diff(starts, append=len(letters)) == 1
    follows = np.concatenate([[False], single[1:] & single[:-1] & (text[1:] == text[:-1])]) if len(starts) else single
    starts, text = starts[~follows], text[~follows]
    # an edge before and after each word; the first one inserted would end a word that isn't there
    marked = np.append(np.insert(letters, np.repeat(starts, 2), EDGE), np.uint8(EDGE))[1:]
    return Words(marked[: len(marked) if len(starts) else 0], starts + 2 * np.arange(len(starts)), text)


@dataclass
class ToxicityModel:
    """Weights of subsequences, the bias of a word's decision, and the text-level logistic model."""

    weights: np.ndarray
    bias: float
    text_weights: np.ndarray

    def decisions(self, words: Words) -> np.ndarray:
        sums = np.zeros(len(words.starts))
        for word, slot, factor in words.subsequences():
            sums += factor * np.bincount(word, self.weights[slot], len(sums))
        return sums / words.norms() + self.bias

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: one, its strongest decision, the strength of all insults, and that for its length."""
        rows = np.zeros((len(texts), 4))
        rows[:, 0], rows[:, 1] = 1, -1
        words = read_words(texts)
        if len(words.starts):
            found = self.decisions(words)
            np.maximum.at(rows[:, 1], words.text, np.clip(found, -1, 1))
            strength = np.bincount(words.text, np.clip(found, 0, 1), len(texts))
            rows[:, 2] = np.log1p(strength)
            rows[:, 3] = np.log1p(100 * strength / np.maximum(np.bincount(words.text, minlength=len(texts)), 20))
        return rows

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probabilities; texts go through in blocks, so memory depends on the longest text only."""
        out, block, size = [np.zeros(0)], [], 0
        for text in [*texts, None]:
            if text is None or size + len(text) > BLOCK_CHARACTERS:
                if block:
                    out.append(1 / (1 + np.exp(-self.features(block) @ self.text_weights)))
                block, size = [], 0
            if text is not None:
                block.append(text)
                size += len(text) + 1
        return np.concatenate(out)


def _kernel(words: Words, landmarks: Words) -> np.ndarray:
    """Kernels of each word with each landmark."""
    parts = list(landmarks.subsequences())
    used = np.unique(np.concatenate([slot for _, slot, _ in parts]))
    basis = np.zeros((len(landmarks.starts), len(used)), np.float32)
    for word, slot, factor in parts:
        np.add.at(basis, (word, np.searchsorted(used, slot)), factor)
    basis /= landmarks.norms()[:, None]
    out = np.zeros((len(words.starts), len(landmarks.starts)), np.float32)
    for word, slot, factor in words.subsequences():
        at = np.minimum(np.searchsorted(used, slot), len(used) - 1)
        hit = used[at] == slot
        order = word[hit]
        for block in range(0, len(order), 10_000):
            rows = order[block : block + 10_000]
            np.add.at(out, rows, factor * basis[:, at[hit][block : block + 10_000]].T)
    return out / words.norms()[:, None].astype(np.float32)


def _fold(coefficients: np.ndarray, landmarks: Words) -> np.ndarray:
    """The weight of each subsequence in a weighted sum of kernels with landmarks."""
    weights = np.zeros(SLOTS)
    scaled = coefficients / landmarks.norms()
    for word, slot, factor in landmarks.subsequences():
        np.add.at(weights, slot, factor * scaled[word])
    return weights


def _newton(x: np.ndarray, y: np.ndarray, step, penalty: float, rounds: int = 30) -> np.ndarray:
    """Minimise a penalised loss whose gradient factors and curvatures ``step`` gives from the margins."""
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(rounds):
        slope, curve = step(x @ w, y)
        curvature = ridge.copy()
        for block in range(0, len(x), 4096):
            rows = x[block : block + 4096]
            curvature += (rows * curve[block : block + 4096, None]).T @ rows
        change = np.linalg.solve(curvature, x.T @ slope + penalty * w)
        w -= change
        if np.abs(change).max() < 1e-6:
            break
    return w


def _squared_hinge(weights: np.ndarray):
    def step(margins, y):
        active = weights * (y * margins < 1)
        return active * (margins - y), active

    return step


def _logistic(weights: np.ndarray):
    def step(margins, y):
        p = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
        return weights * (p - y), weights * np.maximum(p * (1 - p), 1e-6)

    return step


def telling_beginnings(texts: list[tuple[str, int]], ratio: float = 5.0) -> set[str]:
    """Beginnings of words that set toxic texts apart.

    Insults take many endings, each of them rare, so texts are counted by the
    beginnings of their words. A long text has many by chance and counts less. A
    beginning is telling if it is surely ``ratio`` times as frequent in toxic texts
    as in clean ones: its number less twice the error of such a count.
    """
    found: tuple[Counter, Counter] = (Counter(), Counter())
    size = [0.0, 0.0]
    for text, toxic in texts:
        words = find_words(text.lower())
        weight = min(1.0, USUAL_WORDS / max(1, len(words)))
        size[toxic] += weight
        for start in {word[:n] for word in words for n in BEGINNINGS if n <= len(word)}:
            found[toxic][start] += weight
    share = size[1] / max(1e-9, size[0])
    return {start for start, n in found[1].items() if n - 2 * n**0.5 > ratio * share * (found[0][start] + 0.5)}


def is_telling(word: str, beginnings: set[str]) -> bool:
    return any(word[:n] in beginnings for n in BEGINNINGS if n <= len(word))


def disguised(word: str, random: np.random.Generator) -> list[str]:
    """``word`` with a letter put in at a few places, and with one doubled."""
    places = random.permutation(np.arange(1, len(word)))[:4]
    put_in = [word[:i] + chr(97 + random.integers(26)) + word[i:] for i in places]
    return [*put_in, word[: places[0]] + word[places[0] - 1 :]]


def _fit_words(insults: dict[str, float], others: dict[str, float], landmarks: Words) -> tuple[np.ndarray, float]:
    """The machine's weight of each subsequence and its bias, from words and what they count."""
    examples = read_words([*insults, *others])
    y = np.where(examples.text < len(insults), 1.0, -1.0)
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(float))
    strong = values > 1e-3 * values.max()
    project = vectors[:, strong] / np.sqrt(values[strong])
    x = np.column_stack([_kernel(examples, landmarks) @ project, np.ones(len(y))]).astype(np.float32)
    balance = np.sqrt([*insults.values(), *others.values()])[examples.text]
    balance[y > 0] *= balance[y < 0].sum() / balance[y > 0].sum()
    solution = _newton(x, y, _squared_hinge(balance), penalty=PENALTY)
    return _fold(project @ solution[:-1], landmarks), float(solution[-1])


def train(texts: list[tuple[str, int]], seed: int = 7) -> ToxicityModel:
    """A model from texts labelled 1 for toxic, else 0. Without both classes every score is the share of toxic texts."""
    labels = np.array([toxic for _, toxic in texts], float)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    constant = np.array([np.log(prior / (1 - prior)), 0, 0, 0])
    random = np.random.default_rng(seed)
    # words and texts are learned from different texts, or words seen in training would look too well told apart
    half = random.permutation(len(texts)) < len(texts) * 2 // 3
    first = [text for text, chosen in zip(texts, half) if chosen]
    beginnings = telling_beginnings(first)
    found: tuple[Counter, Counter] = (Counter(), Counter())
    for text, toxic in first:
        found[toxic].update({word for word in find_words(text.lower()) if len(word) > 2})
    # clean texts may hold words that begin like insults, in another language for one; these stay ordinary words
    share = sum(toxic for _, toxic in first) / max(1, sum(not toxic for _, toxic in first))
    insults = {w: n for w, n in found[1].items() if is_telling(w, beginnings) and n > 4 * share * found[0][w]}
    plain = {w: n for w, n in found[0].items() if w not in insults}
    if not insults or not plain:
        return ToxicityModel(np.zeros(SLOTS), -1.0, constant)
    insults = dict(sorted(insults.items(), key=lambda item: (-item[1], item[0]))[:1500])
    hidden = {form: n / 2 for word, n in insults.items() for form in disguised(word, random) if form not in plain}
    plain_words = sorted(plain, key=lambda word: (-plain[word], word))
    others = dict.fromkeys(plain_words[:4000] + [plain_words[i] for i in random.permutation(len(plain_words))[:4000]])
    others = {word: plain[word] for word in others}

    def fit(hardest: list[str]) -> ToxicityModel:
        """The machine on landmarks of which half are insults and half the plain words that matter most."""
        chosen = list(insults)[: LANDMARKS // 2]
        landmarks = read_words(chosen + hardest[: LANDMARKS - len(chosen)])
        return ToxicityModel(*_fit_words(insults | hidden, others, landmarks), constant)

    model = fit(plain_words)
    for _ in range(HARDER_PASSES):
        # ordinary words with the same parts as insults are the hardest to tell, above all the frequent ones
        found = read_words(plain_words)
        harm = np.maximum(model.decisions(found) + 1, 0) * np.sqrt([plain[plain_words[i]] for i in found.text])
        likeliest = [plain_words[i] for i in found.text[np.argsort(-harm, kind="stable")[:2000]]]
        others |= {word: plain[word] for word in likeliest}
        model = fit(likeliest)

    def disguise(text: str) -> str:
        return re.sub(r"\w+", lambda m: disguised(m[0], random)[0] if is_telling(m[0].lower(), beginnings) else m[0], text)

    # each toxic text is learned as it is and with its insults in disguise
    second = [text for text, chosen in zip(texts, half) if not chosen]
    second += [(disguise(text), 1) for text, toxic in second if toxic]
    labels = np.array([toxic for _, toxic in second], float)
    features = np.concatenate([model.features([text]) for text, _ in second])
    balance = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    used = list(range(features.shape[1]))
    while True:
        found = _newton(features[:, used], labels, _logistic(balance), penalty=0.1)
        if len(used) == 1 or found[1:].min() >= 0:
            break
        used.pop(1 + int(found[1:].argmin()))  # stronger insults must never lower a score
    model.text_weights = np.zeros(features.shape[1])
    model.text_weights[used] = found
    return model


def train_on(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    per_class: int = TEXTS_PER_CLASS,
) -> ToxicityModel:
    """A model trained on the texts of up to ``per_class`` labelled ids of each label, the same ones on every run.

    Null labels, null and empty texts are left out, and equal texts count once.
    """
    ids = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    order = (F.xxhash64("id"), F.col("id"))
    sample = [ids.where(F.col("label") == label).orderBy(*order).limit(per_class) for label in (0, 1)]
    # at most twice ``per_class`` ids are broadcast
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text != ''")
    rows = texts.join(F.broadcast(sample[0].union(sample[1]).distinct()), "id").select("text", "label").distinct()
    return train(sorted((row["text"], row["label"]) for row in rows.collect()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the model's probability that the whole text is toxic.

    Null and empty texts get the score of a text without any word. An input
    column ``score`` is replaced.
    """
    weights = model.weights.astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(ToxicityModel(weights, model.bias, model.text_weights))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(text_values(texts)), pa.float64())

    return docs.withColumn("score", score(F.col(text_column)))
