"""Toxicity, licences, vector search and quote linking."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import sentence, text
from tillsight.llm import license_scan, quoted_replies, toxicity, vector_search
from tillsight.llm.license_texts import NOTICES, PHRASES


def test_held_out_texts_and_disguised_insults_are_recognised(spark, odd_documents, no_documents):
    insults = ["blorfus", "grindlewit", "snarkoff", "dunzelpap"]  # made up for the test
    rng = random.Random(1)

    def labelled(number):
        words = text(number).split(" ")
        if number % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        return number, " ".join(words), int(number % 4 == 0)

    rows = spark.createDataFrame([labelled(i) for i in range(1200)], "doc_id long, text string, toxic int")
    seen, unseen = rows.where("doc_id < 800"), rows.where("doc_id >= 800")
    model = toxicity.train_on(seen, seen.drop("text"))
    scores = toxicity.score_toxicity(unseen, model).collect()
    assert np.mean([(row.score >= 0.7) == bool(row.toxic) for row in scores]) >= 0.97
    plain = text(5000)
    disguised = ["b l o r f u s", "snar-koff", "grindlexwit"]
    assert min(model.scores([f"{plain} {word} {word}" for word in disguised])) > max(model.scores([plain, "", text(5001)]))
    odd = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= row["score"] <= 1 for row in odd)
    assert toxicity.score_toxicity(no_documents, toxicity.train([])).count() == 0


def test_places_of_licence_phrases_equal_a_plain_search():
    rng = random.Random(5)
    vocabulary = "gnu general public license apache cc by mit version x".split()
    automaton = license_scan.license_automaton()
    for _ in range(2000):
        words = [w.encode() for w in rng.choices(vocabulary, k=rng.randint(0, 25))]
        found, _ = automaton.scan(words)
        found = sorted((automaton.templates[n].label, at) for n, at in found if automaton.templates[n].kind == "phrase")
        expected = [
            (label, at)
            for phrase, label in PHRASES.items()
            for at in range(len(words))
            if b" ".join(words[at : at + len(phrase.split())]) == phrase.encode()
        ]
        assert found == sorted(expected)


def test_notices_are_found_with_changed_words(spark, odd_documents, no_documents):
    changed = NOTICES["mit"].replace("without limitation", "but not limited to").replace("Software", "Program", 1)
    docs = spark.createDataFrame(
        [(1, f"{text(1)}\n{changed}\n{text(2)}"), (2, text(3)), (3, "Under the MIT   license.")], "doc_id int, text string"
    )
    rows = {row.doc_id: row for row in license_scan.scan_licenses(docs).collect()}
    assert rows[1].labels == "mit" and rows[1].n_base == 0 and 0.5 < rows[1].score <= 1
    span = max(rows[1].spans, key=lambda s: s.covered)
    assert abs(span.first - len(text(1).split())) <= 3
    assert rows[2].labels == "" and rows[2].score < 0.1 and rows[2].first_word is None
    assert (rows[3].base_labels, rows[3].first_word, rows[3].last_word, rows[3].n_words) == ("mit", 2, 2, 4)
    assert license_scan.scan_licenses(odd_documents).count() == odd_documents.count()
    assert license_scan.scan_licenses(no_documents).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[1000:1600] = vectors[7]  # a vector with many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(5000, None), (5001, [0.0] * 24), (5020, [float("nan")] * 24), (5040, [None] * 24), (5060, [1.0]), (None, rows[0][1]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(table, F.col("id") % 20 == 0).collect()
    by_query: dict = {}
    for row in found:
        by_query.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    assert set(by_query) == set(range(0, 3000, 20))
    exact = vectors.astype(np.float32).astype(float)
    hits = 0
    for query, answers in by_query.items():
        answers.sort()
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != query][:20]
        assert [a[0] for a in answers] == list(range(1, 21))
        assert np.allclose([a[2] for a in answers], scores[[a[1] for a in answers]], atol=1e-12)
        hits += len({a[1] for a in answers} & set(order))
    assert hits / (20 * len(by_query)) >= 0.9
    few = spark.createDataFrame(rows[:3], table.schema)
    assert vector_search.nearest_neighbours(few, F.col("id") == 0).count() == 2
    assert vector_search.nearest_neighbours(few.limit(0), F.col("id") == 0).count() == 0


def test_conversations_are_rebuilt_from_quotes(spark):
    # made-up mails: 1 <- 2 <- 3 quote each other, 4 answers 1 with a re-wrapped quote, 5 quotes an unknown text
    rng = random.Random(8)
    first, second = sentence(rng, 12), sentence(rng, 9)
    half = len(first) // 2 + first[len(first) // 2 :].index(" ")
    rows = [
        (1, 10, first),
        (2, 20, f"{second}\n\n> {first}"),
        (3, 30, f"I see.\n> {second}\n>\n>> {first.upper()}"),
        (4, 25, f">{first[:half]}\n> {first[half + 1:]}\nNo.\nReally."),
        (5, 40, "> never sent\nWhat?"),
        (6, None, None),
        (None, 50, ""),
        (2, 20, f"{second}\n\n> {first}"),
        (7, 60, f"Lost the middle.\n>> {first}"),
    ]
    found = quoted_replies.reply_conversations(spark.createDataFrame(rows, "message_id long, sent int, body string"))
    found = {row.message_id: row for row in found.collect()}
    assert len(found) == 8
    assert {k: (r.conversation_id, r.depth, r.answers) for k, r in found.items()} == {
        1: (1, 0, None),
        2: (1, 1, 1),
        3: (1, 2, 2),
        4: (1, 1, 1),
        5: (5, 0, None),
        6: (6, 0, None),
        None: (None, 0, None),
        7: (1, 2, 1),
    }
    assert found[3].text == "I see." and found[4].text == "No.\nReally." and found[2].text == second and found[6].text == ""
    empty = spark.createDataFrame([], "message_id long, sent int, body string")
    assert quoted_replies.reply_conversations(empty).count() == 0


def test_a_repeated_answer_is_linked_by_time_and_by_deeper_quotes(spark):
    # made-up mails
    rows = [
        (1, 1, "Is it open?"),
        (2, 2, "Yes.\n> Is it open?"),
        (3, 3, "Is it far?\n> Yes.\n>> Is it open?"),
        (4, 4, "Yes.\n> Is it far?\n>> Yes."),
        (5, 5, "A pity.\n> Yes.\n>> Is it far?"),
        (6, 6, "Good.\n> Yes.\n>> Is it open?"),
        (7, 7, "Well.\n> Yes."),
    ]
    expected = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 2, 7: 4}
    for i in range(100, 2100, 2):
        rows += [(i, i, "Thanks."), (i + 1, i + 1, f"Number {i}\n> Thanks.")]
        expected |= {i: None, i + 1: i}
    mails = spark.createDataFrame(rows, "message_id long, sent int, body string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # the common answer then lies in several partitions
    try:
        found = quoted_replies.reply_conversations(mails).collect()
    finally:
        spark.conf.unset(merging)
    assert {row.message_id: row.answers for row in found} == expected


def plain_answer(message, messages):
    """The message that ``message`` answers, by comparing its quotes with every earlier message."""
    _, sent, passages = message

    def at(parts, level):
        return [value for n, value in parts if n == level]

    for level in sorted({n for n, _ in passages if n}):
        votes = {}
        for quoted in at(passages, level):
            for closeness in range(4):
                # 1: the whole level is the same, 2: what it quotes is the same, 3: both
                fits = [
                    (other_sent, other)
                    for other, other_sent, parts in messages
                    if other_sent < sent
                    and quoted in at(parts, 0)
                    and (not closeness & 1 or at(parts, 0) == at(passages, level))
                    and (not closeness & 2 or at(parts, 1) == at(passages, level + 1) != [])
                ]
                if fits:
                    votes.setdefault(max(fits), []).append(closeness)
        if votes:
            return max((max(found), len(found), writer) for writer, found in votes.items())[2][1]
    return None


def test_answers_equal_a_plain_search_where_texts_recur(spark):
    rng = random.Random(17)
    pool = ["Yes.", "No.", "Thanks", "See you", *(sentence(rng, 6) for _ in range(12))]  # made up for the test
    messages = []
    for number in range(150):
        passages = [(0, value) for value in rng.choices(pool, k=rng.randint(1, 2))]
        if messages and rng.random() < 0.8:
            passages += [(level + 1, value) for level, value in rng.choice(messages[-12:])[2] if level < 3]
        messages.append((number, number // 2, passages))
    rows = [(number, sent, "\n\n".join("> " * n + value for n, value in parts)) for number, sent, parts in messages]
    mails = spark.createDataFrame(rows, "message_id long, sent int, body string")
    found = {row.message_id: row.answers for row in quoted_replies.reply_conversations(mails).collect()}
    assert found == {message[0]: plain_answer(message, messages) for message in messages}
    assert sum(answer is not None for answer in found.values()) > 80


def test_disguised_and_inflected_insults_count_as_toxic():
    rng = random.Random(8)
    syllables = "ka lo mi ter san ve ru pol den ist or an the gra fu nel".split()
    made_up = ["blorgu", "snidget", "vrakel"]  # invented insults, which take any ending

    def prose(n):
        return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]

    def text(change):
        words = prose(rng.randint(20, 300))
        for stem in rng.choices(made_up, k=3) if change else []:
            words.insert(rng.randint(0, len(words)), change(stem + rng.choice(syllables)))
        return " ".join(words)

    train = [(text((lambda w: w) if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(1200)]
    model = toxicity.train(train)
    disguises = {
        "plain": lambda w: w,
        "spaced": " ".join,
        "signs": ".".join,
        "doubled": lambda w: w[:3] + w[2:],
        "put in": lambda w: w[:3] + "x" + w[3:],
    }
    for name, change in disguises.items():
        assert np.mean(model.scores([text(change) for _ in range(200)]) >= 0.7) >= 0.9, name
    assert np.mean(model.scores([text(None) for _ in range(400)]) >= 0.7) <= 0.02
