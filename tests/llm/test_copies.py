"""Near copies, repeated passages and line rules against plain versions on small tables."""

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import sentence, text
from tillsight.llm import line_frequency, near_copies, packing, repeated_passages
from tillsight.llm.components import connected_components
from tillsight.llm.fingerprints import simhash


def plain_simhash(value: str, n: int) -> int:
    words = value.encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for value in ["", " \n", "one", "one two", "One two three", text(3), "a a a a a a a b"]:
        assert simhash(value, 3) % (1 << 64) == plain_simhash(value, 3)


def test_links_are_all_pairs_within_the_distance(spark):
    rng = random.Random(4)
    values = {0, -1}
    for _ in range(40):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
            values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 == 1 and v > 0 else v for v in values)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for distance in (1, 3, 5):
        found = {(r.a, r.b) for r in near_copies.fingerprint_links(table, distance).collect()}
        mask = (1 << 64) - 1
        near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= distance}
        assert found == near


def test_components_of_chains_stars_and_no_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_one_document_of_each_group_stays(spark, odd_documents, no_documents):
    groups = near_copies.near_copy_groups(odd_documents).collect()
    assert len(groups) == odd_documents.count()
    same = {row["component_id"] for row in groups if row["doc_id"] in (5, 8)}
    assert 5 in same
    empty = [row for row in groups if row["fingerprint"] == 0]
    assert len(empty) == 4 and {row["component_id"] for row in empty} == {1}
    kept = near_copies.drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = Counter(row["doc_id"] for row in kept.collect())
    assert ids[8] == 0 and ids[1] == 1 and ids[2] == 0 and ids[5] == 2 and ids[None] == 1
    assert near_copies.drop_near_copies(no_documents).count() == 0


def test_a_repeated_passage_stays_where_it_occurs_first(spark):
    rng = random.Random(9)
    passage = " ".join(sentence(rng, 12) for _ in range(5))
    rows = [(i, f"{text(i)} {passage} {text(i + 50)}" if i % 2 else text(i)) for i in range(1, 9)]
    found = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for number, original in rows:
        row = found[number]
        spans = [original[s.start : s.end] for s in row.removed_spans]
        if number % 2 and number > 1:
            assert passage not in row.text and [s.strip() for s in spans] == [passage]
            assert row.text == original.replace(spans[0], "")
        else:
            assert row.text == original and not spans


def test_passages_that_start_and_end_in_mid_sentence_are_removed(spark):
    rng = random.Random(12)

    def words(n):
        return sentence(rng, n).lower().rstrip(".")

    rows, passages = [], []
    for i in range(200):
        # one long sentence, or a sentence break somewhere in the passage
        cut = rng.randint(1, 49)
        passages.append(words(50) if i % 2 else f"{words(cut)}. {words(50 - cut).capitalize()}")
        rows += [(2 * i + k, f"{words(rng.randint(5, 40))} {passages[i]} {words(rng.randint(5, 40))}") for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs).collect()}
    for i, passage in enumerate(passages):
        (_, first), (_, second) = rows[2 * i : 2 * i + 2]
        assert found[2 * i].text == first
        [span] = found[2 * i + 1].removed_spans
        removed = second[span.start : span.end]
        assert removed.strip() in passage and len(removed.split()) >= 50 - 2 * repeated_passages.LONGEST_PART


def test_removed_passages_equal_a_plain_pass_over_the_documents(spark):
    rng = random.Random(21)
    pool = [sentence(rng, rng.randint(2, 30)) for _ in range(60)]
    texts = [rng.choice([" ", "\n"]).join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs, min_words=12).collect()}
    seen, removed = set(), 0
    for number, value in enumerate(texts):
        runs = [[]]
        for start, end, unit in repeated_passages.units_of(value):
            if unit in seen:
                runs[-1].append((start, end))
            else:
                runs.append([])
            seen.add(unit)
        spans = [(run[0][0], run[-1][1]) for run in runs if run]
        spans = [(a, b) for a, b in spans if len(value[a:b].split()) >= 12]
        removed += len(spans)
        assert [(s.start, s.end) for s in found[number].removed_spans] == spans
        assert found[number].text == "".join(c for i, c in enumerate(value) if not any(a <= i < b for a, b in spans))
    assert removed > 50


def test_columns_named_like_those_used_inside_stay(spark):
    names = "key row others host text_hash left cut rank group size before place piece _key _row _group _host _line _lines _text_hash _frequent _later _cut"
    values = {name: f"{name} of the input" for name in names.split()}
    docs = spark.createDataFrame([(i, text(i), "a") for i in range(6)] + [(6, text(5), "a")], "doc_id long, text string, source string")
    docs = docs.withColumns({name: F.lit(value) for name, value in values.items()})
    for result in (
        near_copies.drop_near_copies(docs),
        repeated_passages.drop_repeated_passages(docs),
        line_frequency.line_frequency_verdicts(docs),
        line_frequency.apply_line_frequency_rules(docs),
        packing.pack_pieces(docs.withColumn("length", F.lit(7)), 20),
    ):
        rows = result.collect()
        assert len(rows) >= 6
        assert all(row[name] == value for row in rows for name, value in values.items())


def test_repeats_in_odd_documents(odd_documents, no_documents):
    result = repeated_passages.drop_repeated_passages(odd_documents)
    rows = result.collect()
    assert result.columns == [*odd_documents.columns, "removed_spans"] and len(rows) == odd_documents.count()
    assert [row["text"] for row in rows if row["doc_id"] == 8] == [""]
    assert [row["text"] for row in rows if row["doc_id"] == 5].count(text(5)) == 2
    assert [row["text"] for row in rows if row["doc_id"] == 1] == [None]
    assert repeated_passages.drop_repeated_passages(no_documents).count() == 0


def plain_repeated_words(words, window=8):
    runs = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    counts = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(window)})


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(2)
    for _ in range(300):
        words = rng.choices("abc", k=rng.randint(0, 60))
        assert line_frequency.repeated_words(words) == plain_repeated_words(words)


def test_measures_of_words_and_lines_equal_a_plain_count(spark, odd_documents):
    rng = random.Random(8)
    made = [("".join(rng.choices("ab#|<é\u00a0\u2028 \t\r\n\n", k=rng.randint(0, 60))),) for _ in range(300)]
    docs = odd_documents.select("text").union(spark.createDataFrame(made, "text string"))
    for row in line_frequency.text_measures(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert row.n_dup_lines == sum(count - 1 for count in Counter(lines).values())
        assert len(words) > 5000 or row.n_repeat_words == plain_repeated_words(words)


def test_lines_repeated_across_a_host_are_removed_and_copies_are_not(spark):
    footer = "Read more stories in our newsletter every day"
    rows = [(i, f"{text(i)}\n{footer}", "a") for i in range(40)]
    rows += [(100 + i, text(999), "a") for i in range(40)]
    rows += [(200, "\n".join([footer] * 4 + ["Only these few words are its own here"]), "a"), (201, f"{text(201)}\n{footer}", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.apply_line_frequency_rules(docs).collect()}
    assert set(kept) == {r[0] for r in rows} - {200}
    assert all(kept[i] == text(i) for i in range(40)) and kept[100] == text(999) and footer in kept[201]


def test_a_menu_of_many_lines_is_removed_from_pages_with_one_line_of_their_own(spark):
    menu = text(7, 50)
    own = {i: sentence(random.Random(i), 900) for i in range(300)}
    copies = [(1000 + i, text(999), "a") for i in range(40)]
    docs = spark.createDataFrame([(i, f"{menu}\n{line}", "a") for i, line in own.items()] + copies, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.apply_line_frequency_rules(docs).collect()}
    assert kept == own | {i: value for i, value, _ in copies}
    verdicts = line_frequency.text_measures(docs)
    # 300 pages and one text with copies are 301 documents
    assert line_frequency.frequent_lines(verdicts, "source", 5, 299.5 / 301).count() == 50
    assert line_frequency.frequent_lines(verdicts, "source", 5, 300.5 / 301).count() == 0


def test_line_rules_on_odd_documents(odd_documents, no_documents):
    rows = line_frequency.line_frequency_verdicts(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(not row["kept"] for row in rows if row["doc_id"] in (1, 2, 3, 4))
    assert all(row["kept"] for row in rows if row["doc_id"] in (5, 8))
    assert line_frequency.apply_line_frequency_rules(no_documents).count() == 0
