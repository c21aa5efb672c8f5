"""CSV export parsing and ingest, checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import duck_run, normalise
from tillsight.plans import ingest
from tillsight.schema import SALE_COLUMNS
from tillsight.sources.csv_exports import export_schema_check, parse_export_lines

WHOLE = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SALE_TIME = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$")


def split_line(line: str) -> list[str]:
    """Fields of one CSV line; a quote only opens a field at its start."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            # text after a closing quote up to the next comma is dropped
            k = line.find(",", j)
            fields.append(("Q", "".join(buf)))
            if k < 0:
                return fields
            i = k + 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(("U", line[i:]))
                return fields
            fields.append(("U", line[i:k]))
            i = k + 1


def value(field):
    if field is None:
        return None
    _, text = field
    return None if text == "" else text


def typed(name, text):
    if text is None:
        return None
    if name == "quantity":
        if not WHOLE.match(text):
            return None
        v = int(text)
        return v if -(2**31) <= v < 2**31 else None
    if name == "price":
        if not DECIMAL.match(text):
            return None
        try:
            v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return v if abs(v) < Decimal("1e10") else None
    return text


def brute_force_rows(data_dir):
    _, lines = duck_run(data_dir, "SELECT file_name, line_no, line FROM export_lines ORDER BY 1, 2")
    files = defaultdict(list)
    for f, no, line in lines:
        files[f].append((no, line))
    out = []
    for f, items in files.items():
        header = [value(x) or "" for x in split_line(dict(items)[1])]
        for no, line in items:
            if no == 1 or line == "":
                continue
            fields = split_line(line)
            row = []
            for name in SALE_COLUMNS:
                pos = header.index(name) if name in header else -1
                text = value(fields[pos]) if 0 <= pos < len(fields) else None
                row.append(typed(name, text))
            out.append(tuple(row) + (f,))
    return out


@pytest.fixture(scope="module")
def expected_rows(sf_mid):
    return brute_force_rows(sf_mid)


def test_parse_matches_plain_python(spark, sf_mid, expected_rows):
    lines = spark.read.parquet(f"{sf_mid}/export_lines.parquet")
    got = parse_export_lines(lines, keep_file=True).collect()
    assert normalise(got) == normalise(expected_rows)


def test_read_sales_csv_columns(spark, sf_small):
    df = ingest.read_sales_csv_job(spark, sf_small)
    assert df.columns == list(SALE_COLUMNS)
    assert dict(df.dtypes)["quantity"] == "int" and dict(df.dtypes)["price"] == "decimal(12,2)"


def test_ingest_counts_and_rows(spark, sf_mid, expected_rows, scratch):
    lines = spark.read.parquet(f"{sf_mid}/export_lines.parquet")
    table, audit = ingest.ingest_sales_exports(lines, f"{scratch}/clean")
    counts = ingest.audit_counts(audit)
    kept = [r for r in expected_rows if all(v is not None for v in r[:9])]
    assert counts == {"rows_before": len(expected_rows), "rows_after": len(kept), "rows_dropped": len(expected_rows) - len(kept)}
    assert table.count() == len(kept)
    unparsed = sum(1 for r in kept if not SALE_TIME.match(r[6]))
    assert table.filter(F.col("timestamp").isNull()).count() >= unparsed


def test_incremental_ingest_takes_each_file_once(spark, sf_mid, scratch):
    lines = spark.read.parquet(f"{sf_mid}/export_lines.parquet")
    file_day = F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1))
    table, ledger = f"{scratch}/t", f"{scratch}/l"
    first = ingest.ingest_new_export_files(spark, lines.filter(file_day < "2024-01-01"), table, ledger)
    again = ingest.ingest_new_export_files(spark, lines.filter(file_day < "2024-01-01"), table, ledger)
    rest = ingest.ingest_new_export_files(spark, lines, table, ledger)
    assert first > 0 and again == 0 and rest > 0
    got = ingest.read_ingested_table(spark, table, ledger)
    full, _ = ingest.ingest_sales_exports(lines, f"{scratch}/full")
    assert normalise(got.drop("source_file").collect()) == normalise(full.collect())
    files = got.select("source_file").distinct().count()
    assert files == lines.join(got.select(F.col("source_file").alias("file_name")).distinct(), "file_name", "left_semi").select("file_name").distinct().count()


def test_schema_check(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/export_lines.parquet")
    got = {r.file_name: r for r in export_schema_check(lines).collect()}
    _, files = duck_run(sf_mid, "SELECT file_name, line FROM export_lines WHERE line_no = 1")
    assert len(got) == len(files)
    for f, header in files:
        names = header.split(",")
        assert got[f].header_in_order == (names == list(SALE_COLUMNS))
        assert got[f].header_complete == (sorted(names) == sorted(SALE_COLUMNS))


def toggle_field_count(line: str) -> int:
    """Fields when every double quote toggles quoting, commas inside quotes not counting."""
    inside, n = False, 1
    for ch in line:
        if ch == '"':
            inside = not inside
        elif ch == "," and not inside:
            n += 1
    return n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_check_line_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{data_dir}/export_lines.parquet"):
        pytest.skip(f"no {folder} tables under TEST_DATA_DIR")
    lines = spark.read.parquet(f"{data_dir}/export_lines.parquet")
    got = {r.file_name: r for r in export_schema_check(lines).collect()}
    _, all_lines = duck_run(data_dir, "SELECT file_name, line_no, line FROM export_lines")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for f, no, line in all_lines:
        w = want[f]
        if no == 1:
            continue
        if line == "":
            w[1] += 1
            continue
        w[0] += 1
        n = toggle_field_count(line)
        w[2] += n < 9
        w[3] += n > 9
    for f, (data, blank, short, long) in want.items():
        r = got[f]
        assert (r.data_lines, r.blank_lines, r.short_lines, r.long_lines) == (data, blank, short, long), f


def test_file_quality_matches_plain_python(spark, sf_mid, expected_rows):
    from tillsight.operators.quality import export_file_quality

    lines = spark.read.parquet(f"{sf_mid}/export_lines.parquet")
    got = {r.file_name: r for r in export_file_quality(lines).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    _, files = duck_run(sf_mid, "SELECT DISTINCT file_name FROM export_lines")
    for (f,) in files:
        want[f]
    for row in expected_rows:
        w = want[row[-1]]
        w[0] += 1
        if all(v is not None for v in row[:9]):
            w[1] += 1
            m = SALE_TIME.match(row[6])
            ok = False
            if m:
                import datetime as dt

                mo, d, y, h, mi = (int(x) for x in m.groups())
                try:
                    dt.datetime(y, mo, d, h, mi)
                    ok = True
                except ValueError:
                    ok = False
            w[2] += not ok
    assert set(got) == set(want)
    for f, (data, kept, unparsed) in want.items():
        r = got[f]
        assert (r.data_rows, r.kept_rows, r.dropped_rows, r.unparsed_timestamps) == (data, kept, data - kept, unparsed), f


field_text = st.text(alphabet='ab ,".1-', max_size=8)
header_orders = st.permutations(list(SALE_COLUMNS))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(header_orders, st.lists(st.lists(field_text, max_size=12), min_size=1, max_size=12))
def test_generated_lines_match_plain_python(spark, header, lines_fields):
    # made-up export file: random fields joined with commas, quotes included
    lines = [",".join(header)] + [",".join(fields) for fields in lines_fields]
    rows = [("gen/f.csv", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = parse_export_lines(df).collect()
    want = []
    for line in lines[1:]:
        if line == "":
            continue
        fields = split_line(line)
        row = []
        for name in SALE_COLUMNS:
            pos = header.index(name)
            text = value(fields[pos]) if pos < len(fields) else None
            row.append(typed(name, text))
        want.append(tuple(row))
    assert normalise(got) == normalise(want)


def test_header_missing_a_name_gives_null_column(spark):
    # made-up export file whose header lacks the price column
    header = "transaction_id,customer_id,product_id,category,quantity,cost,timestamp,region,payment_mode"
    rows = [("x/a.csv", 1, header), ("x/a.csv", 2, 'T1,C1,P1,"Toys, Games",2,9.99,1/5/2023 7:05,North,UPI')]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = parse_export_lines(df).collect()
    assert len(got) == 1 and got[0].price is None and got[0].category == "Toys, Games" and got[0].quantity == 2


def test_uncommitted_batch_is_invisible_and_redone(spark, sf_small, scratch):
    from tillsight.operators.cleaning import clean_sales

    lines = spark.read.parquet(f"{sf_small}/export_lines.parquet")
    file_day = F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1))
    table, ledger = f"{scratch}/t", f"{scratch}/l"
    ingest.ingest_new_export_files(spark, lines.filter(file_day < "2024-01-01"), table, ledger)
    # a run that stopped after writing its rows but before its ledger entry
    later = lines.filter(file_day >= "2024-01-01")
    orphan = clean_sales(parse_export_lines(later, keep_file=True), SALE_COLUMNS).select(
        *SALE_COLUMNS, "total_amount", F.col("file_name").alias("source_file")
    )
    orphan.write.parquet(f"{table}/batch=bstopped")
    before = ingest.read_ingested_table(spark, table, ledger).count()
    ingest.ingest_new_export_files(spark, lines, table, ledger)
    got = ingest.read_ingested_table(spark, table, ledger)
    full, _ = ingest.ingest_sales_exports(lines, f"{scratch}/full")
    assert before < got.count()
    assert normalise(got.drop("source_file").collect()) == normalise(full.collect())


def test_a_very_long_quoted_field_parses(spark):
    # a made-up line whose category is very long
    long = "a,b" * 70_000
    header = "transaction_id,customer_id,product_id,category,quantity,price,timestamp,region,payment_mode"
    rows = [("f", 1, header), ("f", 2, f'T1,C1,P1,"{long}",2,1.50,1/5/2023 7:05,North,Cash')]
    got = parse_export_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string")).first()
    assert got.category == long and got.quantity == 2 and got.payment_mode == "Cash"


def test_a_line_break_after_a_sale_time_is_not_accepted(spark):
    from tillsight.functions.time import parse_sale_time

    times = spark.createDataFrame([("1/5/2023 7:05",), ("1/5/2023 7:05\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_sale_time("t")).collect()] == [False, True]


def test_a_quoted_field_keeps_its_text_whatever_it_holds(spark):
    # made-up export lines: carriage return, line feed, Unicode line separators and quotes within quotes
    texts = ["a\rb", "a\nb\n", "a b ", "a\x85b", 'say "hi"', "\r", "x,\r,y"]
    header = ",".join(SALE_COLUMNS)
    lines = [("s1/a.csv", 1, header)]
    for i, text in enumerate(texts):
        quoted = text.replace('"', '""')
        lines.append(("s1/a.csv", i + 2, f'T{i},C1,P1,"{quoted}",1,2.50,1/1/2024 9:00,North,Cash'))
    lines.append(("s1/a.csv", 99, 'T99,C1,P1,"left open\r, to the end'))
    got = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()
    by_id = {row.transaction_id: row for row in got}
    assert [by_id[f"T{i}"].category for i in range(len(texts))] == texts
    assert all(by_id[f"T{i}"].payment_mode == "Cash" for i in range(len(texts)))
    assert by_id["T99"].category == "left open\r, to the end"
