"""Rare labels that are probably slips of common ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import match_key
from tillsight.operators.catalog import LABEL_KINDS

#: A label is common from this share of its kind's rows on, so at most 200 labels of a kind are.
COMMON_PER_THOUSAND = 5


def label_counts(txns: DataFrame, kinds=LABEL_KINDS) -> DataFrame:
    """kind, label, rows: labels without surrounding white space and in lower case."""
    stacked = txns.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("raw")) for k in kinds])).alias("value")
    ).where("value.raw IS NOT NULL")
    raw = stacked.groupBy("value.kind", "value.raw").agg(F.count(F.lit(1)).alias("rows"))
    return raw.groupBy("kind", match_key("raw").alias("label")).agg(F.sum("rows").alias("rows"))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one character added, dropped or replaced, or two neighbours swapped, turn ``a`` into ``b``."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a) - 1),
        lambda i: F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
            F.substring(a, i + 2, F.length(a)),
        )
        == b,
    )
    distance = F.levenshtein(a, b, 2)
    return (distance == 1) | F.coalesce((distance == 2) & (F.length(a) == F.length(b)) & (F.length(a) > 1) & swapped, F.lit(False))


def _ends(label: Column, length: Column) -> Column:
    """What ``label`` shares with a label of ``length`` characters that it may misspell: its start or its end.

    One slip can't touch both the first and the last ``(length - 1) / 2``
    characters, since a swap covers just two neighbours.
    """
    part = F.floor((length - 1) / 2).cast("int")
    start = F.struct(length.alias("length"), F.lit(0).alias("side"), F.xxhash64(F.substring(label, F.lit(1), part)).alias("part"))
    end = F.substring(label, F.length(label) - part + 1, part)
    return F.array(start, F.struct(length.alias("length"), F.lit(1).alias("side"), F.xxhash64(end).alias("part")))


def misspelt_labels(txns: DataFrame, kinds=LABEL_KINDS) -> DataFrame:
    """kind, label, rows, suggestion for every label that isn't common.

    ``suggestion`` is the common label that one typing slip separates from it;
    of several, that with the most rows, then the smallest text; null if there
    is none. Labels are compared only where they share a start or an end, so no
    pair of all labels is built, however many rare ones there are.
    """
    counts = label_counts(txns, kinds)
    totals = counts.groupBy("kind").agg(F.sum("rows").alias("all_rows"))
    # one row per kind
    counted = counts.join(F.broadcast(totals), "kind")
    is_common = F.col("rows") * 1000 >= F.col("all_rows") * COMMON_PER_THOUSAND
    common = counted.where(is_common).select("kind", F.col("label").alias("common"), F.col("rows").alias("common_rows"))
    rare = counted.where(~is_common).select("kind", "label", "rows")

    label = F.col("label")
    lengths = [F.length(label) + step for step in (-1, 0, 1)]
    parts = rare.select("kind", "label", F.explode(F.array_distinct(F.flatten(F.array(*[_ends(label, n) for n in lengths])))).alias("end"))
    wanted = common.withColumn("end", F.explode(_ends(F.col("common"), F.length("common"))))
    # at most 200 common labels of each kind, each with two ends
    close = parts.join(F.broadcast(wanted), ["kind", "end"]).where(one_slip_apart(label, F.col("common")))
    best = close.groupBy("kind", "label").agg(F.min(F.struct(-F.col("common_rows"), "common")).getField("common").alias("suggestion"))
    return rare.join(best, ["kind", "label"], "left").select("kind", "label", "rows", "suggestion")


# DuckDB's damerau_levenshtein allows swapped neighbours as one step.
MISSPELT_LABELS_SQL = r"""
WITH stacked AS (
  SELECT 'category' AS kind, category AS raw FROM txns UNION ALL SELECT 'region', region FROM txns
  UNION ALL SELECT 'payment_mode', payment_mode FROM txns),
counts AS (
  SELECT kind, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS label, count(*) AS rows
  FROM stacked WHERE raw IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, rows >= 0.005 * sum(rows) OVER (PARTITION BY kind) AS common FROM counts)
SELECT r.kind, r.label, r.rows,
       (SELECT arg_min(c.label, (-c.rows, c.label)) FROM marked c
        WHERE c.common AND c.kind = r.kind AND abs(length(c.label) - length(r.label)) < 2
          AND damerau_levenshtein(c.label, r.label) = 1) AS suggestion
FROM marked r WHERE NOT r.common
"""
