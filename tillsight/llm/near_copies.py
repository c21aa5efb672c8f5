"""Groups of near copies: documents whose SimHash fingerprints differ in a few bits.

Fingerprints meet at anchors, the words of a perfect Hamming code. The 64 bits
are cut into bands so that two fingerprints within the allowed distance differ
by at most one bit in some band. There every fingerprint lies within one bit
(the covering radius) of exactly one anchor, its home. It also visits every
anchor within two bits (the radius and that one bit), so it meets the home of
each fingerprint it links to. Pairs are compared per anchor, home against
visitors, on all 64 bits.

Fingerprints are made distinct first, so a large group of copies is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.fingerprints import simhash_column
from tillsight.llm.texts import document_key, stored


def _anchors(bits: int, band):
    """The home anchor of a band's value and all anchors it visits, for a code of ``bits`` = 2^m - 1 bits."""
    m = (bits + 1).bit_length() - 1
    checks = [sum(1 << (i - 1) for i in range(1, bits + 1) if i >> j & 1) for j in range(m)]
    # the exclusive or of the positions of all set bits: zero for an anchor, else the bit to flip to reach home
    syndrome = sum((F.bit_count(band.bitwiseAND(F.lit(c))) % 2) * (1 << j) for j, c in enumerate(checks)).cast("int")

    def flip(position):
        return F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)

    home = F.when(syndrome == 0, band).otherwise(band.bitwiseXOR(flip(syndrome)))
    positions = F.sequence(F.lit(1), F.lit(bits))
    pairs = F.filter(positions, lambda i: i.bitwiseXOR(syndrome) > i)
    visited = F.transform(pairs, lambda i: band.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(syndrome))))
    return home, F.when(syndrome == 0, F.array(band)).otherwise(F.concat(F.array(home), visited))


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct values of ``fingerprint`` that differ in 1 to ``max_distance`` bits."""
    bands = max_distance // 2 + 1
    width = 64 // bands
    bits = (1 << ((width + 1).bit_length() - 1)) - 1
    distinct = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    # few bytes now, but each row becomes dozens at its anchors: a stated number of partitions isn't merged
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = stored(distinct.repartition(partitions, "fingerprint"))
    in_bands = distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    value = F.call_function("shiftrightunsigned", F.col("fingerprint"), F.col("band") * width)
    home, visited = _anchors(bits, F.col("value"))
    in_bands = in_bands.withColumn("value", value.bitwiseAND(F.lit((1 << bits) - 1)))
    at_home = in_bands.select(F.col("fingerprint").alias("a"), "band", home.alias("anchor"))
    visiting = in_bands.select(F.col("fingerprint").alias("b"), "band", F.explode(visited).alias("anchor"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    pairs = at_home.alias("h").join(
        visiting.alias("v"), (F.col("h.band") == F.col("v.band")) & (F.col("h.anchor") == F.col("v.anchor")) & near
    )
    return pairs.select("a", "b").distinct()


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each row's id with ``fingerprint`` (an integer), ``component_id``, ``component`` and the document's ``key``.

    ``component_id`` is the smallest id among all rows whose fingerprints are
    linked, directly or through others; the row's own included. ``component`` is
    the smallest fingerprint among them. Texts without
    words, null ones too, have fingerprint zero and are linked like any other.
    Null ids are ignored in ``component_id``, which is null where a group has no
    other. Repeated rows each give a row.
    """
    prints = docs.select(
        F.col(id_column),
        document_key(id_column, text_column).alias("key"),
        simhash_column(text_column, shingle_words).alias("fingerprint"),
    )
    prints = stored(prints)
    smallest = prints.groupBy("fingerprint").agg(F.min(id_column).alias("smallest"))
    components = connected_components(fingerprint_links(prints, max_distance))
    member = smallest.join(components, smallest["fingerprint"] == components["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    groups = member.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = member.join(groups, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select(F.col(id_column), "fingerprint", "component_id", "component", "key")


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near copies.

    The document with the smallest id stays (null ids last, ties by text hash).
    Rows equal in id and text count as one document, of which one row stays.
    """
    groups = near_copy_groups(docs, shingle_words, max_distance, id_column, text_column)
    order = F.struct(F.col("key.id").isNull().alias("unknown"), F.col("key").alias("key"))
    survivors = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.key")
    # equal rows are combined before the shuffle that the join then uses
    keyed = docs.select(F.struct("*").alias("row"), document_key(id_column, text_column).alias("key")).dropDuplicates(["key"])
    return keyed.join(survivors, "key", "left_semi").select("row.*")
