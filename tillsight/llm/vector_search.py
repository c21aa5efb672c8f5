"""Nearest neighbours by inner product, with candidates given up after a few dimensions.

Vectors are dealt to lists around centroids, and each query looks into the lists
nearest to it. Within a list, vectors are rotated at random and compared in
blocks of columns. After each block the distance so far, scaled up to all
columns, estimates the whole one; a candidate is abandoned as soon as the
estimate lies too far beyond the worst neighbour found for chance to explain it.
The survivors are scored exactly on the original vectors.

Equal vectors are one candidate that carries its smallest ids, and lists are
cut into cells of bounded size, so neither a common vector nor a large list
ends up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.texts import stored

#: Vectors that fit the index: centroids and the number of lists to probe. The driver collects them.
SAMPLE = 8192
#: Share of true neighbours in the sample that the probed lists must hold.
SAMPLE_RECALL = 0.97
MOST_LISTS = 1024
CELL_VECTORS, CELL_QUERIES = 16384, 4096
COLUMN_BLOCK = 32
#: How many standard errors an estimate must lie beyond the worst neighbour.
CONFIDENCE = 2.1


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


@dataclass
class ListIndex:
    centroids: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, all lists from the nearest to the farthest."""
        return np.argsort((self.centroids**2).sum(1) / 2 - vectors @ self.centroids.T, axis=1, kind="stable")


def fit_lists(sample: np.ndarray, lists: int, neighbours: int, seed: int = 11) -> ListIndex:
    """Centroids by k-means, and the fewest probes that find enough of the sample's own neighbours."""
    random = np.random.default_rng(seed)
    lists = max(1, min(lists, len(sample)))
    index = ListIndex(sample[random.choice(len(sample), lists, replace=False)].copy(), lists)
    for _ in range(8):
        nearest = index.ranked(sample)[:, 0]
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(index.centroids)
        np.add.at(sums, nearest, sample)
        index.centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    nearest = index.ranked(sample)[:, 0]
    queries = random.choice(len(sample), min(256, len(sample)), replace=False)
    scores = sample[queries] @ sample.T
    scores[np.arange(len(queries)), queries] = -np.inf
    best = np.argsort(-scores, axis=1)[:, : min(neighbours, max(1, len(sample) - 1))]
    place = np.argsort(index.ranked(sample[queries]), axis=1)
    needed = np.take_along_axis(place, nearest[best], axis=1) + 1
    index.probes = int(min(lists, np.quantile(needed, SAMPLE_RECALL, method="higher")))
    return index


def _rotation(columns: int, seed: int = 5) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(columns, columns)))[0]


def nearest_in_cell(vectors: np.ndarray, queries: np.ndarray, k: int):
    """For each query the rows of its (about) ``k`` largest inner products, found by adaptive dimension scan.

    Adding a column that gives all vectors the same length turns the largest
    inner product into the smallest distance.
    """
    squares = (vectors**2).sum(1)
    level = np.sqrt(np.maximum(squares.max() - squares, 0))
    rotation = _rotation(vectors.shape[1] + 1)
    turned = (np.column_stack([vectors, level]) @ rotation).astype(np.float32)
    turned_queries = (np.column_stack([queries, np.zeros(len(queries))]) @ rotation).astype(np.float32)
    columns, first = turned.shape[1], min(len(vectors), 4 * k)
    blocks = [np.ascontiguousarray(turned[:, a : a + COLUMN_BLOCK]) for a in range(0, columns, COLUMN_BLOCK)]
    lengths = (blocks[0] ** 2).sum(1)
    for number, (query, turned_query) in enumerate(zip(queries, turned_queries)):
        if number % 128 == 0:  # the first block's distances of some queries at a time, by one matrix product
            some = turned_queries[number : number + 128, :COLUMN_BLOCK]
            opening = lengths + (some**2).sum(1)[:, None] - 2 * some @ blocks[0].T
        distance = np.maximum(opening[number % 128], 0)
        # the most promising after the first block are measured in full and set the mark for all others
        seeds = np.argpartition(distance, first - 1)[:first]
        whole = ((turned[seeds] - turned_query) ** 2).sum(1)
        worst = np.partition(whole, k - 1)[k - 1] if first > k else np.inf
        distance[seeds] = np.inf
        alive, seen = np.arange(len(vectors)), 0
        for block in blocks:
            if seen:
                distance = distance + ((block[alive] - turned_query[seen : seen + block.shape[1]]) ** 2).sum(1)
            seen += block.shape[1]
            # the estimate of a whole distance from ``seen`` columns errs by about one part in the root of ``seen``
            slack = 1.0 if seen == columns else 1 + CONFIDENCE / np.sqrt(seen)
            near = distance * (columns / seen) <= min(worst, 1e30) * slack**2 * (1 + 1e-5)
            alive, distance = alive[near], distance[near]
        found = np.concatenate([seeds[whole <= worst * (1 + 1e-5)], alive])
        scores = (vectors[found] * query).sum(1)
        yield found, scores


def _search_cells(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(candidates) and len(queries):
            ids = candidates["ids"].to_pylist()
            found = nearest_in_cell(_matrix(candidates["vector"]), _matrix(queries["vector"]), k)
            for query, (rows, scores) in zip(queries["query"].to_pylist(), found):
                best = rows if len(rows) <= k else rows[scores >= np.partition(scores, -k)[-k]]
                score_of = dict(zip(rows.tolist(), scores.tolist()))
                hits = sorted((-score_of[row], i) for row in best.tolist() for i in ids[row])[:k]
                out[0].extend([query] * len(hits))
                out[1].extend(-score for score, _ in hits)
                out[2].extend(i for _, i in hits)
        columns = [pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.float64(), pa.int64()))]
        return pa.table(columns, names=["query", "score", "id"])

    return search


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of rows that can be compared, each once.

    Left out are null ids, vectors that are null, zero or hold null or
    non-finite components, and those of another length than most vectors.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0)).distinct()
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``id``. Every usable row (see
    :func:`usable_vectors`) but the query itself is a candidate; scores are in
    double precision on the given vectors, ties go to the smaller id. Fewer than
    ``k`` candidates are all returned, and an empty table gives no rows. The
    search is approximate: ``SAMPLE_RECALL`` sets how many lists are probed.
    """
    spark = table.sparkSession
    usable = stored(usable_vectors(table, id_column, vector_column))
    # of equal vectors only the smallest ids can be among the nearest; one more, for the query itself
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = usable.withColumn("place", place).where(F.col("place") <= k + 1)
    vectors = few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    vectors = stored(vectors.withColumn("query", F.col("ids")[0]))
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("query")).limit(SAMPLE).select("vector").toArrow()["vector"]
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lists = min(MOST_LISTS, max(8, total // CELL_VECTORS))
    index = spark.sparkContext.broadcast(fit_lists(_matrix(sample), lists, k))

    @F.arrow_udf("array<int>")
    def lists_of(values: pa.Array, probing: pa.Array) -> pa.Array:
        ranked = index.value.ranked(_matrix(values)) if len(values) else []
        counts = [index.value.probes if probe else 1 for probe in probing.to_pylist()]
        return pa.array([row[:n].tolist() for row, n in zip(ranked, counts)], pa.list_(pa.int32()))

    dealt = stored(vectors.withColumn("list", lists_of("vector", F.lit(False))[0]))
    sizes = {row["list"]: row["count"] for row in dealt.groupBy("list").count().collect()}
    cells = F.array(*[F.lit(sizes.get(n, 0) // CELL_VECTORS + 1) for n in range(lists)])
    askers = usable.where(is_query)
    asking = vectors.join(askers.select("vector").distinct(), "vector", "left_semi")
    probes = stored(asking.select(F.explode(lists_of("vector", F.lit(True))).alias("list"), "vector", "query"))
    asked = {row["list"]: row["count"] for row in probes.groupBy("list").count().collect()}
    # a list's candidates are copied to as many blocks as its own queries fill
    blocks = F.array(*[F.lit(asked.get(n, 0) // CELL_QUERIES + 1) for n in range(lists)])
    candidates = dealt.select(
        "list",
        F.pmod(F.xxhash64("query"), F.get(cells, F.col("list"))).cast("int").alias("cell"),
        F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("list")) - 1)).alias("block"),
        F.col("vector").alias("vector"),
        "ids",
    )
    queries = probes.select(
        "list",
        F.pmod(F.xxhash64("query", F.lit(1)), F.get(blocks, F.col("list"))).cast("int").alias("block"),
        "vector",
        "query",
    )
    queries = queries.select("*", F.explode(F.sequence(F.lit(0), F.get(cells, F.col("list")) - 1)).alias("cell"))
    keys = ("list", "cell", "block")
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys))
    found = found.applyInArrow(_search_cells(k + 1), "query bigint, score double, id bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    hits = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("hits"))
    answers = asking.join(hits, "query").select("vector", "hits")
    others = F.slice(F.filter("hits", lambda hit: hit["id"] != F.col("query_id")), 1, k)
    rows = askers.withColumnRenamed("id", "query_id").join(answers, "vector")
    rows = rows.select("query_id", F.posexplode(others).alias("at", "hit"))
    return rows.select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), "hit.score")
