"""Approximate nearest neighbours by balanced posting lists.

Vectors are clustered around centroids, and each list holds a cluster's vectors.
One near the boundary stands in several lists.  A query finds its centroids by
walking a graph that links each centroid to its nearest ones, and reads the
lists whose distance is within a ratio of the nearest one's: few where the
clusters are clear, more where they are not.

The measure is the inner product.  One more component gives all vectors the
length of the longest, after which the largest inner product is the nearest
vector, so clusters and distances apply.

Centroids are fitted on a bounded sample, but every vector is indexed.  A list
that is much longer than the others is read in blocks, so crowded clusters and
copies of one vector never meet in one task.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetday.llm.cover_tree import usable
from fleetday.session import stored
from fleetday.sources.tables import read_table

#: Vectors that the centroids are fitted on, and the most centroids.
SAMPLE_ROWS = 20_000
MAX_CENTROIDS = 2048
#: Vectors in a list, on average, and in a block of a longer one.
LIST_SIZE = 256
BLOCK_SIZE = 4096
#: Most lists that a vector stands in, and how much further than the nearest centroid theirs may be.
MAX_LISTS, BOUNDARY_RATIO = 3, 1.03
#: How much further than the nearest centroid a list's may be for a query to read it.
SEARCH_RATIO = 1.16
#: Links of each centroid in the graph.
GRAPH_LINKS = 24


def _matrix(column) -> np.ndarray:
    """A list column of equally long vectors as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives each the length 1, once divided by the longest."""
    vectors = vectors / longest
    return np.hstack((vectors, np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1, keepdims=True)))))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T)))


def fit_centroids(points: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """K-means in which a crowded cluster counts as further away, so that clusters stay of like size."""
    centroids = points[np.random.default_rng(0).choice(len(points), min(n, len(points)), replace=False)]
    crowding = np.zeros(len(centroids))
    for _ in range(rounds):
        nearest = (_distances(points, centroids) + crowding).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        crowding += 0.02 * (sizes / sizes.mean() - 1).clip(-1, 1)
    return centroids


class CentroidGraph:
    """Centroids linked to their nearest ones, and walked from link to link."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n = len(centroids)
        nearest = np.argsort(_distances(centroids, centroids), axis=1)[:, 1:GRAPH_LINKS + 1]
        links = [set(row.tolist()) for row in nearest]
        for i in range(n):
            for j in nearest[i]:
                links[j].add(i)
            links[i].add((i + 1) % n)  # a ring keeps the graph in one piece
        self.links = [np.array(sorted(row - {i}), dtype=np.int64) for i, row in enumerate(links)]

    def near(self, query: np.ndarray, ratio: float, sizes: np.ndarray, least: int) -> list[int]:
        """Lists within ``ratio`` of the nearest centroid, and as many more as ``least`` vectors take."""
        away = lambda rows: np.sqrt(((self.centroids[rows] - query) ** 2).sum(axis=1))
        seen = np.zeros(len(self.centroids), dtype=bool)
        seen[0] = True
        waiting = [(float(away([0])[0]), 0)]
        best, slack, reached, held = waiting[0][0], 4 * GRAPH_LINKS, [], 0
        while waiting:
            distance, at = heapq.heappop(waiting)
            best = min(best, distance)
            if distance > ratio * best and held >= least:
                slack -= 1  # a few steps beyond the bound find ways around it
                if slack < 0:
                    break
            reached.append((distance, at))
            held += sizes[at]
            fresh = self.links[at][~seen[self.links[at]]]
            seen[fresh] = True
            for found in zip(away(fresh).tolist(), fresh.tolist()):
                heapq.heappush(waiting, found)
        chosen, held = [], 0
        for distance, at in sorted(reached):
            if distance > ratio * best and held >= least:
                break
            chosen.append(at)
            held += sizes[at]
        return chosen


def best_matches(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and scores of its ``k`` largest inner products, ties to the smaller id."""
    for query, rough in zip(queries, queries @ vectors.T):
        if len(rough) > k:
            some = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max()))
        else:
            some = np.arange(len(rough))
        scores = (vectors[some] * query).sum(axis=1)  # the same sum for equal vectors, unlike a matrix product's
        order = np.lexsort((ids[some], -scores))[:k]
        yield some[order], scores[order]


def nearest_neighbours(rows: DataFrame, is_query, k: int, search_ratio: float = SEARCH_RATIO) -> DataFrame:
    """The ``k`` rows of largest inner product with each query, found in the posting lists.

    ``rows`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    have products with those of their own length only, so each length is searched apart.  ``is_query`` is a condition that picks the queries.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.  A query is never its own neighbour; repeated rows count
    once.  Rows with a null id, or a vector that is null, empty, zero or not
    finite, take no part.
    """
    spark = rows.sparkSession
    known = rows.filter(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    lengths = known.groupBy(F.size("embedding").alias("length")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.xxhash64("vec_id", "embedding")).alias("distinct"), F.max(norm).alias("longest"))
    found = []
    for r in lengths.orderBy("length").collect():
        same = known.filter(F.size("embedding") == r["length"])
        if r["distinct"] < r["rows"]:
            same = stored(same.dropDuplicates(["vec_id", "embedding"]), "distinct-vectors")
        found.append(_search(same, r["distinct"], r["longest"], k, search_ratio))
    return functools.reduce(DataFrame.unionByName, found) if found else spark.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double")


def _search(known: DataFrame, total: int, longest: float, k: int, search_ratio: float) -> DataFrame:
    """The search over ``total`` distinct rows with vectors of one length, the largest norm being ``longest``."""
    sample = known.orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE_ROWS).select("vec_id", "embedding").toArrow()
    sampled = _matrix(sample["embedding"])[np.unique(sample["vec_id"].to_numpy(), return_index=True)[1]]
    centroids = fit_centroids(lifted(sampled, longest), min(MAX_CENTROIDS, -(-total // LIST_SIZE)))
    sampled_lists = _distances(lifted(sampled, longest), centroids).argmin(axis=1)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = _distances(lifted(_matrix(batch["embedding"]), longest), centroids)
            order = np.argsort(away, axis=1)[:, :MAX_LISTS]
            ranked = np.take_along_axis(away, order, axis=1)
            row, place = np.nonzero(ranked <= BOUNDARY_RATIO * ranked[:, :1])
            taken = batch.select(["vec_id", "embedding"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(order[row, place].astype(np.int32)), *taken.columns],
                                             ["list", "vec_id", "embedding"])

    lists = stored(known.mapInArrow(listed, "list int, vec_id long, embedding " + dict(known.dtypes)["embedding"]), "posting-lists")
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for r in lists.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK_SIZE))
    # Every vector stands in at most MAX_LISTS lists, so this many entries hold k others than the query.
    least = MAX_LISTS * (k + 1)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(centroids)
        for batch in batches:
            found, bounds = [], np.full(batch.num_rows, -np.inf)
            queries = _matrix(batch["embedding"]) if batch.num_rows else np.zeros((0, sampled.shape[1]))
            for i, vector in enumerate(queries):
                query = np.append(vector / np.linalg.norm(vector), 0.0)
                chosen = graph.near(query, search_ratio, sizes, least)
                found += [(i, at, b) for at in chosen for b in range(blocks[at])]
                # The sampled vectors of these lists will be found, so nothing below the k-th best of them is needed.
                scores = sampled[np.isin(sampled_lists, chosen)] @ vector
                if len(scores) > k:
                    bounds[i] = np.partition(scores, -k - 1)[-k - 1]
            row, at, block = np.array(found, dtype=np.int32).reshape(-1, 3).T
            taken = batch.select(["vec_id", "embedding"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(block), *taken.columns, pa.array(bounds[row])],
                                             ["list", "block", "vec_id", "embedding", "least_score"])

    vector = "embedding " + dict(known.dtypes)["embedding"]
    reads = known.filter("is_query").mapInArrow(searched, f"list int, block int, vec_id long, {vector}, least_score double")
    counts = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("list") + 1) if blocks.max() > 1 else F.lit(1)
    entries = lists.select("list", F.pmod(F.xxhash64("vec_id"), counts).cast("int").alias("block"), "vec_id", "embedding")
    cells = entries.withColumn("least_score", F.lit(None).cast("double")).unionByName(reads)

    def scored(cell: pa.Table) -> pa.Table:
        least_scores = cell["least_score"].to_numpy()
        asks = ~np.isnan(least_scores)
        ids, vectors = cell["vec_id"].to_numpy(), _matrix(cell["embedding"])
        own, found = np.flatnonzero(~asks), []
        for at in np.array_split(np.flatnonzero(asks), 1 + asks.sum() // 512):
            for query, (places, scores) in zip(at, best_matches(vectors[at], vectors[own], ids[own], k + 1)):
                other = (ids[own][places] != ids[query]) & (scores >= least_scores[query] - 1e-9 * (1 + abs(least_scores[query])))
                found.append((np.full(other.sum(), ids[query]), ids[own][places][other], scores[other]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    near = cells.groupBy("list", "block").applyInArrow(scored, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
