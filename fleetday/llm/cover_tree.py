"""Near-duplicate embeddings: all pairs above a cosine threshold, by cover trees.

Vectors are scaled to length one, where a cosine threshold is a distance.  A
cover tree holds nested levels of centres whose radii halve from level to
level; every vector lies within its centre's covering radius.  Two nodes are
compared by their centres: further apart than both covering radii plus the
threshold distance, no pair below them can match; so close that even their
furthest vectors match, all pairs count without being visited.

The top levels are laid over a bounded sample and deal the vectors to shards;
node pairs that survive the bounds become tasks, in which both sides get trees
of their own, traversed together down to exact cosines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetday.llm.cells import comparison_cells
from fleetday.llm.components import connected_components
from fleetday.llm.linking import Linked
from fleetday.session import stored
from fleetday.sources.tables import read_table

#: Vectors that the top levels are laid over, and the most shards that they make.
SAMPLE_ROWS = 4096
MAX_SHARDS = 256
#: Distinct vectors that a shard is meant to hold.
SHARD_SIZE = 4096
#: Nodes of no more vectors are not divided further.
LEAF_SIZE = 32
#: Slack of distance bounds, far above rounding errors; pairs within it are computed exactly.
SLACK = 1e-7


class Node:
    """Vectors ``rows`` (positions), all within ``radius`` of the vector at ``centre``."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: int, level_radius: float):
        away = _distances(vectors[rows], vectors[centre][None])[:, 0]
        self.rows, self.centre, self.radius = rows, centre, float(away.max())
        self.children: list[Node] = []
        if len(rows) <= LEAF_SIZE or self.radius == 0:
            return
        while level_radius / 2 >= self.radius:
            level_radius /= 2
        for c, members in cover(vectors, rows, centre, level_radius / 2):
            self.children.append(Node(vectors, members, c, level_radius / 2))


def cover(vectors: np.ndarray, rows: np.ndarray, centre: int, radius: float) -> list[tuple[int, np.ndarray]]:
    """Centres among ``rows``, ``centre`` first, each over ``radius`` from the others, and the rows that each covers."""
    found = []
    while len(rows):
        near = _distances(vectors[rows], vectors[centre][None])[:, 0] <= radius
        near |= rows == centre
        found.append((centre, rows[near]))
        rows = rows[~near]
        centre = rows[0] if len(rows) else -1
    return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


class Matches:
    """Counts each vector's links, weighted by copies, and groups linked vectors."""

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, threshold: float):
        self.vectors, self.copies, self.threshold = vectors, copies, threshold
        self.reach = float(np.sqrt(2 - 2 * threshold))
        self.links, self.groups = np.zeros(len(vectors), dtype=np.int64), Linked(len(vectors))

    def traverse(self, a: Node, b: Node) -> None:
        """Find the pairs between two trees, or within one if both are the same node."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if a is not b and self._all_match(a, b):
                self.links[a.rows] += self.copies[b.rows].sum()
                self.links[b.rows] += self.copies[a.rows].sum()
                first = np.full(len(a.rows) + len(b.rows), a.rows[0])
                self.groups.link(np.concatenate((a.rows, b.rows)), first)
            elif not a.children and not b.children:
                self._exact(a, b)
            else:
                pairs += self._closer(a, b)

    def _all_match(self, a: Node, b: Node) -> bool:
        apart = _distances(self.vectors[[a.centre]], self.vectors[[b.centre]])[0, 0]
        return apart + a.radius + b.radius <= self.reach - SLACK

    def _closer(self, a: Node, b: Node) -> list[tuple[Node, Node]]:
        """Pairs of child nodes that the covering radii do not rule out; pairs of single vectors are settled at once."""
        left, right = a.children or [a], b.children or [b]
        radius_a, radius_b = (np.array([n.radius for n in side]) for side in (left, right))
        at_a, at_b = (np.array([n.centre for n in side]) for side in (left, right))
        size_a, size_b = (np.array([len(n.rows) for n in side]) for side in (left, right))
        found, step = [], max(1, (1 << 20) // len(right))
        for at in range(0, len(left), step):
            some = slice(at, at + step)
            cosines = self.vectors[at_a[some]] @ self.vectors[at_b].T
            apart = np.sqrt(np.maximum(0, 2 - 2 * cosines))
            near = apart <= radius_a[some][:, None] + radius_b + self.reach + SLACK
            if a is b:
                near &= np.arange(len(left))[some][:, None] <= np.arange(len(right))
            single = (size_a[some] == 1)[:, None] & (size_b == 1)
            i, j = np.nonzero(near & single & (cosines >= self.threshold))
            apart_rows = at_a[some][i] != at_b[j]
            self._count(at_a[some][i[apart_rows]], at_b[j[apart_rows]])
            found += [(left[at + x], right[y]) for x, y in zip(*np.nonzero(near & ~single))]
        return found

    def _exact(self, a: Node, b: Node) -> None:
        step = max(1, (1 << 20) // len(b.rows))
        for at in range(0, len(a.rows), step):
            rows = a.rows[at:at + step]
            match = self.vectors[rows] @ self.vectors[b.rows].T >= self.threshold
            if a is b:
                match &= rows[:, None] < b.rows
            i, j = np.nonzero(match)
            self._count(rows[i], b.rows[j])

    def _count(self, i: np.ndarray, j: np.ndarray) -> None:
        np.add.at(self.links, i, self.copies[j])
        np.add.at(self.links, j, self.copies[i])
        self.groups.link(i, j)


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as vectors of length one, in double precision."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of huge and tiny values in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: str):
    """Whether a vector has a direction: not null or empty, all components finite, not all zero."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(known & F.exists(vector, lambda x: x != 0), F.lit(False))


def _top_centres(vectors: DataFrame, wanted: int) -> dict[int, np.ndarray]:
    """Centres by number of dimensions: levels of halving radius over a sample, until there are ``wanted``."""
    sample = vectors.orderBy(F.xxhash64("key")).select("unit_of").limit(SAMPLE_ROWS).toArrow()["unit_of"]
    found = {}
    sizes = np.array([len(v) for v in sample])
    for dims in np.unique(sizes):
        points = _unit(sample.take(pa.array(np.flatnonzero(sizes == dims))))
        radius, centres = 2.0, [(0, None)]
        while len(centres) < wanted and radius > 1e-3:
            radius /= 2
            centres = cover(points, np.arange(len(points)), 0, radius)
        largest = sorted(centres, key=lambda c: 0 if c[1] is None else -len(c[1]))[:wanted]
        found[int(dims)] = points[[c for c, _ in largest]]
    return found


def _shard(vectors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Add ``shard``, the nearest centre, and ``away``, the distance from it."""
    def nearest(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch["unit_of"]])
            shard, away = np.zeros(len(sizes), dtype=np.int32), np.full(len(sizes), 2.0)
            for dims in np.unique(sizes):
                if dims in centres:
                    rows = np.flatnonzero(sizes == dims)
                    apart = _distances(_unit(pa.chunked_array([batch["unit_of"].take(pa.array(rows))])), centres[dims])
                    shard[rows], away[rows] = apart.argmin(axis=1), apart.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard), pa.array(away)],
                                             [*batch.schema.names, "shard", "away"])

    return vectors.mapInArrow(nearest, T.StructType([*vectors.schema, T.StructField("shard", T.IntegerType()),
                                                     T.StructField("away", T.DoubleType())]))


def _surviving_pairs(vectors: DataFrame, centres: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Pairs of shards that the covering radii do not rule out; at most MAX_SHARDS squared for each vector size."""
    radii = {(r["dims"], r["shard"]): r["radius"] for r in
             vectors.groupBy("dims", "shard").agg(F.max("away").alias("radius")).collect()}
    pairs = []
    for dims, points in centres.items():
        apart = _distances(points, points)
        own = [(s, radii[dims, s]) for s in range(len(points)) if (dims, s) in radii]
        pairs += [(dims, a, b) for a, ra in own for b, rb in own
                  if a < b and apart[a, b] <= ra + rb + reach + SLACK]
    return vectors.sparkSession.createDataFrame(pairs, "dims int, low int, high int")


def near_duplicate_vectors(rows: DataFrame, threshold: float, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Link vectors of one ``label`` whose cosine is at least ``threshold``, which must be above zero.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Returns one row per input row: ``vec_id``, ``n_links`` (other rows
    linked directly, copies included), ``component_id`` (smallest ``vec_id``
    reachable by links) and ``kept`` (whether that is the row's own).  A row with
    a null label, or a vector that is null, empty, zero or not finite, links
    with nothing and is kept; so do vectors of different length.
    """
    able = F.col("label").isNotNull() & usable("embedding")
    direction = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))  # makes negative zero plain zero
    keyed = rows.select("vec_id", F.when(able, F.xxhash64("label", direction)).alias("key"), "label", "embedding")
    distinct = stored(keyed.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("unit_of")).withColumn("dims", F.size("unit_of")), "distinct-vectors")
    links = stored(_links(distinct, threshold, shard_size), "vector-links")

    groups = connected_components(links, "key", "linked_to").withColumnRenamed("node", "key")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    grouped = distinct.select("key", "least_id", "copies").join(groups, "key", "left").join(counts, "key", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "key"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = grouped.join(least, "component").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (keyed.select("vec_id", "key").join(found, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links(distinct: DataFrame, threshold: float, shard_size: int) -> DataFrame:
    """``key``, its number of ``links`` found in one cell, and ``linked_to``, a vector that it reaches there."""
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    reach = float(np.sqrt(2 - 2 * threshold))
    centres = _top_centres(distinct, min(MAX_SHARDS, -(-largest // shard_size)))
    vectors = stored(_shard(distinct.select("key", "copies", "label", "dims", "unit_of"), centres), "sharded-vectors")

    def linked(cell: pa.Table, within: bool, left: np.ndarray) -> pa.Table:
        vectors = _unit(cell["unit_of"])
        found = Matches(vectors, cell["copies"].to_numpy(), threshold)
        sides = [np.arange(len(vectors))] if within else [np.flatnonzero(left), np.flatnonzero(~left)]
        if all(len(s) for s in sides):
            trees = [Node(vectors, s, int(s[0]), 2.0) for s in sides]
            found.traverse(trees[0], trees[-1])
        some = np.flatnonzero(found.links)
        keys = cell["key"].to_numpy()
        return pa.table({"key": keys[some], "links": found.links[some], "linked_to": keys[found.groups.root[some]]})

    def within_shard(cell: pa.Table) -> pa.Table:
        return linked(cell, cell["cell_a"][0] == cell["cell_b"][0], cell["in_a"].to_numpy())

    def across_shards(cell: pa.Table) -> pa.Table:
        return linked(cell, False, cell["is_low"].to_numpy())

    schema = "key long, links long, linked_to long"
    own = comparison_cells(vectors, ["label", "dims", "shard"], "key", shard_size).groupBy(
        "label", "dims", "shard", "cell_a", "cell_b").applyInArrow(within_shard, schema)
    pairs = _surviving_pairs(vectors, centres, reach)
    blocks = vectors.groupBy("label", "dims", "shard").agg(F.ceil(F.count(F.lit(1)) / shard_size).cast("int").alias("blocks"))
    low, high = (pairs.join(blocks.withColumnRenamed("shard", side).withColumnRenamed("blocks", f"{side}_blocks"),
                            ["dims", side]) for side in ("low", "high"))
    tasks = low.join(high, ["label", "dims", "low", "high"])
    block = {n: F.explode(F.sequence(F.lit(0), F.col(f"{n}_blocks") - 1)) for n in ("low", "high")}
    tasks = tasks.withColumn("low_block", block["low"]).withColumn("high_block", block["high"])
    sides = [tasks.select("label", "dims", F.col(side).alias("shard"), F.col(f"{side}_block").alias("block"),
                          "low", "high", "low_block", "high_block", F.lit(side == "low").alias("is_low"))
             for side in ("low", "high")]
    placed = vectors.join(blocks, ["label", "dims", "shard"]).withColumn(
        "block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    crossed = placed.join(sides[0].unionByName(sides[1]), ["label", "dims", "shard", "block"])
    across = crossed.groupBy("label", "dims", "low", "high", "low_block", "high_block").applyInArrow(across_shards, schema)
    return own.unionByName(across)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with one label: cosine 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)
