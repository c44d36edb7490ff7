"""A Merkle tree over a dataset: one digest for all documents, and a proof for each.

Every document is a leaf.  The leaves of a source form a tree, and the roots of the
sources form one above them, which ends in the digest of the dataset.  In a tree,
every ``FANOUT`` nodes in a row have a parent, whose digest is that of theirs.

Conditional aggregates spread the children of a parent over ``FANOUT`` columns, its
slots.  All slots in a row give the parent's digest, and all but a child's own are
its siblings: the proof that the child belongs under the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetday.session import stored

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_SLOTS = [f"slot_{i}" for i in range(FANOUT)]


def _leaf(text: str) -> Column:
    """Digest of a document whose text is in column ``text``; lengths keep neighbouring fields apart."""
    values = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, counted from 0 in each ``tree``, and ``nodes``, how many the tree has.

    The leaves are dealt to tasks by ranges of the order, so a tree of any size
    is counted by many tasks, and only their totals are summed up.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # These ids hold the number of the task above 33 bits with the number of the row.
    rows = stored(ranges.withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("range", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    starts = (rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("here"))
              .withColumn("before", F.sum("here").over(tree.orderBy("range")) - F.col("here"))
              .withColumn("nodes", F.sum("here").over(tree)).drop("here"))
    return rows.join(starts, ["tree", "range"]).withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop(
        "at", "range", "first", "before")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of all trees that have more than one node on this one."""
    slot = F.pmod("place", F.lit(FANOUT))
    spread = nodes.filter("nodes > 1").groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(
        F.max(F.ceil(F.col("nodes") / FANOUT)).alias("nodes"), *[F.max(F.when(slot == i, F.col("digest"))).alias(s) for i, s in enumerate(_SLOTS)])
    return spread.withColumn("digest", F.sha2(F.concat_ws("", *_SLOTS), 256))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees above their leaves, up to where each has one node."""
    most, level, found = leaves.agg(F.max("nodes")).first()[0] or 0, leaves, []
    while most > 1:
        level = stored(_parents(level), "tree-level")
        found.append(level)
        most = -(-most // FANOUT)
    return found


def _proved(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Adds the ``top`` of each node's tree and ``proof``, its siblings before and after on each level up to there."""
    if not levels:
        return nodes.withColumn("top", F.col("digest")).withColumn(
            "proof", F.array().cast("array<struct<before:string,after:string>>"))
    above = _proved(levels[0], levels[1:]).select(
        "tree", F.col("place").alias("run"), F.struct(*_SLOTS).alias("above"), F.col("top").alias("above_top"), F.col("proof").alias("above_proof"))
    slot = F.pmod("place", F.lit(FANOUT))
    before = F.concat_ws("", *[F.when(slot > i, F.col(f"above.{s}")) for i, s in enumerate(_SLOTS)])
    after = F.concat_ws("", *[F.when(slot < i, F.col(f"above.{s}")) for i, s in enumerate(_SLOTS)])
    siblings = F.array(F.struct(before.alias("before"), after.alias("after")))
    # A tree of one node has nothing above it.
    alone = F.array().cast("array<struct<before:string,after:string>>")
    return nodes.withColumn("run", F.expr(f"place div {FANOUT}")).join(above, ["tree", "run"], "left").select(
        *nodes.columns, F.coalesce("above_top", "digest").alias("top"),
        F.coalesce(F.concat(siblings, "above_proof"), alone).alias("proof"))


def dataset_proofs(docs: DataFrame, received: str = "text") -> DataFrame:
    """The digest of a dataset, with the place of every document in it.

    ``docs`` has the columns ``FIELDS``; others are ignored, except ``received``:
    the texts as they arrived somewhere, to be checked against the dataset.

    Returns one row per document: ``doc_id``, ``leaf``, ``received_leaf`` (the leaf
    that the received text gives), ``subroot`` (of its source), ``root``, and
    ``proof``: for each level from the leaf to the root, the joined digests
    of the siblings ``before`` and ``after`` the node.  Documents without a source form
    the first source.  Nulls in any column count as values of their own, and
    repeated rows are leaves of their own.
    """
    # A name that is never null and sorts like the source.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = stored(docs.select(tree, "doc_id", _leaf("text").alias("digest"), _leaf(received).alias("received_leaf")), "document-digests")
    leaves = _placed(leaves, ["doc_id", "digest"])
    levels = _levels(leaves)

    tops = [level.filter("nodes = 1").select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest") for level in [leaves, *levels]]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.unionByName(more)
    subroots = _placed(subroots, ["source"])
    roots = _proved(subroots, _levels(subroots)).select(
        F.col("source").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("source_proof"))
    return _proved(leaves, levels).join(roots, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "received_leaf", F.col("top").alias("subroot"), "root",
        F.concat("proof", "source_proof").alias("proof"))


def folded(leaf: str, proof: str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def check_received(docs: DataFrame, received: str) -> DataFrame:
    """Check each document's text as received in column ``received`` against the root of the dataset.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of all siblings
    in order), ``folded_root`` (what the received text leads to) and ``verified``.
    """
    siblings = F.flatten(F.transform("proof", lambda level: F.array(level["before"], level["after"])))
    checked = dataset_proofs(docs, received).withColumn("folded_root", folded("received_leaf", "proof"))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
