"""Near-duplicate documents by SimHash fingerprints within a Hamming distance.

A document's fingerprint has 64 bits, each set when most of the document's
word shingles have that bit set in their hash; documents that share most
shingles differ in few bits.  Pairs within the distance are found with
vantage-point trees.  Comparing whole fingerprints with vantage points prunes
little, since random ones all lie about 32 bits apart, so each half gets a tree
of its own: of ``k`` differing bits, one half holds at most ``k // 2``.

* Each level of a half's tree has a vantage point and splits the halves at the
  median Hamming distance from it.  The path through the levels is the shard.
* By the triangle inequality, halves within ``r`` bits of one another differ by
  at most ``r`` in their distance from any vantage point.  A fingerprint so close
  to a boundary therefore also visits the shard beyond it, and no pair is lost.
* In a shard, whole fingerprints are compared exactly.  A crowded shard is cut
  into cells (see ``cells``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.llm.cells import comparison_cells
from fleetday.llm.components import connected_components
from fleetday.llm.linking import Linked
from fleetday.session import stored
from fleetday.sources.tables import read_table

HASH_SEED = 42
#: Distinct fingerprints that a shard is meant to hold; the trees deepen with the data.
SHARD_SIZE = 2048
#: Shingles hashed at a time, which bounds the memory that a long text takes.
SHINGLE_BLOCK = 1 << 16
#: Vantage points of the levels: any two differ in half of their 32 bits, so that levels split independently.
VANTAGE_POINTS = np.array([sum(((i & j).bit_count() & 1) << j for j in range(32)) for i in range(1, 32)], dtype=np.uint32)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: lower-cased A-Z, words split at ASCII white space; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLE_BLOCK):
        spans = zip(starts[at:at + SHINGLE_BLOCK].tolist(), ends[at:at + SHINGLE_BLOCK].tolist())
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``row_key`` (a hash of id and text that tells rows apart) and ``fingerprint`` of each row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(prints.view(np.int64))],
                                             ["doc_id", "row_key", "fingerprint"])

    rows = docs.select("doc_id", row_key(), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {dict(docs.dtypes)['doc_id']}, row_key long, fingerprint long")


def row_key():
    return F.xxhash64("doc_id", "text").alias("row_key")


def _halves(values: np.ndarray) -> list[np.ndarray]:
    values = values.view(np.uint64)
    return [(values & np.uint64(0xFFFFFFFF)).astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)]


def _medians(prints: DataFrame, levels: int) -> list[list[int]]:
    """Median distance of each half from each level's vantage point, over all fingerprints."""
    half = [F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32)]
    middle = [F.percentile_approx(F.bit_count(h.bitwiseXOR(F.lit(int(v)).cast("long"))), 0.5, 1000)
              for h in half for v in VANTAGE_POINTS[:levels]]
    found = [m or 0 for m in prints.agg(*[m.alias(str(i)) for i, m in enumerate(middle)]).first()]
    return [found[:levels], found[levels:]]


def shards(prints: DataFrame, levels: int, radius: int) -> DataFrame:
    """Each fingerprint in its home shard of each half's tree, and in the lower shards that it may have neighbours in."""
    medians = _medians(prints, levels) if levels else [[], []]

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for half, (part, middle) in enumerate(zip(_halves(values), medians)):
                home, row, shard = np.zeros(len(part), dtype=np.int64), np.arange(len(part)), np.zeros(len(part), dtype=np.int64)
                for level, median in enumerate(middle):
                    distance = np.bitwise_count(part ^ VANTAGE_POINTS[level]).astype(np.int64)
                    outer = distance > median
                    near = np.where(outer, distance - radius <= median, distance + radius > median)
                    home |= outer.astype(np.int64) << level
                    shard |= outer[row].astype(np.int64) << level
                    crosses = near[row]
                    row, shard = np.concatenate((row, row[crosses])), np.concatenate((shard, shard[crosses] ^ (1 << level)))
                keep = shard <= home[row]
                row, shard = row[keep], shard[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), half, dtype=np.int32)), pa.array(shard), pa.array(values[row]),
                     pa.array(shard == home[row])], ["half", "shard", "fingerprint", "home"])

    return prints.select("fingerprint").mapInArrow(routed, "half int, shard long, fingerprint long, home boolean")


def close_pairs(prints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_distance`` bits, directly or through others.

    ``prints`` has distinct fingerprints.  A cell returns no more links than it
    has fingerprints, so a dense group yields a tree, not all its pairs.
    """
    levels = min(len(VANTAGE_POINTS), max(0, math.ceil(math.log2(max(1, prints.count()) / shard_size))))

    def compared(cell: pa.Table) -> pa.Table:
        values, home, in_a = (cell[c].to_numpy() for c in ("fingerprint", "home", "in_a"))
        bits, linked = values.view(np.uint64), Linked(len(values))
        whole = cell["cell_a"][0] == cell["cell_b"][0]
        for left, right in [(home, home | True)] if whole else [(home & in_a, ~in_a), (~home & in_a, home & ~in_a)]:
            left, right = np.flatnonzero(left), np.flatnonzero(right)
            step = max(1, (1 << 20) // max(1, len(right)))
            for at in range(0, len(left), step):
                some = left[at:at + step]
                i, j = np.nonzero(np.bitwise_count(bits[some][:, None] ^ bits[right]) <= max_distance)
                linked.link(some[i], right[j])
        moved = np.flatnonzero(linked.root != np.arange(len(values)))
        return pa.table({"a": values[moved], "b": values[linked.root[moved]]})

    cells = comparison_cells(shards(prints, levels, max_distance // 2), ["half", "shard"], "fingerprint", 4 * shard_size)
    return cells.groupBy("half", "shard", "cell_a", "cell_b").applyInArrow(compared, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest ``doc_id`` of the group, null if all are null),
    and ``row_key``.  Null, empty and blank texts have fingerprint zero and are
    linked like any other; repeated rows fall in one group.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct, max_distance), "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "group").select("fingerprint", "group", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.format_string("%016x", "fingerprint").alias("fingerprint"), "component_id", "row_key", "group")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group, with all its columns.

    Null ids come last; among rows with one id the text's hash decides, and of
    rows equal in id and text one stays.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key"))
    winners = groups.groupBy("group").agg(first.alias("first")).select(F.col("first.row_key").alias("row_key"))
    rows = docs.select(row_key(), F.struct(*docs.columns).alias("row"))
    return rows.join(winners, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 3 bits."""
    return simhash_groups(read_table(spark, data_dir, "documents")).drop("row_key", "group")
