"""Mix sources to target weights, counted in words.

Every document gets a random key by hashing, so any stretch of a source in key
order is a random sample of it.  A running sum of sizes in that order tells
where the source's budget ends: words before the cut are taken, and a budget
over the source's size takes the whole source again first.

The running sum is distributed: a source's keys are cut into even ranges, the
sums of the ranges are added up first, and each range continues from there.  A
source with most of the documents has as many more ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetday.llm.words import first_words, word_count
from fleetday.operators.ranking import global_row_number
from fleetday.session import stored
from fleetday.sources.tables import read_table

#: Documents in a key range of a source that holds all of them.
RANGE_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: int) -> DataFrame:
    """Add ``number`` (place of the source by code point, null last) and ``target`` to ``source``, ``source_size``.

    ``weights`` repeat over the sources in that order and divide ``share`` times
    the size of all.  A target stops at ``max_epochs`` times its source's size;
    what is above goes to the other sources by weight, until none is above.
    """
    numbered = global_row_number(sizes, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") - 1) % len(weights) + 1)
    weighed = stored(numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs), "sources")
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    per_weight = 0.0
    while True:  # a higher rate per weight only ever stops more sources, so this ends
        stopped = F.col("most") <= per_weight * F.col("weight")
        full, open_weight = weighed.agg(F.sum(F.when(stopped, F.col("most"))),
                                        F.sum(F.when(~stopped, F.col("weight")))).first()
        if not open_weight or (rate := (total - (full or 0)) / open_weight) <= per_weight:
            break
        per_weight = rate
    return weighed.select("source", "source_size", "number",
                          F.least(F.col("most").cast("double"), per_weight * F.col("weight")).alias("target"))


def mix(rows: DataFrame, weights: list[float], share: float, max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document the mixture takes.

    ``rows`` has ``doc_id``, ``source`` and ``size`` (words, not null); all its
    columns are returned in the struct ``row``, beside ``size``, ``source_size``,
    ``target`` and ``taken``.  Documents without a source form a source of their
    own.  Equal rows may share out what is taken among themselves either way.
    """
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 1)
    # A mark that is never null lets the join below reuse the partitions of the running sum.
    mark = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("mark")
    keyed = rows.select(F.struct(*rows.columns).alias("row"), mark, "size", "doc_id", key.alias("key"))
    sizes = stored(rows.select("source", mark, "size", key.alias("key")), "document-sizes")
    ranges = -(-sizes.count() // RANGE_ROWS) or 1
    place = F.shiftright(F.shiftright("key", 32) * ranges, 31).alias("range")
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share, max_epochs), "targets")

    earlier = Window.partitionBy("mark").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy("mark", place).agg(F.sum("size").alias("in_range"))
              .withColumn("before", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)))
              .join(targets.select(mark, "source_size", "target"), "mark").drop("in_range"))
    inside = (Window.partitionBy("mark", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = keyed.withColumn("range", place).withColumn("above", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - epochs * F.col("source_size") - F.col("before") - F.col("above")
    return (summed.join(starts, ["mark", "range"])
            .select("row", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: list[float], share: float, max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """The mixture itself: each document as often as it is taken, the one at the cut only up to it.

    Keeps all columns of ``docs``; documents without words are left out.
    """
    counted = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", word_count("text").alias("size"))
    mixture = mix(counted, weights, share, max_epochs, seed).filter("taken > 0")
    parts = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    words = F.least(F.col("size"), F.col("taken") - F.col("part") * F.col("size"))
    each = mixture.select("row.doc", "size", "taken", F.explode(parts).alias("part")).withColumn("words", words)
    text = F.when(F.col("words") == F.col("size"), F.col("doc.text")).otherwise(
        first_words("doc.text", F.col("words").cast("int")))
    return each.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share one and a half times the words there are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix(docs, [5, 2, 1], 1.5).select("row.doc_id", "size", "source_size", "target", "taken")
