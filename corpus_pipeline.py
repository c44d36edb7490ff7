"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept.  All but the last return
documents with the columns that came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetday.llm.mixing import mixed_documents
from fleetday.llm.packing import pack_documents
from fleetday.llm.passages import repeated_passages, without_passages
from fleetday.llm.simhash import one_per_group
from fleetday.llm.toxicity import score_toxicity
from fleetday.session import settled
from fleetday.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not predicted to be toxic."""
    return score_toxicity(docs, read_table(spark, data_dir, "labels")).filter("predicted = 0").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more from all documents that hold them but one."""
    return without_passages(docs, settled(lambda: repeated_passages(docs), "passages"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights; a document taken twice comes twice."""
    return mixed_documents(docs, weights=[5, 2, 1], share=1.5)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences of 2048 words."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settled(lambda: stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
