"""Toxicity of texts: gradient-boosted trees over dense features, calibrated.

The features of a text are densities: how much of it is insults and threats, how
near they stand to a second person, how much is in capitals or exclamation
marks, and how many insults are disguised.  A fixed list of insults covers four
languages; words that the labelled texts show to be as telling join a second
list.  Trees turn the features into a raw score, and isotonic regression, fitted
on other documents than the trees, turns that into the share of toxic documents
at such a score.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.session import short_batches, stored
from fleetday.sources.tables import read_table

#: Words that insult a person, in English, German, French and Spanish.
INSULTS = frozenset("""
    arsehole asshole bastard bitch bonehead clown coward creep cretin crybaby degenerate dimwit disgrace disgusting
    dumb dumbass failure fool freak garbage idiot idiotic imbecile jerk liar loser lowlife moron moronic nitwit
    parasite pathetic pig psycho rat retard scum scumbag shithead slut stupid trash useless vermin whore worthless
    abschaum arschloch bastard blöd blödmann depp drecksau dumm dummkopf ekelhaft erbärmlich feigling hurensohn
    idiotisch miststück nichtsnutz schlampe schwachkopf trottel versager widerlich wichser
    abruti bouffon connard conne connasse crétin débile enculé imbécile lâche minable ordure pourriture racaille
    raté salaud salope stupide
    asqueroso basura cabrón cobarde escoria estúpido estúpida gilipollas idiota imbécil inútil mierda patético
    payaso perdedor puta zorra
""".split())
#: Words that threaten or wish harm, in the same languages.
THREATS = frozenset("""
    kill murder hang shoot stab strangle beat burn die rot suffer hate
    töten umbringen ermorden verrecken hasse sterben
    tuer crever crève mourir déteste
    matar morir muere odio
""".split())
#: Second-person words, in the same languages.
SECOND_PERSON = frozenset("""
    you your yours yourself youre u ur
    du dich dir dein deine euch ihr
    tu te toi ton ta tes vous votre vos
    tú ti usted ustedes vosotros
""".split())
#: Characters that stand in for letters in disguised words.
STAND_INS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": "", ".": "", "-": "", "_": ""})
FEATURES = ["insults", "insult_count", "threats", "near_second_person", "second_person", "capitals", "exclamations",
            "punctuation", "disguised", "length", "telling_words", "telling_count"]

#: Labelled documents that the trees and the calibration are fitted on, at most.
TRAINING_ROWS = 20_000
#: Evidence (in nats) that a word marks toxic texts before it joins the lexicon; one in exp(EVIDENCE) words would by chance.
EVIDENCE = 8.0
WORDS = re.compile(r"[^\W\d_]+")
#: Words that may be disguised, the characters that may disguise them, and such characters at either end.
RUNS = re.compile(r"[\w@$!*.\-]+")
_SIGN = r"[\d@$!*.\-_]"
SIGNS, OUTER_SIGNS = re.compile(_SIGN), re.compile(rf"\A{_SIGN}+|(?<!{_SIGN}){_SIGN}+\Z")


def text_features(text: str | None, telling: frozenset[str] = frozenset()) -> list[float]:
    """The features named in ``FEATURES``; all zero for a null or empty text."""
    text = text or ""
    words = WORDS.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    n, letters = len(words), sum(map(len, words))
    insults = [i for i, w in enumerate(words) if w in INSULTS or w in telling]
    learnt = sum(w in telling for w in words)
    people = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    gap = np.abs(np.array(insults)[:, None] - _neighbours(insults, people)).min() if insults and people else math.inf
    disguised = sum(w.translate(STAND_INS) in INSULTS for w in _with_signs_inside(text.lower()))
    capitals = sum(len(r) for r in re.findall(r"[A-ZÀ-ÖØ-Þ]{2,}", text))
    marks = text.count("!")
    punctuation = marks + sum(map(text.count, "?.,;:*%$&#@"))
    return [100 * len(insults) / n, math.log1p(len(insults)), 100 * sum(w in THREATS for w in words) / n,
            1 / (1 + gap), len(people) / n, capitals / letters, marks / n, punctuation / n, 100 * disguised / n, math.log(n),
            100 * learnt / n, math.log1p(learnt)]


def _with_signs_inside(text: str) -> list[str]:
    """Runs of letters and signs, from their first letter to their last, that have a sign between."""
    inner = (OUTER_SIGNS.sub("", run) for run in RUNS.findall(text) if SIGNS.search(run))
    return [word for word in inner if SIGNS.search(word)]


def _neighbours(places: list[int], others: list[int]) -> np.ndarray:
    """The places in ``others`` next below and above each of ``places``."""
    at = np.searchsorted(others, places)
    others = np.array(others)
    return np.stack((others[np.maximum(at - 1, 0)], others[np.minimum(at, len(others) - 1)]), axis=1)


def _features(telling: frozenset[str]) -> Column:
    """The features of column ``text`` as a vector."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, telling) for t in texts], dtype=object)

    return array_to_vector(features("text")).alias("features")


def telling_words(rows: DataFrame) -> frozenset[str]:
    """Words of ``text`` that stand in toxic texts far more often than ``toxic`` (0 or 1) is 1 overall."""
    share = rows.agg(F.avg("toxic")).first()[0]
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    seen = rows.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("texts"), F.avg("toxic").alias("toxic"))
    part = lambda p, q: F.when(p > 0, p * F.log(p / q)).otherwise(0.0)
    evidence = F.col("texts") * (part(F.col("toxic"), F.lit(share)) + part(1 - F.col("toxic"), F.lit(1 - share)))
    found = seen.withColumn("evidence", evidence).filter(
        (F.col("toxic") >= max(0.5, 2 * share)) & (F.col("evidence") >= EVIDENCE))
    return frozenset(r["word"] for r in found.select("word").collect())


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(_fold(doc_id) == 0, F.lit(False))


def _fold(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS):
    """Fit on the labelled documents that are not held out; returns a function from a text column's frame to scores.

    Fits on at most ``max_rows`` of them, chosen by a hash of the id; rows with a
    null id or label do not count.  The function adds ``score`` to a frame with
    ``text``.  Without labels of both kinds it is the share of toxic ones, or 0.
    """
    known = labels.filter("doc_id is not null and toxic is not null").select(
        "doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = known.filter(_fold("doc_id") != 0).orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "toxic", (_fold("doc_id") == 1).alias("calibrates"), "text")
    rows = stored(rows, "labelled-texts")
    kinds = {bool(r["calibrates"]): (r["least"], r["most"], r["mean"]) for r in rows.groupBy("calibrates").agg(
        F.min("toxic").alias("least"), F.max("toxic").alias("most"), F.avg("toxic").alias("mean")).collect()}
    mixed = {k for k, (least, most, _) in kinds.items() if least < most}
    if not mixed:
        share = max((mean for *_, mean in kinds.values()), default=0.0)
        return lambda frame: frame.withColumn("score", F.lit(float(share)))

    # Too few labels for two groups: one serves for both.
    telling = telling_words(rows.filter(F.col("calibrates") == (False not in mixed)))
    rows = stored(rows.select("toxic", "calibrates", _features(telling)), "toxicity-training").coalesce(1).persist()
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(
        rows.filter(F.col("calibrates") == (False not in mixed)))
    raw = vector_to_array("probability")[1].alias("raw")
    calibration = trees.transform(rows.filter(F.col("calibrates") == (True in mixed))).select("toxic", raw)
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(calibration)
    rows.unpersist()

    def scored(frame: DataFrame) -> DataFrame:
        row = F.struct(*frame.columns).alias("row")
        found = trees.transform(frame.select(row, _features(telling)))
        return isotonic.transform(found.select("row", raw)).select("row.*", F.col("score"))

    return scored


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document from 0 to 1 by its whole text.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1).  Returns all columns of ``docs`` in the struct ``doc``, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    short_batches(docs.sparkSession)
    score = toxicity_model(docs, labels, max_rows)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), held_out("doc_id").alias("held_out"), "text")
    return score(rows).select("doc", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, read_table(spark, data_dir, "labels")).select(
        "doc.doc_id", "held_out", "score", "predicted")
