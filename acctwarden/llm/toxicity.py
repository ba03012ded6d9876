"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

Features are rates that do not depend on a text's length or language: the
density and strength of lexicon words, lexicon words close to a second-person
pronoun, capitals, punctuation, and words written with digits or signs among
their letters.  The lexicon holds a few common insults and the words and word
beginnings that labelled toxic texts use far more often than others.

The model is fitted on a sample of labelled rows bounded by ``FIT_ROWS``, three
parts for the trees and one for the calibration.  Scoring reads every whole
text where it lies, without a shuffle.  Null and empty texts have all-zero
features and get the score of such a text.  Labels with a null id or mark are
left out; a document with conflicting labels counts as toxic.  With no toxic or
no clean label the score is the same for all: the share of toxic labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from acctwarden.llm.common import read, stored

#: At most about this many labelled documents are used for fitting.
FIT_ROWS = 20_000
#: At most this many learned lexicon entries, the most telling first.
LEXICON = 5_000
#: The log odds that an entry needs at least: ten times as likely in toxic texts.
TELLING = 2.3
THRESHOLD = 0.3
#: Common insults that start the lexicon when labels are few.
INSULTS = ("idiot", "stupid", "moron", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown", "dumb", "ugly")
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself ur du dich dir dein deine euch tu te toi ton ta vous votre tú ti tus usted".split())
#: Signs and digits that stand for letters in disguised words.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, ".": None, "-": None, "_": None})
NEAR = 5
STEMS = (4, 5, 6)
FEATURES = ("lexicon_density", "lexicon_hits", "lexicon_strength", "near_person", "person_density",
            "capitals", "shouted", "punctuation", "exclamations", "disguised")

TOKEN = re.compile(r"\S+")
EDGES = ".,;:!?\"'()[]{}<>«»„“”¿¡…"
INNER = re.compile(r"[^\W\d_][\d@$!*._-]+[^\W\d_]")
MARKS = re.compile(r"[!-/:-@\[-`{-~]")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")


def terms(word: str) -> list[str]:
    """The lexicon entries a word may match: itself and, marked by a star, its beginnings."""
    return [word, *[f"{word[:n]}*" for n in STEMS if len(word) > n]]


def vocabulary(text: str | None) -> Counter:
    """The lower-case words of a text without outer punctuation, disguised letters restored."""
    found: Counter = Counter()
    for word, n in Counter((text or "").lower().split()).items():
        word = word.strip(EDGES)
        found[word.translate(DISGUISE) if INNER.search(word) else word] += n
    return found


def learned_lexicon(labelled: DataFrame, size: int = LEXICON) -> dict[str, float]:
    """Entries whose presence raises the odds of the toxic label, with their log odds.

    An entry needs five toxic documents, log odds of ``TELLING`` and three
    standard errors above zero, which keeps out words that are merely rare or
    belong to one language.
    """
    @F.pandas_udf("array<string>")
    def entries(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({e for w in vocabulary(t) if w for e in terms(w)}))

    counts = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    bad, good = counts.get(1, 0), counts.get(0, 0)
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    found = (labelled.select("toxic", F.explode(entries("text")).alias("entry")).groupBy("entry")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
             .where("bad >= 5").withColumn("odds", odds).where(F.col("odds") > F.greatest(3 * error, F.lit(TELLING)))
             .orderBy(F.desc(F.col("odds") / error), "entry").limit(size))
    return dict.fromkeys(INSULTS, 4.0) | {r["entry"]: r["odds"] for r in found.collect()}


def features(text: str | None, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one text."""
    text = text or ""
    words = vocabulary(text)
    total, letters = max(1, sum(words.values())), max(1, len(text))
    weight = {w: max((lexicon.get(e, 0.0) for e in terms(w)), default=0.0) for w in words}
    hits = {w for w, v in weight.items() if v > 0}
    hit = sum(words[w] for w in hits)
    near = 0  # lexicon words within reach of a pronoun before or after them
    if hits and not SECOND_PERSON.isdisjoint(words):
        order = [w.strip(EDGES) for w in text.lower().split()]
        order = [w.translate(DISGUISE) if INNER.search(w) else w for w in order]
        for step in (1, -1):
            person = None
            for i, w in enumerate(order[::step]):
                if w in SECOND_PERSON:
                    person = i
                elif w in hits and person is not None and i - person <= NEAR:
                    near += 1
    capitals = len(CAPITAL.findall(text))
    return (hit / total, float(min(hit, 20)), sum(weight[w] for w in hits), near / total,
            sum(n for w, n in words.items() if w in SECOND_PERSON) / total, capitals / letters,
            sum(1 for w in text.split() if len(w) > 2 and w.isupper()) / total if capitals > 2 else 0.0,
            len(MARKS.findall(text)) / letters, text.count("!") / letters, len(INNER.findall(text)) / total)


def with_features(df: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace ``text`` by the columns of ``FEATURES``."""
    rest = [f for f in df.schema if f.name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([features(t, lexicon) for t in batch.column("text").to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), *map(pa.array, values.T.copy())], [*(f.name for f in rest), *FEATURES])

    return df.mapInArrow(measure, StructType([*rest, *(StructField(name, DoubleType()) for name in FEATURES)]))


class Toxicity:
    """A fitted model: the lexicon, the trees and their calibration."""

    def __init__(self, lexicon: dict[str, float], model: PipelineModel | None, share: float):
        self.lexicon, self.model, self.share = lexicon, model, share

    def score(self, docs: DataFrame) -> DataFrame:
        """The columns of ``docs`` but ``text``, with ``score`` from 0 to 1."""
        measured = with_features(docs, self.lexicon)
        if self.model is None:
            return measured.drop(*FEATURES).withColumn("score", F.lit(self.share))
        done = self.model.transform(measured)
        # The trees' own probability orders documents within one step of the calibration.
        fine = vector_to_array("probability")[1]
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.99 * F.col("calibrated") + 0.01 * fine))
        return done.select(*[c for c in docs.columns if c != "text"], score.alias("score"))


def fit(labelled: DataFrame, rows: int = FIT_ROWS, trees: int = 20, depth: int = 4) -> Toxicity:
    """Fit on ``labelled`` (doc_id, text, toxic)."""
    n = labelled.count()
    lot = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1e6
    data = stored(labelled.where(lot < rows / max(n, rows)).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(4))))
    kinds = {(r["toxic"], r["part"] == 0) for r in data.select("toxic", "part").distinct().collect()}
    lexicon = learned_lexicon(data.where("part > 0")) if kinds else dict.fromkeys(INSULTS, 4.0)
    if len(kinds) < 4:  # a class is missing from one of the parts
        share = data.agg(F.avg("toxic")).first()[0]
        return Toxicity(lexicon, None, share or 0.0)
    measured = stored(with_features(data.select("text", "part", "toxic"), lexicon))
    boosted = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                               GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=1)])
    model = boosted.fit(measured.where("part > 0"))
    held = model.transform(measured.where("part = 0"))
    isotonic = IsotonicRegression(labelCol="toxic", featuresCol="probability", featureIndex=1, predictionCol="calibrated").fit(held)
    return Toxicity(lexicon, PipelineModel([*model.stages, isotonic]), 0.0)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of the documents that have a label."""
    marks = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")))
    return docs.select("doc_id", "text").join(marks, "doc_id")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, by a model of those that have a label."""
    model = fit(labelled_documents(docs, labels))
    whole = docs.select(F.struct("*").alias("row"), "text")  # keeps the columns apart from those of the model
    return model.score(whole).where(F.col("score") < threshold).select("row.*")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that never sees the labels of held-out ones."""
    held = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = fit(labelled_documents(docs.where(~held), read(spark, root, "labels")))
    return model.score(docs).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
