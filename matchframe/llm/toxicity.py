"""Toxicity scores from boosted trees over a few dense text features.

The features are rates: words of a stated and of a learned lexicon, how often
they stand near a second-person word, capitals, punctuation and disguised
spellings.  The lexicon is learned from the labelled rows too, so it covers
languages that the stated one lacks.  The labelled rows are split three ways
by hash: one part teaches the lexicon, one the trees, and one the isotonic
curve that turns the trees' output into a calibrated score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.decontamination import words_of
from matchframe.llm.tasks import ship, stored, text_bytes

SAMPLE_ROWS = 20_000   # labelled rows that a model is fitted on, about
LEXICON_WORDS = 500
LEAST_ROWS = 3         # toxic rows that hold a word before it is learned
LEAST_WEIGHT = 2.0     # log odds
THRESHOLD = 0.3
NEAR = 3               # words between an insult and a second-person word

# Insults and slurs-by-comparison in English, German, French and Spanish.
INSULTS = frozenset("""
    arsehole ass asshole bastard bitch braindead cretin clown crap creep cunt degenerate dickhead disgusting dumb
    dumbass dumbfuck failure filth fool freak fuck fucking garbage hate hideous idiot idiotic idiots imbecile jackass
    jerk kill loser losers lowlife maggot moron moronic morons parasite pathetic pig prick retard retarded scum scumbag
    shit shut slut stupid stupidity subhuman suck sucks trash twat ugly useless vermin vile wanker whore worthless
    abschaum arschloch blöd blödmann depp dreck dumm dummkopf fresse hurensohn idioten missgeburt miststück trottel
    versager wichser abruti cochon con connard connasse crétin débile imbécile merde ordure pute raclure salaud salope
    basura cabrón estúpido gilipollas idiota imbécil inútil mierda pendejo perra puta tonto
""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre "
                          "tú ti usted ustedes vosotros".split())

FEATURES = ("stated", "learned", "strongest", "hits", "near_person", "capitals", "shouted", "punctuation", "disguised",
            "length")

_UPPER = bytes(range(65, 91))
_MARKS = b"!?*#$%&@"
_DISGUISED = re.compile(rb"[A-Za-z][@$*!013457]+[A-Za-z]")


def features(text: bytes, stated: frozenset[bytes], learned: dict[bytes, float], person: frozenset[bytes]) -> list[float]:
    """The values of ``FEATURES``; all 0 for a text without words."""
    words = words_of(text)
    if not words:
        return [0.0] * len(FEATURES)
    present = set(words)
    bad = (present & stated) | (present & learned.keys())
    count = weight = near = known = 0.0
    if bad:
        at = [i for i, w in enumerate(words) if w in bad]
        count = len(at)
        known = sum(words[i] in stated for i in at)
        weight = sum(learned.get(words[i], 0.0) for i in at)
        near = sum(not person.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in at)
    n, size = len(words), len(text)
    capitals = size - len(text.translate(None, _UPPER))
    return [100 * known / n, 100 * weight / n, max((learned.get(w, 0.0) for w in bad), default=0.0),
            math.log1p(count), near / n, capitals / size, float(capitals > size / 3),
            (size - len(text.translate(None, _MARKS))) / size, len(_DISGUISED.findall(text)) / n, math.log1p(n)]


def _featured(rows: DataFrame, learned: dict[str, float], kept: list[str]) -> DataFrame:
    """The columns ``kept`` of the rows, and the texts' features as ``_values``."""
    schema = rows.select(*kept).withColumn("_values", F.array(F.lit(0.0))).schema
    stated, person = (frozenset(w.encode() for w in s) for s in (INSULTS, SECOND_PERSON))
    weights = {w.encode(): v for w, v in learned.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, raw = text_bytes(batch.column("text"))
            view, bounds = memoryview(raw), offsets.tolist()
            values = [features(bytes(view[a:b]), stated, weights, person) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(values, pa.list_(pa.float64()))], [*kept, "_values"])
    return rows.mapInArrow(run, schema)


def _learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Log odds of the words that mark toxic rows, each counted once per row."""
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    low = F.translate("text", _UPPER.decode(), _UPPER.decode().lower())
    words = F.array_distinct(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    odds = (F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("rows") - F.col("toxic") + 0.5) / (clean + 1)))
    best = (rows.select("label", F.explode(words).alias("word")).where("word != ''").groupBy("word")
            .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows")).where(F.col("toxic") >= LEAST_ROWS)
            .withColumn("odds", odds).where(F.col("odds") >= LEAST_WEIGHT)
            .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "word").limit(LEXICON_WORDS))
    return {r.word: r.odds for r in best.collect()}


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None

    def _scored(self, docs: DataFrame, keep_text: bool) -> DataFrame:
        """``docs`` with the score as ``_score``."""
        ship()
        kept = [c for c in docs.columns if keep_text or c != "text"]
        if self.trees is None:
            return docs.select(*kept, F.lit(0.0).alias("_score"))
        rows = _featured(docs, self.lexicon, kept).withColumn("_features", array_to_vector("_values"))
        raw = self.trees.transform(rows).withColumn("_raw", vector_to_array("_probability")[1])
        return self.curve.transform(raw).select(*kept, F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0)).alias("_score"))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` without its text, with ``score`` (0 to 1) and ``predicted``.

        Null and empty texts are scored like any text without words; repeated
        rows are scored one by one.
        """
        scored = self._scored(docs.drop("score", "predicted"), False)
        return scored.withColumnRenamed("_score", "score").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """The documents that score below ``THRESHOLD``, with all their columns."""
        return self._scored(docs, True).where(F.col("_score") < THRESHOLD).drop("_score")


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (text, label 0 or 1), at most about ``SAMPLE_ROWS`` of them.

    Rows with a null text or label are left out.  Without rows of both labels
    in every part the model scores 0 for all texts.
    """
    ship()
    rows = labelled.where("text is not null and label in (0, 1)").select("text", F.col("label").cast("int"))
    rows = stored(rows.withColumn("part", F.pmod(F.xxhash64("text", F.lit("part")), F.lit(10))), "labelled")
    parts = [rows.where("part < 4"), rows.where("part between 4 and 7"), rows.where("part > 7")]
    counts = {(r.p, r.label) for r in rows.select(F.expr("int(part > 3) + int(part > 7)").alias("p"), "label").distinct().collect()}
    if len(counts) < 6:
        return ToxicityModel({}, None, None)
    lexicon = _learn_lexicon(parts[0].drop("part"))

    def valued(part: DataFrame) -> DataFrame:
        found = stored(_featured(part, lexicon, ["label"]), "features").coalesce(2)
        return found.select(F.col("label").cast("double"), array_to_vector("_values").alias("_features")).cache()
    training = valued(parts[1])
    boosting = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_predicted", maxIter=20,
                             maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=1)
    boosting.set(boosting.rawPredictionCol, "_margin")
    boosting.set(boosting.probabilityCol, "_probability")
    trees = boosting.fit(training)
    training.unpersist()
    held = trees.transform(valued(parts[2])).select("label", vector_to_array("_probability")[1].alias("_raw"))
    curve = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_score").fit(held)
    return ToxicityModel(lexicon, trees, curve)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, label) of about ``rows`` labelled documents, chosen by a hash of their id."""
    labels = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").alias("label")).where("label is not null").distinct()
    share = rows / max(rows, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_id"]).select("text", "label")
