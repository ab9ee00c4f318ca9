"""From raw documents to token ids: the cleaning steps of a training corpus in order.

Every stage takes ``(spark, docs, root)`` and returns the documents that it
keeps, with the same columns; the last returns their token ids.  ``root`` is
the folder of the tables, for labels and evaluation items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import decontamination, near_text, pieces, queries, surrogates, toxicity
from matchframe.llm.tasks import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that a model fitted on the labelled ones finds toxic."""
    labels = read_table(spark, root, "labels").where(~queries.held_out())
    return toxicity.fit(toxicity.labelled_sample(docs, labels)).drop_toxic(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_text.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of an evaluation item."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    changed = surrogates.replace_personal_data(docs, queries.SURROGATE_KEY).select(docs.columns)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, ids) of every remaining document."""
    return pieces.encode_texts(docs, queries.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
