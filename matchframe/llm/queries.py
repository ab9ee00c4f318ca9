"""One ``(spark, tables_root)`` job per text operator, over the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import (
    decontamination, license_scan, main_text, near_text, pieces, repeated_text, surrogates,
    token_alignment, toxicity, url_filter, vector_dedup,
)
from matchframe.llm.tasks import read_table

SURROGATE_KEY = "corpus"  # deployments pass a secret of their own

URL_RULES = (
    url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"), url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def piece_model(folder: str | None = None) -> str:
    """The sentence-piece model file; ``TOKENIZER_DIR`` names its folder by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    return repeated_text.remove_repeated_text(read_table(spark, root, "documents"))


def held_out() -> Column:
    """Whether a document's label is kept for testing: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return toxicity.fit(toxicity.labelled_sample(read_table(spark, root, "documents"), labels))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out().alias("held_out"))
    return toxicity_model(spark, root).score(docs)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    return license_scan.license_scan(read_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    return decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    return near_text.near_duplicates(read_table(spark, root, "documents"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return pieces.round_trip_digests(read_table(spark, root, "documents"), piece_model())


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and the sentence-piece vocabulary cut the same documents."""
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_alignment.align_tokens(read_table(spark, root, "documents"), byte_level, piece_model()).drop("a", "b")


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    return main_text.main_text(read_table(spark, root, "pages"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vector_dedup.near_duplicates(read_table(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)
