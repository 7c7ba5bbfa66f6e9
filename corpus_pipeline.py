"""From raw documents to a training mix, in five stages.

Each stage takes all documents that the one before kept. Its result is
written as Parquet to the shared folder and read again, so a lost executor
costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import decontamination, language, mixing, secrets, simhash, text
from harvestpanel.sources.storage import new_run_folder


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language, and tell the language of those without one."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take benchmark passages out; drop documents that are mostly benchmark."""
    return _measured(decontamination.remove_passages(docs, text.read(spark, data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask live-looking credentials."""
    return _measured(secrets.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their weights; ``copy`` numbers repetitions."""
    rest = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != "text"]).alias("rest")
    mixed = mixing.repeated(mixing.whole_documents(mixing.mix(docs.select("doc_id", "source", "text", rest))))
    kept = [c for c in docs.columns if c != "copy"]
    return _measured(mixed.select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in kept], "copy"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret redaction", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs, folder = text.read(spark, data_dir, "documents"), new_run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
