"""Turn raw documents into sharded training data, one stored stage after the other.

Each stage takes the session, the documents the stage before it kept, and the folder of
input tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus_counts import source_counts, with_text_counts
from ledgerline.llm.decontaminate import remove_contaminated
from ledgerline.llm.histogram_sort import shard_documents
from ledgerline.llm.mixture import mix_documents
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.tables import written
from ledgerline.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share of the mix, repeating documents of small sources."""
    return mix_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents into shards of near-equal bytes (adds shard and slot)."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixture", mixture),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each one's result is stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)


def report(spark: SparkSession, folder: str) -> DataFrame:
    """What every stage leaves of each source: its documents, words and tokens.

    One row per stage and source: step (0 for the documents as they came), stage, source and the
    three counts, which are 0 where a stage removed a source entirely. Stages keep texts whole and
    all columns, so each text is counted once and carries its counts along.
    """
    docs = written(with_text_counts(spark.read.parquet(f"{folder}/documents.parquet")), "documents")
    steps = [written(source_counts(docs), "counts").select(F.lit(0).alias("step"), F.lit("documents").alias("stage"), "*")]
    sources = steps[0].select("source")
    for step, (name, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
        counts = written(source_counts(docs), "counts").withColumnRenamed("source", "found")
        counts = sources.join(counts, F.col("source").eqNullSafe(F.col("found")), "left").drop("found").fillna(0, ["documents", "words", "tokens"])
        steps.append(counts.select(F.lit(step).alias("step"), F.lit(name).alias("stage"), "*"))
    return reduce(DataFrame.unionByName, steps)
