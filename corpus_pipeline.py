"""From raw documents to shards of a training corpus, stage by stage.

Every stage is a function of ``(spark, docs, tables_dir)``: it works on all documents that the stage
before it kept. Stages are written as Parquet in between, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestar.llm import common, decontamination, mixing, near_duplicates, quality_model, sharding
from quotestar.sources.tables import table_path

SHARDS = 40


def good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_model.good_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.distinct_documents(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.clean_documents(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix takes them that favours small sources over their share."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus with each document's ``shard`` and ``slot``."""
    return sharding.assign_shards(docs, SHARDS, ["doc_id"])


STAGES = [("quality", good), ("near duplicates", distinct), ("decontamination", uncontaminated), ("mix", mixed), ("shards", sharded)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = common.read_documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = common.store(stage(spark, docs, tables_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
