"""Scans of the declared source tables by name.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet`` (a file or a
directory of files). Every model reads its inputs through :func:`read_table`, so predicates and
column selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestar.schemas import TABLE_SCHEMAS

#: Tasks that parse the documents of one split.
PIECES = 4


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a declared table; its columns come back in the declared order and types.

    Partition columns of a partitioned table (``request_date`` of the price table) follow
    the declared ones, so filters on them still prune directories.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    declared = [f.name for f in schema.fields]
    extra = [c for c in df.columns if c not in declared]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields], *extra)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a declared table as a file stream: every new Parquet file in it is new input."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    path = table_path(tables_dir, name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed Parquet files holding rows of table ``name`` as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _is_directory(spark: SparkSession, path: str) -> bool:
    from quotestar.sources.lake import is_directory
    return is_directory(spark, path)


def spread(df: DataFrame, pieces: int = PIECES) -> DataFrame:
    """Spread rows over ``pieces`` tasks for each split of the input, and over all of the cluster's cores.

    Parsed documents (JSON listings, CSV files, HTML pages) take many times the room and CPU of the
    compressed file they come from, and a file's rows may all arrive in one split. The number of tasks
    follows the input, so a task's share stays small. With one piece, an input that arrives in enough
    splits is left as it is: right for many small files.
    """
    splits, cores = df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    if pieces == 1 and splits >= cores:
        return df
    return df.repartition(max(cores, pieces * splits))
