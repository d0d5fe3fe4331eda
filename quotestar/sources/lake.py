"""The lake: versioned tables with an atomic switch, appends and small file-system helpers.

Parquet has no ``MERGE`` and Spark refuses to overwrite a table it is reading, so every
rebuilt table is written to a new version folder ``<root>/v=<n>``. Spark writes ``_SUCCESS``
only when the job commits, and readers take the newest version that has it: a failed
write leaves the previous version readable. A single writer per table is assumed.

File-system access goes through the Hadoop ``FileSystem`` of the session, so the same code
works on any Hadoop-compatible store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its store, as Spark names the files that it reads."""
    fs, hpath = _fs_and_path(spark, path)
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fs.makeQualified(hpath).toString()).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder in one step; its new parent folder is made when absent."""
    fs, hsource = _fs_and_path(spark, source)
    htarget = _fs_and_path(spark, target)[1]
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hsource, htarget):
        raise OSError(f"cannot rename {source} to {target}")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that tells later runs that a step is done."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths, relative to ``folder``, of the data files below it."""
    found = []
    for name in list_names(spark, folder):
        if name.startswith(("_", ".")):
            continue
        path = f"{folder}/{name}"
        found += [f"{name}/{inner}" for inner in data_files(spark, path)] if is_directory(spark, path) else [name]
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write committed, ascending."""
    versions = []
    for name in list_names(spark, root):
        if name.startswith(_VERSION_PREFIX) and name[len(_VERSION_PREFIX):].isdigit():
            number = int(name[len(_VERSION_PREFIX):])
            if exists(spark, f"{root}/{name}/_SUCCESS"):
                versions.append(number)
    return sorted(versions)


def version_path(root: str, number: int) -> str:
    return f"{root}/{_VERSION_PREFIX}{number:08d}"


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def next_version(spark: SparkSession, *roots: str) -> int:
    """One past every version folder under ``roots``, committed or not."""
    taken = [0]
    for root in roots:
        for name in list_names(spark, root):
            if name.startswith(_VERSION_PREFIX) and name[len(_VERSION_PREFIX):].isdigit():
                taken.append(int(name[len(_VERSION_PREFIX):]))
    return max(taken) + 1


def write_version(df: DataFrame, root: str, number: int | None = None, partition_by: list[str] | None = None,
                  replace: bool = False) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its folder.

    By default the version gets a fresh number and the write refuses to replace anything.
    A stream names versions by batch id and passes ``replace=True``, so a replayed batch
    rewrites its own version.
    """
    spark = df.sparkSession
    if number is None:
        number = next_version(spark, root)
    path = version_path(root, number)
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of the table at ``root``, or ``None`` when there is none."""
    path = latest_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it when absent.

    With partition columns, rows are first rebalanced on them: each partition value is
    written by a few tasks instead of every task writing a small file for every value, and
    adaptive execution splits a value too large for one task (a hot day) into several.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
