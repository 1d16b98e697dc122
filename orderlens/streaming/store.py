"""Result tables that are replaced whole: versioned folders with a pointer written last.

A new version is written in full by Spark into its own folder; only then a small pointer
file naming it is replaced by an atomic rename. A reader follows the pointer, so a writer
stopped midway leaves the previous version in place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_current.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, folder, _ = _fs(spark, path)
    return fs.exists(folder)


def read_pointer(spark: SparkSession, root: str) -> dict | None:
    """The committed state of the table at ``root``, or ``None`` before the first commit."""
    fs, _, jvm = _fs(spark, root)
    p = jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTER}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()
    return json.loads(data.decode("utf-8"))


def write_pointer(spark: SparkSession, root: str, state: dict) -> None:
    """Replaces the pointer by writing a new file and renaming it over the old one."""
    fs, _, jvm = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    tmp = Path(f"{root}/.{POINTER}.{state['version']}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps(state, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    target = Path(f"{root}/{POINTER}")
    # FileContext renames with overwrite in one step, so readers see the old or the new pointer.
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    ).rename(tmp, target, options)


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:09d}"


def commit_version(df: DataFrame, root: str, version: int, extra: dict | None = None) -> str:
    """Writes ``df`` as version ``version`` of the table at ``root`` and points readers to it."""
    spark = df.sparkSession
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    write_pointer(spark, root, {"version": version, "path": path, **(extra or {})})
    return path


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The committed version of the table at ``root``; ``None`` (or empty with ``schema``) if none."""
    state = read_pointer(spark, root)
    if state is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(state["path"])


def fold_totals(
    deltas: DataFrame, root: str, batch_id: int, columns: list[str], keys: list[str] | None = None,
    extra: dict | None = None,
) -> None:
    """Adds the sums of ``deltas`` to the running totals at ``root``, committed as version ``batch_id``.

    Without ``keys`` the totals are one row; with ``keys`` there is one row per key, and rows
    whose totals all fall to 0 are dropped. The new totals start from the latest committed
    version before ``batch_id``, so a batch run again after a stop yields the same version
    instead of adding twice. ``extra`` is kept beside the pointer.
    """
    keys = keys or []
    spark = deltas.sparkSession
    state = read_pointer(spark, root) or {}
    earlier = [v for v in state.get("versions", []) if v < batch_id]
    parts = deltas.select(*keys, *columns)
    if earlier:
        parts = spark.read.parquet(version_path(root, max(earlier))).select(*keys, *columns).unionByName(parts)
    if keys:
        totals = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])
        totals = totals.where(" OR ".join(f"`{c}` <> 0" for c in columns))
    else:
        totals = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]).coalesce(1)
    # Only the last batch can run again, and it needs the version before it.
    versions = sorted(set(earlier + [batch_id]))[-2:]
    commit_version(totals, root, batch_id, {"versions": versions, **(extra or {})})
