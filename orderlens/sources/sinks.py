"""Sinks: analysis results written as tables under an output folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}" if "://" in root else os.path.join(root, name)


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Writes ``df`` as table ``name`` under ``root``, replacing any earlier copy whole.

    The new table is completed in a hidden folder beside the old one and then takes its name, so the old one can be
    read until then and a run that stops leaves it as it was. The old copy stays as ``.name-before-...``, for queries
    that still read it; delete such folders when none does.
    """
    path, version = table_path(root, name), uuid.uuid4().hex[:12]
    complete = table_path(root, f".{name}-{version}")
    df.write.format(fmt).save(complete)
    spark = df.sparkSession
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = [(complete, path)]
    if files.exists(hadoop_path(path)):
        moves.insert(0, (path, table_path(root, f".{name}-before-{version}")))
    for source, target in moves:
        if not files.rename(hadoop_path(source), hadoop_path(target)):
            raise OSError(f"could not rename {source} to {target}")
    spark.catalog.refreshByPath(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Writes each named DataFrame as its own table; returns the paths."""
    return {name: write_table(df, root, name, fmt) for name, df in tables.items()}


def read_written(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(table_path(root, name))
