"""One row per key, kept in folders by the key's hash, to which batches are added.

A batch reads and replaces only the folders of the keys that it holds. The pointer that names the current folders is
replaced last, so a stopped run leaves the former rows in place, and a batch that runs again starts from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.streaming.store import read_pointer, write_pointer

BUCKETS = 32


def _combined(rows: DataFrame, keys: Sequence[str], values: Mapping[str, str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.expr(f"{how}(`{c}`)").cast(rows.schema[c].dataType).alias(c) for c, how in values.items()])


def fold_keyed(
    rows: DataFrame, root: str, batch_id: int, keys: Sequence[str], values: Mapping[str, str], done: Column | None = None, latest: str | None = None
) -> None:
    """Combines the rows of a batch with those kept under ``root``.

    ``values`` says how each column combines: ``sum``, ``min`` or ``max``. Rows for which ``done`` holds are kept apart, so that
    :func:`read_keyed` can leave them out unread. The greatest value that the column ``latest`` ever had is kept beside the pointer.
    """
    spark = rows.sparkSession
    versions = [v for v in (read_pointer(spark, root) or {}).get("versions", []) if v["version"] < batch_id]
    before = versions[-1] if versions else {"folders": {}, "latest": None}
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).alias("bucket")
    incoming = f"{root}/incoming/batch={batch_id}"
    _combined(rows, keys, values).select("*", bucket).write.mode("overwrite").parquet(incoming)
    new = spark.read.parquet(incoming)
    touched = [str(r[0]) for r in new.select("bucket").distinct().collect()]  # BUCKETS numbers at most
    now = {"version": batch_id, "folders": dict(before["folders"]), "latest": before["latest"]}
    if touched:
        both = new.drop("bucket")
        if old := [now["folders"][b] for b in touched if b in now["folders"]]:
            both = both.unionByName(spark.read.schema(both.schema).parquet(*[f"{folder}/*" for folder in old]))
        merged = _combined(both, keys, values).select("*", bucket, F.coalesce(done if done is not None else F.lit(False), F.lit(False)).cast("int").alias("done"))
        folder = f"{root}/v={batch_id:09d}"
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket", "done").parquet(folder)
        now["folders"] |= {b: f"{folder}/bucket={b}" for b in touched}
        if latest:
            found = new.agg(F.max(latest).cast("string")).first()[0]
            now["latest"] = max(filter(None, [found, before["latest"]]), default=None)
    # Only the last batch can run again, and it needs the rows before it.
    write_pointer(spark, root, {"version": batch_id, "versions": [*versions[-1:], now]})


def read_keyed(spark: SparkSession, root: str, schema: str, done: bool = True) -> tuple[DataFrame, str | None]:
    """The kept rows, with those that are done or without, and the greatest value of the column ``latest``."""
    state = read_pointer(spark, root)
    now = state["versions"][-1] if state else {"folders": {}, "latest": None}
    if not now["folders"]:
        return spark.createDataFrame([], schema), now["latest"]
    rows = spark.read.schema(f"{schema}, v int, bucket int, done int").option("basePath", root).parquet(*now["folders"].values())
    return (rows if done else rows.where("done = 0")).drop("v", "bucket", "done"), now["latest"]
