"""Readers: each table is read by column name into its typed schema.

A table may be stored as Parquet or as CSV with a header, as one file or a folder of files.
Extra columns and any column order are accepted. In CSV only an empty field is NULL, quoted
newlines and doubled quotes are understood, and a byte-order mark before the header is
dropped. The category translation is optional; every other table is required.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.dataset import Dataset
from orderlens.sources.schemas import KEY, TABLES, TableSpec, ddl

_BOM = "\ufeff"


class MissingTableError(FileNotFoundError):
    """Raised when required tables cannot be found; the message names all of them."""


def find_table_path(
    spark: SparkSession, root: str, name: str, files: Mapping[str, str] | None = None
) -> tuple[str, str] | None:
    """Locates a table under ``root``; returns ``(path, format)`` or ``None``.

    ``files`` may map a table name to its own file or folder name under ``root``. The file system
    that ``root`` belongs to is asked, so local and remote folders are searched alike.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_of(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for rel in [files[name]] if files and name in files else [f"{name}.parquet", f"{name}.csv", name]:
        path = f"{root.rstrip('/')}/{rel}"
        if fs.exists(path_of(path)):
            names = [rel]
            if not rel.lower().endswith(".parquet") and fs.getFileStatus(path_of(path)).isDirectory():
                names = [f.getPath().getName() for f in fs.listStatus(path_of(path))]
            return path, "csv" if any(n.lower().endswith((".csv", ".csv.gz")) for n in names) else "parquet"
    return None


def read_table(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    fmt: str = "parquet",
    multi_line: bool = True,
    null_values: tuple[str, ...] = (),
) -> DataFrame:
    """Reads one table and selects its columns by name, cast to the schema's types.

    ``multi_line`` lets CSV fields hold newlines; it also stops Spark from splitting a file,
    so callers with huge single-line files may turn it off. ``null_values`` adds text markers
    that should read as NULL, besides the empty field.
    """
    if fmt == "csv":
        raw = (
            spark.read.options(header=True, multiLine=multi_line, escape='"', quote='"', encoding="UTF-8")
            .option("inferSchema", False)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
        raw = raw.toDF(*[c.lstrip(_BOM).strip() for c in raw.columns])
    else:
        raw = spark.read.parquet(path)
    return conform(raw, spec, from_text=(fmt == "csv"), null_values=null_values)


def conform(df: DataFrame, spec: TableSpec, from_text: bool = False, null_values: tuple[str, ...] = ()) -> DataFrame:
    """Selects ``spec``'s columns of ``df`` by name and casts them; extra columns are dropped."""
    present = set(df.columns)
    missing = [c for c in spec.column_names if c not in present]
    if missing:
        raise ValueError(f"table {spec.name} lacks columns {missing}")
    out = []
    for name, typ in spec.columns:
        c = F.col(name)
        if from_text and null_values:
            c = F.when(~c.isin(list(null_values)), c)
        if typ == KEY:
            out.append(c.alias(name))
        elif from_text and typ == "int":
            # Text such as '5.0' is not a valid integer, so go by way of a decimal.
            out.append(c.cast("decimal(38,6)").cast("int").alias(name))
        elif from_text and typ == "timestamp_ntz":
            out.append(F.when(F.trim(c) != "", c).cast("timestamp_ntz").alias(name))
        else:
            out.append(c.cast(typ).alias(name))
    return df.select(*out)


def load_table(spark: SparkSession, root: str, spec: TableSpec, **options) -> DataFrame:
    """One table found under ``root`` by its name, such as the sellers, which no Dataset holds."""
    found = find_table_path(spark, root, spec.name)
    if found is None:
        raise MissingTableError(f"table {spec.name} not found under {root}")
    return read_table(spark, found[0], spec, found[1], **options)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """An empty table with ``spec``'s schema."""
    return spark.createDataFrame([], ddl(spec))


def load_dataset(
    spark: SparkSession, root: str, files: Mapping[str, str] | None = None, **options
) -> Dataset:
    """The seven tables under ``root``; stops with one error naming every missing required table.

    Files are located at once, but each table is opened only when an analysis first uses it.
    """
    found = {t.name: find_table_path(spark, root, t.name, files) for t in TABLES}
    missing = [t.name for t in TABLES if t.required and found[t.name] is None]
    if missing:
        raise MissingTableError(f"required tables not found under {root}: {', '.join(missing)}")
    def reader(spec: TableSpec):
        def read() -> DataFrame:
            if found[spec.name] is None:
                return empty_table(spark, spec)
            path, fmt = found[spec.name]
            return read_table(spark, path, spec, fmt, **options)

        return read

    by_name = {t.name: reader(t) for t in TABLES}
    return Dataset(
        orders=by_name["shop_orders"],
        items=by_name["order_items"],
        payments=by_name["order_payments"],
        reviews=by_name["order_reviews"],
        customers=by_name["buyers"],
        products=by_name["products"],
        categories=by_name["category_names"],
    )


def table_row_counts(ds: Dataset) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, every repeat counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in ds.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
