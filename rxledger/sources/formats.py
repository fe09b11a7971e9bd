"""Input format detection and table reading.

A landing folder may hold Parquet, CSV (possibly compressed), both, or
unrelated files. The format is decided from file names alone, before any read,
by the same rule for a listing stored as a table and for a live folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxledger.sources.csv_lines import infer_types, quoted, read_csv_by_header

# Compression suffixes that defer the decision to the extension before them.
COMPRESSION_EXTENSIONS = ["gz", "bz2", "deflate", "lz4", "snappy", "zst"]

FORMATS = ("parquet", "csv")


def _last_extension(name: Column) -> Column:
    """Lower-cased text after the last '.', or NULL when there is no '.'."""
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def file_kind(name: Column | str) -> Column:
    """``'parquet'``, ``'csv'`` or ``'unknown'`` from a file name; a compression
    suffix (``claims.csv.gz``) defers to the extension before it."""
    name = F.col(name) if isinstance(name, str) else name
    ext = _last_extension(name)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    inner = _last_extension(stem)
    decided = F.when(ext.isin(*COMPRESSION_EXTENSIONS), inner).otherwise(ext)
    return F.when(decided.isin(*FORMATS), decided).otherwise(F.lit("unknown"))


def is_ignored(name: Column | str) -> Column:
    """Marker and hidden files (``_SUCCESS``, ``.crc``) carry no data."""
    name = F.col(name) if isinstance(name, str) else name
    return name.startswith("_") | name.startswith(".")


def classify_folders(listing: DataFrame) -> DataFrame:
    """Per ``dir_path`` of a listing (dir_path, file_name, size_bytes): the
    format (``parquet``, ``csv``, ``mixed``, ``unknown`` or ``empty``), the
    number of data files and their total size. Folders holding only ignored
    files still get a row."""
    data = ~is_ignored("file_name")
    kind = file_kind("file_name")
    per_dir = listing.groupBy("dir_path").agg(
        F.count_if(data).alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.max(F.when(data & (kind == "unknown"), 1)).alias("_unknown"),
        F.max(F.when(data & (kind == "parquet"), 1)).alias("_parquet"),
        F.max(F.when(data & (kind == "csv"), 1)).alias("_csv"),
    )
    fmt = (
        F.when(F.col("data_files") == 0, "empty")
        .when(F.col("_unknown").isNotNull(), "unknown")
        .when(F.col("_parquet").isNotNull() & F.col("_csv").isNotNull(), "mixed")
        .when(F.col("_parquet").isNotNull(), "parquet")
        .otherwise("csv")
    )
    return per_dir.select("dir_path", fmt.alias("format"), "data_files", "data_bytes")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Listing of every file under ``path`` (a file or a folder, recursively) as
    (dir_path, file_name, size_bytes, modified_at). Only file metadata is read.
    Spark's file index already leaves out names starting with '_' or '.'."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.regexp_replace("path", r"/[^/]*$", "").alias("dir_path"),
        F.regexp_extract("path", r"[^/]*$", 0).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def detect_format(spark: SparkSession, path: str) -> str:
    """``'parquet'`` or ``'csv'`` for the files under ``path``; raises
    ``ValueError`` when the folder is empty, mixed or holds unknown files."""
    listing = list_files(spark, path).withColumn("dir_path", F.lit(path))
    found = classify_folders(listing).select("format").collect()
    fmt = found[0]["format"] if found else "empty"
    if fmt not in FORMATS:
        raise ValueError(f"cannot read {path}: its files are {fmt}")
    return fmt


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    header: bool = True,
    infer_schema: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read a Parquet or CSV dataset; the format is detected from file names
    when not given. CSV files are read by their own headers, so their column
    orders may differ, and every column is text unless ``infer_schema`` or a
    ``schema`` is asked for; text that does not fit its type is NULL. Without
    ``header`` the columns go by their places."""
    fmt = fmt or detect_format(spark, path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv" and header:
        rows = read_csv_by_header(spark, path)
        if schema is not None:
            types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
        elif infer_schema:
            types = {row["column_name"]: row["inferred_type"] for row in infer_types(rows, rows.columns).collect()}
        else:
            return rows
        present = set(rows.columns)
        return rows.select(*[
            (F.col(quoted(name)) if name in present else F.lit(None)).try_cast(kind).alias(name) for name, kind in types.items()])
    if fmt == "csv":
        reader = spark.read.option("escape", '"')
        if schema is not None:
            reader = reader.schema(schema)
        elif infer_schema:
            reader = reader.option("inferSchema", True)
        return reader.csv(path)
    if fmt == "orc":
        return spark.read.orc(path)
    if fmt == "json":
        if schema is None:
            raise ValueError("reading JSON needs a schema, as records omit NULL fields")
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported format: {fmt!r}")


# DuckDB statement over the staging listing that states what classify_folders returns.
CLASSIFY_FOLDERS_SQL = r"""
WITH f AS (
  SELECT dir_path, file_name, size_bytes,
         NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AS data,
         CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) END AS ext,
         regexp_replace(file_name, '\.[^.]*$', '') AS stem
  FROM staged_files),
k AS (
  SELECT *, CASE WHEN decided IN ('parquet', 'csv') THEN decided ELSE 'unknown' END AS kind FROM (
    SELECT *, CASE WHEN ext IN ('gz', 'bz2', 'deflate', 'lz4', 'snappy', 'zst')
                   THEN CASE WHEN contains(stem, '.') THEN lower(regexp_extract(stem, '\.([^.]*)$', 1)) END
                   ELSE ext END AS decided FROM f))
SELECT dir_path,
       CASE WHEN count(*) FILTER (WHERE data) = 0 THEN 'empty'
            WHEN bool_or(data AND kind = 'unknown') THEN 'unknown'
            WHEN bool_or(data AND kind = 'parquet') AND bool_or(data AND kind = 'csv') THEN 'mixed'
            WHEN bool_or(data AND kind = 'parquet') THEN 'parquet' ELSE 'csv' END AS format,
       count(*) FILTER (WHERE data) AS data_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE data), 0) AS BIGINT) AS data_bytes
FROM k GROUP BY dir_path
"""
