"""Sinks: reports with a file cap and codec, run snapshots, partitioned tables
and dataset copies. Every writer replaces its own target so jobs can be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.sources.csv_lines import read_claim_csv
from rxledger.sources.formats import read_table


def write_table(
    df: DataFrame,
    path: str,
    fmt: str,
    max_files: int | None = None,
    compression: str | None = None,
    header: bool = False,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    replace_partitions_only: bool = False,
) -> None:
    """Write ``df`` as ``fmt`` to ``path``.

    ``max_files`` caps the number of data files with a ``repartition``, which
    adds one shuffle but keeps everything upstream parallel (a ``coalesce``
    would run the whole last stage in that many tasks). ``mode='overwrite'``
    replaces earlier output; with ``replace_partitions_only`` only the
    partitions present in ``df`` are replaced.
    """
    if max_files is not None:
        df = df.repartition(max_files)
    writer = df.write.format(fmt).mode(mode)
    if compression is not None:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer = writer.option("header", header)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_json_report(df: DataFrame, path: str) -> None:
    """One bzip2-compressed JSON Lines file, replacing earlier output."""
    write_table(df, path, "json", max_files=1, compression="bzip2")


def write_orc_report(df: DataFrame, path: str, max_files: int = 2) -> None:
    """At most ``max_files`` Snappy ORC files, replacing earlier output."""
    write_table(df, path, "orc", max_files=max_files, compression="snappy")


def publish_snapshot(df: DataFrame, store: str, run_id: str, fmt: str = "parquet") -> None:
    """Publish ``df`` under ``run_id`` into ``store``: one folder per run id;
    publishing a run id again replaces only that run, earlier runs stay."""
    if ":" in run_id or "/" in run_id:
        raise ValueError(f"run id {run_id!r} must not contain ':' or '/'")
    write_table(
        df.withColumn("run_id", F.lit(run_id)),
        store,
        fmt,
        partition_by=["run_id"],
        replace_partitions_only=True,
    )


def _qualified(spark: SparkSession, path: str) -> str:
    """The full form of ``path``, with the scheme, host and folder it stands for."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(folder).toString().rstrip("/") + "/"


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path is the other or lies inside it, however each is written."""
    full_a, full_b = _qualified(spark, a), _qualified(spark, b)
    return full_a.startswith(full_b) or full_b.startswith(full_a)


def _reject_overlap(spark: SparkSession, source: str, target: str) -> None:
    if overlaps(spark, source, target):
        raise ValueError(f"target {target} overlaps source {source}")


def copy_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    fmt: str | None = None,
    target_fmt: str = "parquet",
) -> None:
    """Copy every row of a dataset to another store as ``target_fmt``, replacing
    an earlier copy. Rows and values are preserved, not bytes; CSV files are read
    by their own headers. A target inside or containing the source is rejected,
    since overwriting it would delete the input while it is read."""
    _reject_overlap(spark, source, target)
    write_table(read_table(spark, source, fmt), target, target_fmt)


def copy_landed_claims(spark: SparkSession, source: str, target: str) -> None:
    """Copy a tree of landed claim CSV files to another store as one Parquet
    dataset, replacing an earlier copy: the claim columns as text, aligned by
    each file's own header, and ``folder``, the name of the file's folder."""
    _reject_overlap(spark, source, target)
    rows = read_claim_csv(spark, source)
    folder = F.regexp_extract("source_file", "([^/]*)/[^/]*$", 1).alias("folder")
    write_table(rows.select(folder, *rows.columns[1:]), target, "parquet")
