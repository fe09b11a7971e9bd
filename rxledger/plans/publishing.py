"""Publishes the city report only when the run behind it is complete.

Every run writes its report to a folder of its own. A small table names the
folder that readers take, and only a run that passes the check changes it. So
the published report stays readable while a new one is built, and a rejected
report stays in its folder for inspection.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.cleaning import clean_city, clean_claims
from rxledger.operators.reports import city_report
from rxledger.streaming.tables import VersionedTable

_PUBLISHED = "run_id string, folder string, claim_rows bigint"


@dataclass(frozen=True)
class Publication:
    """What a run delivered, and whether its report is now the published one."""

    run_id: str
    claim_rows: int
    report_rows: int
    published: bool


def _published(spark: SparkSession, store: str) -> VersionedTable:
    return VersionedTable(spark, f"{store.rstrip('/')}/published", _PUBLISHED)


def publish_if_complete(cities: DataFrame, claims: DataFrame, store: str, run_id: str) -> Publication:
    """Build the city report of one delivery of staged ``claims`` and publish it in ``store`` if it is complete.

    It is if it has rows and cleaning keeps at least as many claim rows as in
    the run published last. A run may be repeated under its id.
    """
    spark = claims.sparkSession
    folder = f"{store.rstrip('/')}/runs/{uuid.uuid4().hex}"
    city_report(clean_city(cities), claims).write.parquet(folder)
    report_rows, claim_rows = spark.read.parquet(folder).count(), clean_claims(claims).count()
    table = _published(spark, store)
    version = table.latest_version()
    last = None if version is None else table.read().first()
    complete = report_rows > 0 and claim_rows >= (last.claim_rows if last else 0)
    if complete:
        table.write(spark.createDataFrame([(run_id, folder, claim_rows)], _PUBLISHED), 0 if version is None else version + 1)
    return Publication(run_id, claim_rows, report_rows, complete)


def published_report(spark: SparkSession, store: str) -> tuple[str, DataFrame] | None:
    """The run whose report is published in ``store`` and that report, or None before the first."""
    now = _published(spark, store).read().first()
    return now and (now.run_id, spark.read.parquet(now.folder))
