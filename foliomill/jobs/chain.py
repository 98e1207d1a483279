"""End-to-end pipeline from fetched documents to the raw zone, refined table and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foliomill.jobs.landing import LandingReport, land, raw_zone
from foliomill.jobs.refining import rebuild_days
from foliomill.sinks.refined import RefinedTable
from foliomill.sources.payloads import Feed


def run_chain(
    payloads_df: DataFrame, feed: Feed, zone_dir: str, table: RefinedTable
) -> LandingReport:
    """Land the documents, then refine and publish every affected date partition.

    Both stages are idempotent, so the call is safe to retry after a failure at any point.
    """
    report = land(payloads_df, feed, zone_dir)
    raw_df = raw_zone(payloads_df.sparkSession, zone_dir).read(
        report.schema, report.days
    )
    rebuild_days(raw_df, table, report.days)
    return report
