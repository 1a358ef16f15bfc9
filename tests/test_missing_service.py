"""A landing folder holding one service only: the other is an empty input."""

import os
import tempfile

from helpers import assert_matches_sql, data_dir

from farebox.plans import report_jobs
from farebox.plans.fact_sql import trip_fact_ctes


def test_reports_over_yellow_only(spark):
    folder = tempfile.mkdtemp(prefix="farebox-yellow-only-")
    for name in ("yellow_trips", "taxi_zones", "payment_types"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"),
                   os.path.join(folder, f"{name}.parquet"))
    sql = report_jobs.MONTHLY_SUMMARY_SQL.replace(report_jobs.TRIP_FACT_CTES, trip_fact_ctes(green=None))
    assert_matches_sql(report_jobs.monthly_summary(spark, folder), sql, folder=folder)
