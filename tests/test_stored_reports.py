"""Reports over a stored warehouse equal those built from the landed tables, and read nothing else."""

from __future__ import annotations

import tempfile

from market_mart.plans import report_queries, stored_reports
from market_mart.plans.warehouse import Warehouse


def rows_of(df) -> list:
    return sorted((repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect()))


def test_stored_reports_equal_the_direct_ones(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    counts = {r.report: r.row_count for r in stored_reports.publish_stored_reports(spark, sf001, warehouse).collect()}
    assert list(counts) == list(stored_reports.REPORTS)
    stored = stored_reports.StoredTables(Warehouse(spark, warehouse))
    for name, report in stored_reports.REPORTS.items():
        written = spark.read.parquet(f"{warehouse}/reports/{name}")
        assert counts[name] == written.count()
        files = report(stored).inputFiles()
        assert files and all(f"{warehouse}/" in path for path in files), name
        assert rows_of(written) == rows_of(getattr(report_queries, name)(spark, sf001)), name
    assert len([f for f in stored_reports.hourly_year_totals(stored).inputFiles() if "_p=2025" not in f]) == 0
