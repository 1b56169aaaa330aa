"""The command line writes a report's rows and rejects unknown queries."""

from __future__ import annotations

import pytest

from market_mart.__main__ import main, report_function


def test_report_writes_rows(spark, sf001, tmp_path):
    out = tmp_path / "rows"
    assert main(["report", "rows_per_symbol", "--landed", sf001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_unknown_query_is_refused():
    with pytest.raises(SystemExit):
        report_function("no_such_query")
