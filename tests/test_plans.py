"""Physical plan checks: shuffles, pushdown, pruning and where Python runs."""

from __future__ import annotations

from market_mart.plans import report_queries as rq
from market_mart.plans import star_queries as sq
from market_mart.plans.build import star_from_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_rollup_shuffles_landed_rows_once(spark, sf001):
    star = star_from_root(spark, sf001, staged=False)
    text = plan(star.daily)
    assert text.count("Exchange hashpartitioning(symbol") == 1
    assert "adj_close" not in text.split("FileScan parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_indicators_share_one_exchange_and_stay_in_the_jvm(spark, sf001):
    star = star_from_root(spark, sf001, staged=True)
    text = plan(star.indicators)
    assert text.count("Exchange") == 1
    assert not any(node in text for node in PYTHON_NODES)


def test_year_filter_prunes_partitions(spark, sf001):
    df = rq.hourly_year_totals(spark, sf001)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(year" in text and "year#" in text
    assert "PushedFilters: [IsNotNull(date_key), GreaterThanOrEqual(date_key,20250101)" in text


def test_star_keys_are_stable_across_partitioning(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(r.fact_key for r in sq.build_star_schema(spark, sf001).select("fact_key").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(r.fact_key for r in sq.build_star_schema(spark, sf001).select("fact_key").collect())
    assert a == b and len(a) == len(set(a))


def test_indicators_do_not_depend_on_partition_count(spark, sf001):
    def rows(partitions: int):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            df = sq.daily_indicators(spark, sf001)
            return sorted(tuple(r) for r in df.collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    a, b = rows(3), rows(11)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u))
            else:
                assert u == v
