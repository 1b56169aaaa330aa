"""Parsing of price and sentiment responses, including malformed ones.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import json

from market_mart.sources import price_payloads as pp
from market_mart.sources import sentiment_payloads as sp


def chart(ts, quote, adj=None, extra=None):
    result = {"timestamp": ts, "indicators": {"quote": [quote]}}
    if adj is not None:
        result["indicators"]["adjclose"] = [{"adjclose": adj}]
    if extra:
        result.update(extra)
    return json.dumps({"chart": {"result": [result], "error": None}})


def frame(spark, payloads):
    rows = [(f"f{i}", "20250101T020000Z", "AAA-USD", i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "file_name string, run_ts string, symbol string, chunk_idx int, payload string")


FULL = {"open": [1.0, 2.0], "high": [1.5, 2.5], "low": [0.5, 1.5], "close": [1.2, 2.2], "volume": [10.0, 20.0]}


def test_reasons_in_order(spark):
    payloads = [
        "{not json",
        json.dumps({"chart": {"result": None, "error": {"code": "Not Found"}}}),
        json.dumps({"chart": {"result": []}}),
        json.dumps({"chart": {"result": [{"indicators": {"quote": [FULL]}}]}}),
        chart([3600, 7200, 10800], FULL),
        chart([3600, 7200], FULL, adj=[1.0]),
        chart([3600, 7200], FULL),
    ]
    got = {r.file_name: r.reason for r in pp.chunk_status(frame(spark, payloads)).collect()}
    assert got == {
        "f0": "not_json",
        "f1": "no_result",
        "f2": "empty_result",
        "f3": "bad_structure",
        "f4": "length_mismatch",
        "f5": "length_mismatch",
        "f6": None,
    }


def test_missing_fields_and_nulls(spark):
    quote = {"open": [1.0, None], "high": [1.5, None], "low": [0.5, None], "close": [1.2, None]}
    bars = pp.ingest_bars(frame(spark, [chart([3600, 7200, ], quote)])).collect()
    assert len(bars) == 1  # the second bar has every quote value missing
    b = bars[0]
    assert (b.open, b.volume, b.adj_close, b.hour) == (1.0, None, None, 1)


def test_first_copy_wins_across_chunks(spark):
    first = chart([3600], {**{k: [v[0]] for k, v in FULL.items()}})
    second = chart([3600], {**{k: [v[0] + 100] for k, v in FULL.items()}})
    bars = pp.ingest_bars(frame(spark, [first, second])).collect()
    assert len(bars) == 1 and bars[0].open == 1.0


def test_off_hour_timestamp_kept(spark):
    bars = pp.ingest_bars(frame(spark, [chart([3600, 5400], FULL)])).collect()
    assert sorted(b.datetime_utc.minute for b in bars) == [0, 30]


def sentiment_frame(spark, payloads):
    rows = [(f"s{i}", "20250101T020000Z", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "file_name string, run_ts string, payload string")


def test_sentiment_records(spark):
    data = [
        {"value": "40", "value_classification": "Extreme Fear", "timestamp": "86400"},
        {"value": 41, "value_classification": "Very Calm", "timestamp": "172800"},
        {"value": "x", "value_classification": "Fear", "timestamp": "259200"},
        {"value": 43, "timestamp": "345600"},
        {"value": 44, "value_classification": None, "timestamp": "432000"},
        {"value": 45, "value_classification": "Fear"},
        {"value": 46, "value_classification": "Fear", "timestamp": "86400"},
        {"value": 101, "value_classification": "Greed", "timestamp": "518400"},
    ]
    payloads = [json.dumps({"data": data}), json.dumps({"data": None}), json.dumps({"data": []}), "oops"]
    scores = {str(r.date): (r.fng_value, r.fng_classification) for r in sp.ingest_scores(sentiment_frame(spark, payloads)).collect()}
    assert scores == {
        "1970-01-02": (40, "extreme_fear"),
        "1970-01-03": (41, "very_calm"),
        "1970-01-05": (43, ""),
        "1970-01-06": (44, ""),
        "1970-01-07": (101, "greed"),
    }
    rejected = {r.file_name: r.reason for r in sp.rejected_payloads(sentiment_frame(spark, payloads)).collect()}
    assert rejected == {"s1": "no_data", "s2": "empty_data", "s3": "not_json"}


def test_quoted_and_bad_numbers_in_arrays(spark):
    payload = json.dumps(
        {"chart": {"result": [{"timestamp": [3600, "7200", 10800],
                               "indicators": {"quote": [{"open": ["1.5", "x", 3], "high": [2, 2, 3], "low": [1, 1, 1],
                                                         "close": [1.25, 2, 3], "volume": [10, None, 30]}]}}]}}
    )  # made-up response with a quoted number and a non-numeric value
    bars = sorted(pp.ingest_bars(frame(spark, [payload])).collect(), key=lambda b: b.datetime_utc)
    assert [(b.open, b.close, b.volume) for b in bars] == [(1.5, 1.25, 10.0), (None, 2.0, None), (3.0, 3.0, 30.0)]
