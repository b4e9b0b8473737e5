"""Quote decoding, lookups and renderings."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.functions.quotes import decode_responses
from quarry.functions.text import double_text
from quarry.operators.asof import asof_latest
from quarry.plans import quotes

SQL_CHECKED = [
    "quote_history_flatten", "quote_snapshot", "quote_lookup_by_request",
    "distinct_quote_records", "quote_status_summary", "quote_record_changes",
    "quote_refetch_list", "quote_daily_ohlc",
]


# Response bodies made up for the test, one per outcome.
FIXTURE = [
    ("FULL", '{"quote":{"regularMarketPrice":150.25,"regularMarketChangePercent":-1.5,'
             '"dividendsInfo":{"dividendsPerShare":{"raw":0.75}},"marketCap":{"raw":2.5e12},'
             '"regularMarketVolume":{"raw":1000},"extra":1}}', None, "ok",
     [150.25, -1.5, 0.75, 2.5e12, 1000.0]),
    ("ZERO", '{"quote":{"regularMarketPrice":"2.5","dividendsInfo":{"dividendsPerShare":{}},'
             '"marketCap":{},"regularMarketVolume":{"raw":null}}}', None, "ok",
     [2.5, 0.0, 0.0, 0.0, 0.0]),
    ("PART", '{"quote":{"regularMarketPrice":3}}', None, "incomplete", None),
    ("NONE", '{"quote":null}', None, "not_found", None),
    ("VOID", None, None, "not_found", None),
    ("JUNK", "{bad", None, "malformed", None),
    ("TYPE", '{"quote":{"regularMarketPrice":"abc"}}', None, "malformed", None),
    ("HTML", "<html><body>Service Unavailable</body></html>", None, "malformed", None),
    ("ARRY", "[1, 2]", None, "malformed", None),
    ("EMPT", "{}", None, "not_found", None),
    ("SLOW", None, "timeout", "fetch_error", None),
]


def test_statuses_and_measures(spark):
    rows = [(i, s, b, e, dt.datetime(2024, 1, 1)) for i, (s, b, e, _, _) in enumerate(FIXTURE)]
    df = spark.createDataFrame(rows, "fetch_id bigint, symbol string, body string, error string, fetched_at timestamp")
    got = {r.symbol: r for r in decode_responses(df).collect()}
    for symbol, _, _, status, measures in FIXTURE:
        r = got[symbol]
        assert r.status == status, symbol
        values = [r.price, r.daily_variation, r.dividends, r.market_cap, r.trading_volume]
        assert values == (measures or [None] * 5), symbol


def test_asof_takes_latest_at_or_before(spark):
    left = spark.createDataFrame(
        [(1, "A", dt.datetime(2024, 1, 1, 12)), (2, "A", dt.datetime(2024, 1, 3)),
         (3, "B", dt.datetime(2024, 1, 1)), (4, None, dt.datetime(2024, 1, 5))],
        "id int, k string, t timestamp_ntz")
    right = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 1, 12), 10), ("A", dt.datetime(2024, 1, 1, 12), 11),
         ("A", dt.datetime(2024, 1, 2, 9), 12), ("A", dt.datetime(2024, 1, 4), 13),
         ("B", dt.datetime(2024, 1, 2), 20)],
        "k string, rt timestamp_ntz, v int")
    out = {r.id: (r.match.v if r.match else None)
           for r in asof_latest(left, right, "k", "t", "rt", ["v"]).collect()}
    assert out == {1: 11, 2: 12, 3: None, 4: None}


def test_double_text(spark):
    expected = [
        (150.25, "150.25"), (1000.0, "1000.0"), (2.5e12, "2.5E12"), (1e-4, "1.0E-4"),
        (0.0, "0.0"), (-0.0, "0.0"), (0.001, "0.001"), (1e7, "1.0E7"), (9999999.0, "9999999.0"),
        (2.82879384806159e17, "2.82879384806159E17"), (-1.5, "-1.5"), (1e23, "1.0E23"),
        (5e-324, "5.0E-324"), (-1e-323, "-1.0E-323"), (None, None),
        (float("nan"), "NaN"), (float("inf"), "Infinity"), (float("-inf"), "-Infinity"),
    ]
    df = spark.createDataFrame([(x,) for x, _ in expected], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    assert got == [text for _, text in expected]


def test_record_text_runs_without_python_workers(spark, sf_dir):
    plan = quotes.quote_record_text(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_record_text_and_fingerprint(spark, sf_dir):
    text = quotes.quote_record_text(spark, sf_dir)
    fp = quotes.quote_record_fingerprints(spark, sf_dir)
    rows = {r.fetch_id: r.text for r in text.collect()}
    assert rows and all(t.startswith("FinancialData{symbol='") for t in rows.values())
    for r in fp.limit(50).collect():
        assert r.fingerprint == hashlib.md5(rows[r.fetch_id].encode("utf-8")).hexdigest()
    # Equal records give equal fingerprints.
    ok = quotes.ok_history(spark, sf_dir).join(fp, "fetch_id")
    per_record = ok.groupBy("symbol", *quotes.MEASURES).agg(F.countDistinct("fingerprint").alias("n"))
    assert per_record.where("n > 1").count() == 0


def test_request_urls(spark, sf_dir):
    urls = quotes.quote_request_urls(spark, sf_dir)
    for r in urls.collect():
        assert r.url == quotes.QUOTE_BASE_URL + "/" + "".join(
            ch if ch.isascii() and (ch.isalnum() or ch in "-._~") else
            "".join(f"%{b:02X}" for b in ch.encode("utf-8")) for ch in r.symbol)
    odd = spark.createDataFrame([("a b*~é+",)], "s string")
    from quarry.functions.text import url_path_segment
    assert odd.select(url_path_segment(F.col("s"))).first()[0] == "a%20b%2A~%C3%A9%2B"


@pytest.mark.parametrize("body, status", [
    ('{"quote": null} trailing', "malformed"),  # bodies made up for the test
    ("{'quote': null}", "malformed"),
    ('{"quote": null} {"quote": null}', "malformed"),
    ('{"quote": null}, {"quote": null}', "malformed"),
    ('\n\t{"quote": null}', "not_found"),
    ("[]", "malformed"),
    ("", "malformed"),
])
def test_only_one_json_object_is_a_response(spark, body, status):
    rows = [(1, "A", dt.datetime(2024, 1, 1), body, None)]
    df = spark.createDataFrame(rows, "fetch_id long, symbol string, fetched_at timestamp, body string, error string")
    assert decode_responses(df).first().status == status


def test_market_index_carries_values_and_ignores_new_symbols(spark, sf_dir):
    # Quotes made up for the test: A is fetched twice on one day, B enters later.
    rows = [
        (1, "A", "2024-01-01 09:00:00", 90.0), (2, "A", "2024-01-01 10:00:00", 100.0),
        (3, "C", "2024-01-01 10:00:00", 0.0), (4, "B", "2024-01-03 08:00:00", 300.0),
        (5, "A", "2024-01-04 08:00:00", 200.0),
    ]
    ok = spark.createDataFrame(rows, "fetch_id long, symbol string, fetched_at string, market_cap double")
    ok = ok.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = [(r.day.day, r.symbols, r.total_market_cap, round(r.index_level, 9))
           for r in quotes.market_index(ok).orderBy("day").collect()]
    assert got == [(1, 1, 100.0, 100.0), (2, 1, 100.0, 100.0), (3, 2, 400.0, 100.0), (4, 2, 500.0, 125.0)]
    assert quotes.market_index(ok.limit(0)).count() == 0

    # The landed quotes, value by value.
    hist = quotes.ok_history(spark, sf_dir).toPandas().sort_values(["fetched_at", "fetch_id"])
    hist = hist[hist.market_cap > 0].assign(day=lambda h: h.fetched_at.dt.floor("D"))
    table = hist.groupby(["day", "symbol"]).market_cap.last().unstack().asfreq("D").ffill()
    index = quotes.daily_market_index(spark, sf_dir).toPandas().sort_values("day")
    known = table.shift().notna()
    steps = table.where(known).sum(axis=1) / table.shift().sum(axis=1)
    steps.iloc[0] = 1.0
    assert list(index.symbols) == list(table.notna().sum(axis=1))
    assert index.total_market_cap.to_numpy() == pytest.approx(table.sum(axis=1).to_numpy(), rel=1e-9)
    assert index.index_level.to_numpy() == pytest.approx(100 * steps.cumprod().to_numpy(), rel=1e-9)
