"""Properties: parsing rendered payloads returns the bars, and the blocked
lag equals a plain lag over the whole order."""

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barworks.jobs import staged
from barworks.operators import payloads as pl
from barworks.schemas import API_RESPONSE_SCHEMA
from tests.compare import _close, _sort_key, rows_of


def _render(bars):
    """One service document per symbol, measures as text (a Spark job)."""
    def fmt(c):
        return F.format_string("%.4f", F.col(c))

    entry = F.to_json(F.create_map(
        F.lit("1. open"), fmt("daily_open"), F.lit("2. high"), fmt("daily_high"),
        F.lit("3. low"), fmt("daily_low"), F.lit("4. close"), fmt("daily_close"),
        F.lit("5. volume"), F.col("daily_volume").cast("string")))
    pair = F.format_string('"%s": %s', F.col("date").cast("string"), entry)
    per_symbol = bars.groupBy("symbol").agg(
        F.concat_ws(", ", F.collect_list(pair)).alias("series"), F.min("batch_id").alias("response_id"))
    meta = F.create_map(F.lit("2. Symbol"), F.col("symbol"), F.lit("4. Output Size"), F.lit("Full size"))
    body = F.concat(F.lit('{"Meta Data": '), F.to_json(meta), F.lit(', "Time Series (Daily)": {'),
                    F.col("series"), F.lit("}}"))
    return per_symbol.select(
        F.monotonically_increasing_id().alias("response_id"), F.col("symbol").alias("request_symbol"),
        F.lit(1).cast("long").alias("symbol_id"), F.lit("full").alias("output_size"),
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("requested_at"),
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("received_at"),
        F.lit(200).alias("status_code"), body.alias("body"))


def test_rendered_payloads_parse_back_to_bars(spark, sf_small):
    # Bars with rounded prices so that the text form is exact; one symbol
    # per document, so (symbol, date) keys are unique within a body.
    bars = (staged.current_staged_bars(spark, sf_small)
            .filter(F.col("daily_open").isNotNull() & F.col("daily_high").isNotNull()
                    & F.col("daily_low").isNotNull() & F.col("daily_volume").isNotNull())
            .select("symbol", "date", *[F.round(c, 4).alias(c) for c in
                                        ["daily_open", "daily_high", "daily_low", "daily_close"]],
                    "daily_volume", "batch_id"))
    responses = spark.createDataFrame(_render(bars).collect(), API_RESPONSE_SCHEMA)
    assert {r.status for r in pl.validate(responses).collect()} == {"ok"}
    parsed = pl.flatten(responses).select("symbol", "date", "daily_open", "daily_high", "daily_low",
                                          "daily_close", "daily_volume", "output_size")
    expected = bars.drop("batch_id").withColumn("output_size", F.lit("Full size"))
    got = sorted(rows_of(parsed), key=_sort_key)
    want = sorted(rows_of(expected), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol=1e-9) for a, b in zip(g, w)), (g, w)


rows_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 6)), st.integers(1, 40),
              st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
    min_size=0, max_size=40)
