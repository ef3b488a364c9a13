"""The whole daily run, from the calls to the price service to the published
aggregates, with an account of every listed symbol.

A failed call, a malformed answer or a quarantined bar does not stop the run
and is not lost in it: the ledger has one row for each listing, whatever came
of it.  ``work_dir`` belongs to one run.  Starting the run again in the same
folder sends no stored request again, appends nothing twice and gives the
same ledger.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.incremental import continue_returns
from barworks.plans.incremental import written_watermarks
from barworks.plans.load import LoadResult, load_to_staging
from barworks.plans.staging import StagingTable
from barworks.sources.publish import write_once
from barworks.sources.service import Service, fetch_once, requests_for


@dataclass
class DailyRun:
    """``outcomes``: the ledger; ``new_bars``: the staged bars with their
    ``daily_return``; ``load``: the load behind them."""

    outcomes: DataFrame
    new_bars: DataFrame
    load: LoadResult


def run_daily_refresh(spark: SparkSession, listings: DataFrame, service: Service, staging: StagingTable, work_dir: str,
                      refresh_root: str, previous_refresh: str | None = None,
                      loaded_at: _dt.datetime | None = None) -> DailyRun:
    """Request every listing, stage the new bars that break no rule, and
    refresh the aggregates: from ``previous_refresh`` if given, for the symbols
    of the new bars only.

    The ledger has per symbol the ``outcome`` of its request (no_answer,
    http_error, malformed_json, missing_series or ok), its ``new_bars`` and
    ``quarantined_bars``, and the date of its ``latest_bar`` among the new."""
    work_dir = work_dir.rstrip("/")
    answers = fetch_once(requests_for(listings), service, f"{work_dir}/calls")
    # Fixed before the load, so that returns continue what was staged then.
    watermarks, small = written_watermarks(spark, staging.read(), f"{work_dir}/watermarks")
    load = load_to_staging(spark, answers, staging, work_dir, refresh_root=refresh_root, loaded_at=loaded_at,
                           watermarks=watermarks, previous_refresh=previous_refresh)
    new_bars = write_once(continue_returns(load.accepted, staging.read(), watermarks, small),
                          f"{work_dir}/new_bars")
    accepted = load.accepted.select("response_id", "date", F.lit(True).alias("new"))
    judged = accepted.unionByName(load.quarantined.select("response_id", "date", F.lit(False).alias("new")))
    counts = judged.groupBy("response_id").agg(
        F.count_if("new").alias("new_bars"), F.count_if(~F.col("new")).alias("quarantined_bars"),
        F.max(F.when(F.col("new"), F.col("date"))).alias("latest_bar"))
    outcome = F.when(F.col("status_code").isNull(), "no_answer").otherwise(F.col("status"))
    ledger = load.read.join(counts, "response_id", "left").select(
        F.col("request_symbol").alias("symbol"), outcome.alias("outcome"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("new_bars", "quarantined_bars")], "latest_bar")
    return DailyRun(write_once(ledger, f"{work_dir}/outcomes"), new_bars, load)
