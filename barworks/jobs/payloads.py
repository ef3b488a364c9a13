"""Jobs over the stored price-service responses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from barworks.operators import payloads as pl
from barworks.operators.bars import with_symbol_return
from barworks.schemas import DEFAULT_CUTOFF
from barworks.sources import tables


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.api_responses(spark, tables_dir)


def payload_returns_by_symbol(spark: SparkSession, tables_dir: str,
                              cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """How much each symbol's close moved each day, from stored responses
    after the cutoff: one bar per (symbol, date) from the newest response,
    then the per-symbol close difference."""
    bars = pl.keyed(pl.after_cutoff(pl.payload_bars(_responses(spark, tables_dir)), cutoff))
    chosen = pl.latest_bar_per_key(bars)
    return with_symbol_return(chosen).select("symbol", "date", "response_id", "daily_close", "daily_return")


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every stored response and the size of its daily series."""
    return pl.validate(_responses(spark, tables_dir))


def flatten_payload_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw bar row per series entry of every usable response."""
    return pl.flatten(_responses(spark, tables_dir))


def payload_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.metadata(_responses(spark, tables_dir))


def payload_value_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.value_faults(_responses(spark, tables_dir))


def symbol_mismatch_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.symbol_mismatches(_responses(spark, tables_dir))


def latest_payload_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.latest_usable(_responses(spark, tables_dir))


def response_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested symbol, how its service calls went."""
    return pl.response_failure_summary(_responses(spark, tables_dir))
