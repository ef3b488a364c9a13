"""Jobs over the raw extract lines: per-run quality checks, audits and the
incremental selections that decide what reaches staging."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators import approx, audit, history, incremental, quality
from barworks.plans import incremental as inc_plan
from barworks.plans.staging import StagingTable, write_split
from barworks.schemas import DEFAULT_CUTOFF, RAW_COLUMNS
from barworks.session import scratch_path
from barworks.sources import tables
from barworks.sources.publish import VersionedTable

RUN = ["extract_run"]
LINE_COLUMNS = ["extract_run", "line_no"] + RAW_COLUMNS

# Per-run rule counts from (run, date, symbol) groups; shared by the SQL below.
RUN_RULE_COUNTS_CTE = """g AS (
  SELECT extract_run, date, nullif(symbol, '') AS sym, count(*) AS n,
         count(*) FILTER (WHERE date IS NULL) AS missing_date,
         count(*) FILTER (WHERE daily_close IS NULL) AS missing_close,
         count(*) FILTER (WHERE symbol IS NULL OR symbol = '') AS missing_symbol,
         count(*) FILTER (WHERE daily_open < 0 OR daily_close < 0) AS negative_price,
         count(*) FILTER (WHERE daily_close < daily_low OR daily_close > daily_high) AS close_out_of_range
  FROM bar_extracts GROUP BY 1, 2, 3),
t AS (
  SELECT extract_run,
         CAST(sum(missing_date) AS BIGINT) AS missing_date, CAST(sum(missing_close) AS BIGINT) AS missing_close,
         CAST(sum(missing_symbol) AS BIGINT) AS missing_symbol,
         count(*) FILTER (WHERE n > 1) AS duplicate_key,
         CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows,
         CAST(sum(negative_price) AS BIGINT) AS negative_price,
         CAST(sum(close_out_of_range) AS BIGINT) AS close_out_of_range
  FROM g GROUP BY extract_run)"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.bar_extracts(spark, tables_dir)


DQ_REQUIRED_NULLS_SQL = f"""WITH {RUN_RULE_COUNTS_CTE}
SELECT extract_run, 'date' AS column_name, 1 AS check_order, missing_date AS missing FROM t UNION ALL
SELECT extract_run, 'daily_close', 2, missing_close FROM t UNION ALL
SELECT extract_run, 'symbol', 3, missing_symbol FROM t"""


def dq_required_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, missing values in date, daily_close and symbol."""
    wide = quality.row_rule_counts(_lines(spark, tables_dir), RUN)
    checks = [("date", "missing_date"), ("daily_close", "missing_close"), ("symbol", "missing_symbol")]
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("check_order"),
                 F.col(r).cast("bigint").alias("missing"))
        for i, (c, r) in enumerate(checks)]))
    return wide.select("extract_run", stacked)


DQ_DUPLICATE_KEYS_SQL = f"WITH {RUN_RULE_COUNTS_CTE} SELECT extract_run, duplicate_key AS duplicate_keys, duplicate_rows FROM t"


def dq_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = quality.rule_counts(_lines(spark, tables_dir), RUN)
    return wide.select("extract_run", F.col("duplicate_key").cast("bigint").alias("duplicate_keys"),
                       F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"))


DQ_NEGATIVE_PRICES_SQL = f"WITH {RUN_RULE_COUNTS_CTE} SELECT extract_run, negative_price AS negative_rows FROM t"


def dq_negative_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = quality.row_rule_counts(_lines(spark, tables_dir), RUN)
    return wide.select("extract_run", F.col("negative_price").cast("bigint").alias("negative_rows"))


DQ_CLOSE_OUT_OF_RANGE_SQL = f"WITH {RUN_RULE_COUNTS_CTE} SELECT extract_run, close_out_of_range AS out_of_range_rows FROM t"


def dq_close_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = quality.row_rule_counts(_lines(spark, tables_dir), RUN)
    return wide.select("extract_run", F.col("close_out_of_range").cast("bigint").alias("out_of_range_rows"))


DQ_REPORT_SQL = f"""WITH {RUN_RULE_COUNTS_CTE}
SELECT extract_run, 'missing_date' AS rule, 1 AS rule_order, missing_date AS violations FROM t UNION ALL
SELECT extract_run, 'missing_close', 2, missing_close FROM t UNION ALL
SELECT extract_run, 'missing_symbol', 3, missing_symbol FROM t UNION ALL
SELECT extract_run, 'duplicate_key', 4, duplicate_key FROM t UNION ALL
SELECT extract_run, 'negative_price', 5, negative_price FROM t UNION ALL
SELECT extract_run, 'close_out_of_range', 6, close_out_of_range FROM t"""


def dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule's violations per extract run."""
    return quality.quality_report(_lines(spark, tables_dir), RUN)


DQ_GATE_SQL = f"""WITH {RUN_RULE_COUNTS_CTE}
SELECT extract_run,
  (missing_date + missing_close + missing_symbol + duplicate_key + negative_price + close_out_of_range) = 0 AS passed,
  CASE WHEN missing_date > 0 THEN 'missing_date' WHEN missing_close > 0 THEN 'missing_close'
       WHEN missing_symbol > 0 THEN 'missing_symbol' WHEN duplicate_key > 0 THEN 'duplicate_key'
       WHEN negative_price > 0 THEN 'negative_price' WHEN close_out_of_range > 0 THEN 'close_out_of_range' END
    AS failed_rule,
  CAST(CASE WHEN missing_date > 0 THEN missing_date WHEN missing_close > 0 THEN missing_close
       WHEN missing_symbol > 0 THEN missing_symbol WHEN duplicate_key > 0 THEN duplicate_key
       WHEN negative_price > 0 THEN negative_price WHEN close_out_of_range > 0 THEN close_out_of_range
       ELSE 0 END AS BIGINT) AS violations
FROM t"""


def dq_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail per run, naming the first failing rule."""
    return quality.quality_gate(_lines(spark, tables_dir), RUN)


def dq_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line breaking a rule, with the rules it breaks.

    The rules are evaluated once; one write puts rule-breaking lines in the
    quarantine table and the others in the table passed on to the load.
    Returns the quarantine table."""
    root = scratch_path(spark, "quarantine")
    flagged = quality.with_broken_rules(_lines(spark, tables_dir), RUN)
    bad = write_split(flagged, F.size("broken_rules") > 0, root)["quarantine"]
    return bad.select("extract_run", "line_no", "date", "symbol", "daily_close", "broken_rules")


EXTRACT_RUN_MANIFEST_SQL = """SELECT extract_run, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
       count(DISTINCT symbol) FILTER (WHERE symbol <> '') AS symbols, min(date) AS min_date, max(date) AS max_date,
       max(extracted_at) AS extracted_at, count(*) - count(DISTINCT line_no) AS repeated_lines
FROM bar_extracts GROUP BY extract_run"""


def extract_run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.extract_run_manifest(_lines(spark, tables_dir))


REVISED_BAR_KEYS_SQL = """SELECT symbol, date, count(*) AS deliveries, count(DISTINCT daily_close) AS distinct_closes,
       arg_min_null(daily_close, (extracted_at, extract_run, line_no)) AS first_close,
       arg_max_null(daily_close, (extracted_at, extract_run, line_no)) AS last_close
FROM bar_extracts WHERE date IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
GROUP BY symbol, date HAVING count(DISTINCT daily_close) > 1"""


def revised_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.revised_bar_keys(_lines(spark, tables_dir))


VOLUME_OVERFLOW_BARS_SQL = """SELECT extract_run, line_no, symbol, date, daily_volume FROM bar_extracts
WHERE daily_volume > 2147483647"""


def volume_overflow_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.volume_overflow(_lines(spark, tables_dir))


def _fixed_cutoff_sql(cutoff: _dt.date) -> str:
    cols = ", ".join(LINE_COLUMNS)
    return f"SELECT {cols} FROM bar_extracts WHERE date > DATE '{cutoff.isoformat()}'"


INCREMENTAL_FILTER_FIXED_CUTOFF_SQL = _fixed_cutoff_sql(DEFAULT_CUTOFF)


def incremental_filter_fixed_cutoff(spark: SparkSession, tables_dir: str,
                                    cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return lines.filter(F.col("date").isNotNull() & (F.col("date") > F.lit(cutoff))).select(*LINE_COLUMNS)


NEW_BARS_GLOBAL_SQL = f"""SELECT {", ".join(LINE_COLUMNS)} FROM bar_extracts
WHERE date > (SELECT coalesce(max(date), DATE '2000-01-01') FROM staged_bars)"""


def new_bars_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines after the one table-wide staged watermark (the original rule)."""
    out = incremental.new_after_global(_lines(spark, tables_dir), tables.staged_bars(spark, tables_dir))
    return out.select(*LINE_COLUMNS)


SYMBOL_WATERMARK_CTE = """wm AS (SELECT symbol, max(date) AS watermark FROM staged_bars
  WHERE date IS NOT NULL AND symbol IS NOT NULL GROUP BY symbol)"""

NEW_BARS_BY_SYMBOL_SQL = f"""WITH {SYMBOL_WATERMARK_CTE}
SELECT {", ".join("b." + c for c in LINE_COLUMNS)} FROM bar_extracts b LEFT JOIN wm ON b.symbol = wm.symbol
WHERE b.date IS NOT NULL AND b.symbol IS NOT NULL AND b.symbol <> ''
  AND b.date > coalesce(wm.watermark, DATE '2000-01-01')"""


def new_bars_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines after their own symbol's staged watermark."""
    staged = tables.staged_bars(spark, tables_dir)
    wms, small = inc_plan.written_watermarks(spark, staged, scratch_path(spark, "watermarks"))
    out = incremental.new_after_symbol_watermark(_lines(spark, tables_dir), staged, wms, small)
    return out.select(*LINE_COLUMNS)


APPEND_IDEMPOTENT_SQL = f"""SELECT {", ".join(LINE_COLUMNS)} FROM (
  SELECT b.*, row_number() OVER (PARTITION BY b.symbol, b.date
                                 ORDER BY b.extracted_at DESC, b.extract_run DESC, b.line_no DESC) AS rn
  FROM bar_extracts b
  WHERE b.date IS NOT NULL AND b.symbol IS NOT NULL AND b.symbol <> ''
    AND NOT EXISTS (SELECT 1 FROM staged_bars s WHERE s.symbol = b.symbol AND s.date = b.date)) v
WHERE rn = 1"""


def append_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per key that staging lacks, appended to staging in one
    commit; running it again appends nothing.  Returns the appended lines."""
    work = scratch_path(spark, "append")
    staging = StagingTable(spark, work + "/staging", base=tables.staged_bars(spark, tables_dir))
    out = inc_plan.append_missing(spark, _lines(spark, tables_dir), staging, work)
    return out.select(*LINE_COLUMNS)


UPSERT_LATEST_BARS_SQL = """WITH v AS (
  SELECT symbol, date, daily_open, daily_high, daily_low, daily_close, daily_volume, 'extract' AS source,
         extracted_at AS version_at, 1 AS is_line, extract_run, line_no, CAST(NULL AS BIGINT) AS batch_id
  FROM bar_extracts WHERE date IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
  UNION ALL
  SELECT symbol, date, daily_open, daily_high, daily_low, daily_close, daily_volume, 'staged',
         loaded_at, 0, NULL, NULL, batch_id
  FROM staged_bars WHERE date IS NOT NULL AND symbol IS NOT NULL AND symbol <> '')
SELECT symbol, date, daily_open, daily_high, daily_low, daily_close, daily_volume, source, version_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY version_at DESC, is_line DESC,
      extract_run DESC NULLS LAST, line_no DESC NULLS LAST, batch_id DESC NULLS LAST,
      daily_close ASC NULLS LAST, daily_open ASC NULLS LAST, daily_high ASC NULLS LAST,
      daily_low ASC NULLS LAST, daily_volume ASC NULLS LAST) AS rn FROM v) w
WHERE rn = 1"""


def upsert_latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging merged with delivered lines by (symbol, date), newest wins, as
    the next version of the staging table."""
    return inc_plan.upsert_staging(_lines(spark, tables_dir), tables.staged_bars(spark, tables_dir),
                                   VersionedTable(spark, scratch_path(spark, "upsert")))


LATE_BAR_REPORT_SQL = f"""WITH {SYMBOL_WATERMARK_CTE},
sc AS (SELECT symbol, date, daily_close AS staged_close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY loaded_at DESC, batch_id DESC, daily_close ASC NULLS LAST) rn
  FROM staged_bars WHERE date IS NOT NULL AND symbol IS NOT NULL AND symbol <> '') x WHERE rn = 1),
keyed AS (SELECT sc.*, true AS has_staged FROM sc)
SELECT b.extract_run, b.line_no, b.symbol, b.date, b.daily_close, k.staged_close,
       CASE WHEN k.has_staged IS NULL THEN 'missing' ELSE 'corrected' END AS kind
FROM bar_extracts b JOIN wm ON b.symbol = wm.symbol
LEFT JOIN keyed k ON k.symbol = b.symbol AND k.date = b.date
WHERE b.date IS NOT NULL AND b.symbol <> '' AND b.date <= wm.watermark
  AND (k.has_staged IS NULL OR b.daily_close IS DISTINCT FROM k.staged_close)"""


def late_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines a per-symbol watermark load drops although they carry news."""
    staged = tables.staged_bars(spark, tables_dir)
    wms, small = inc_plan.written_watermarks(spark, staged, scratch_path(spark, "watermarks"))
    return incremental.late_lines(_lines(spark, tables_dir), staged, wms, small)


UNION_FEEDS_SQL = f"""SELECT {", ".join(RAW_COLUMNS)}, 'extract' AS source FROM bar_extracts UNION ALL
SELECT {", ".join(RAW_COLUMNS)}, 'staged' AS source FROM staged_bars"""


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines then staged rows, matched by column name, with origin."""
    a = _lines(spark, tables_dir).select(*RAW_COLUMNS).withColumn("source", F.lit("extract"))
    b = tables.staged_bars(spark, tables_dir).select(*RAW_COLUMNS).withColumn("source", F.lit("staged"))
    return a.unionByName(b)


def approx_distinct_symbols_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_symbols_by_date(_lines(spark, tables_dir))


BAR_VERSION_HISTORY_SQL = """WITH d AS (
  SELECT *, row_number() OVER w AS place,
         lag(daily_open) OVER w IS NOT DISTINCT FROM daily_open AND lag(daily_high) OVER w IS NOT DISTINCT FROM daily_high
         AND lag(daily_low) OVER w IS NOT DISTINCT FROM daily_low AND lag(daily_close) OVER w IS NOT DISTINCT FROM daily_close
         AND lag(daily_volume) OVER w IS NOT DISTINCT FROM daily_volume AS same
  FROM bar_extracts WHERE date IS NOT NULL AND symbol <> ''
  WINDOW w AS (PARTITION BY symbol, date ORDER BY extracted_at, extract_run, line_no)),
starts AS (
  SELECT *, lead(place) OVER k AS next_place, lead(extracted_at) OVER k AS valid_to, row_number() OVER k AS version
  FROM d WHERE place = 1 OR NOT same WINDOW k AS (PARTITION BY symbol, date ORDER BY place)),
sizes AS (SELECT symbol, date, count(*) AS n FROM d GROUP BY ALL)
SELECT symbol, date, CAST(version AS INTEGER) AS version, daily_open, daily_high, daily_low, daily_close, daily_volume,
       extracted_at AS valid_from, valid_to, coalesce(next_place, n + 1) - place AS deliveries
FROM starts JOIN sizes USING (symbol, date)"""


def bar_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each delivered bar with the time it was valid."""
    return history.bar_versions(_lines(spark, tables_dir))


MISSING_BAR_RANGES_SQL = """WITH known AS (
  SELECT DISTINCT b.symbol, l.exchange_code, b.date
  FROM (SELECT symbol, date FROM staged_bars UNION ALL SELECT symbol, date FROM bar_extracts) b
  JOIN (SELECT symbol, arg_min(exchange_code, symbol_id) AS exchange_code FROM listings GROUP BY symbol) l
    ON l.symbol = b.symbol
  WHERE b.date IS NOT NULL),
sessions AS (
  SELECT exchange_code, date, row_number() OVER (PARTITION BY exchange_code ORDER BY date) AS session
  FROM (SELECT DISTINCT exchange_code, date FROM known)),
spans AS (SELECT symbol, exchange_code, min(date) AS low, max(date) AS high FROM known GROUP BY ALL),
missed AS (
  SELECT symbol, exchange_code, s.date, session - row_number() OVER (PARTITION BY symbol ORDER BY s.date) AS series
  FROM spans JOIN sessions s USING (exchange_code)
  WHERE s.date BETWEEN low AND high
    AND NOT EXISTS (SELECT 1 FROM known k WHERE k.symbol = spans.symbol AND k.date = s.date))
SELECT symbol, exchange_code, min(date) AS first_missing, max(date) AS last_missing, count(*) AS sessions
FROM missed GROUP BY symbol, exchange_code, series"""


def missing_bar_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions to request again: neither staging nor any extract has them."""
    bars = tables.staged_bars(spark, tables_dir).select("symbol", "date").unionByName(
        _lines(spark, tables_dir).select("symbol", "date"))
    listings = tables.listings(spark, tables_dir)
    return history.missing_ranges(bars, listings, tables.fits_broadcast(listings))


INDEX_BETA_BY_SYMBOL_SQL = f"""WITH latest AS (
  SELECT DISTINCT symbol, date, daily_close FROM bar_extracts WHERE date IS NOT NULL AND symbol <> ''
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY extracted_at DESC, extract_run DESC, line_no DESC) = 1),
usable AS (SELECT * FROM latest WHERE daily_close > 0 AND isfinite(daily_close)),
r AS (
  SELECT s.symbol, s.daily_close / lag(s.daily_close) OVER w - 1 AS own, i.daily_close / lag(i.daily_close) OVER w - 1 AS market
  FROM usable s JOIN usable i ON i.date = s.date AND i.symbol = '{history.INDEX_SYMBOL}' AND s.symbol <> i.symbol
  WINDOW w AS (PARTITION BY s.symbol ORDER BY s.date))
SELECT symbol, count(*) AS returns,
       CASE WHEN min(market) < max(market) THEN covar_pop(own, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM r WHERE own IS NOT NULL GROUP BY symbol HAVING count(*) >= 2"""


def index_beta_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each symbol moves with the market index."""
    return history.index_beta(_lines(spark, tables_dir))
