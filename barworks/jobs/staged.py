"""Jobs over the staging table: current bars, returns, published aggregates,
watermarks and staging audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators import aggregates as agg
from barworks.operators import approx, audit, bars, incremental, quality, trends
from barworks.schemas import DEFAULT_WATERMARK, RAW_COLUMNS
from barworks.sources import tables
from barworks.sources.publish import path_exists


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.current_bars(tables.staged_bars(spark, tables_dir))


# Latest version of every staged (symbol, date); shared by the SQL below.
CURRENT_BARS_CTE = """current_bars AS (
  SELECT symbol, date, daily_open, daily_high, daily_low, daily_close, daily_volume, batch_id, loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY loaded_at DESC, batch_id DESC, daily_close ASC NULLS LAST, daily_open ASC NULLS LAST,
               daily_high ASC NULLS LAST, daily_low ASC NULLS LAST, daily_volume ASC NULLS LAST) AS rn
    FROM staged_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL AND symbol <> '') v
  WHERE rn = 1 AND daily_close IS NOT NULL AND NOT isnan(daily_close)
)"""

CURRENT_STAGED_BARS_SQL = f"WITH {CURRENT_BARS_CTE} SELECT * FROM current_bars"


def current_staged_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every staged bar, the base of every aggregate."""
    return _current(spark, tables_dir).select(*bars.CURRENT_COLUMNS)


SYMBOL_RETURNS_CTE = CURRENT_BARS_CTE + """, returns AS (
  SELECT *, daily_close - lag(daily_close) OVER (PARTITION BY symbol ORDER BY date) AS daily_return
  FROM current_bars
)"""

MARKET_SUMMARY_SQL = f"""WITH {SYMBOL_RETURNS_CTE}
SELECT date, count(*) AS symbols, CAST(sum(daily_volume) AS BIGINT) AS total_volume,
       count(*) FILTER (WHERE daily_return > 0) AS rose,
       count(*) FILTER (WHERE daily_return < 0) AS fell,
       count(*) FILTER (WHERE daily_return = 0) AS unchanged,
       count(*) FILTER (WHERE daily_return IS NULL) AS first_bars
FROM returns GROUP BY date"""


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily breadth: symbols traded, total volume, rose / fell / unchanged."""
    return agg.market_summary(_current(spark, tables_dir))


def _period_sql(unit: str) -> str:
    return f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, CAST(date_trunc('{unit}', date) AS DATE) AS period_start,
       arg_min_null(daily_open, date) AS open, max(daily_high) AS high, min(daily_low) AS low,
       arg_max_null(daily_close, date) AS close, CAST(sum(daily_volume) AS BIGINT) AS volume,
       count(*) AS days
FROM current_bars GROUP BY 1, 2"""


WEEKLY_BARS_SQL = _period_sql("week")
MONTHLY_BARS_SQL = _period_sql("month")
YEARLY_BARS_SQL = _period_sql("year")


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.period_bars(_current(spark, tables_dir), "week")


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.period_bars(_current(spark, tables_dir), "month")


def yearly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.period_bars(_current(spark, tables_dir), "year")


SYMBOL_SUMMARY_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       avg(daily_close) AS mean_close, arg_max_null(daily_close, date) AS last_close,
       CAST(sum(daily_volume) AS BIGINT) AS total_volume
FROM current_bars GROUP BY symbol"""


def symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.symbol_summary(_current(spark, tables_dir))


def _daily_trend_sql(n: int) -> str:
    return f"""WITH {CURRENT_BARS_CTE}, p AS (
  SELECT *, lag(daily_close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM current_bars)
SELECT symbol, date, daily_close,
       CASE WHEN prev_close = 0 THEN NULL ELSE 100.0 * (daily_close - prev_close) / prev_close END AS pct_return,
       avg(daily_close) OVER w AS moving_avg, CAST(count(*) OVER w AS INTEGER) AS window_bars
FROM p WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"""


DAILY_TREND_SQL = _daily_trend_sql(5)


def daily_trend(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Percentage return and n-close moving average per symbol and date."""
    return agg.daily_trend(_current(spark, tables_dir), n)


TOP_MOVERS_BY_DATE_SQL = f"""WITH {CURRENT_BARS_CTE}, p AS (
  SELECT *, lag(daily_close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM current_bars),
r AS (
  SELECT date, symbol, daily_close, 100.0 * (daily_close - prev_close) / prev_close AS pct_return
  FROM p WHERE prev_close > 0 AND daily_close > 0),
ranked AS (
  SELECT date, 'up' AS direction, row_number() OVER (PARTITION BY date ORDER BY pct_return DESC, symbol) AS rank,
         symbol, daily_close, pct_return FROM r WHERE pct_return > 0
  UNION ALL
  SELECT date, 'down', row_number() OVER (PARTITION BY date ORDER BY pct_return, symbol),
         symbol, daily_close, pct_return FROM r WHERE pct_return < 0)
SELECT date, direction, CAST(rank AS INTEGER) AS rank, symbol, daily_close, pct_return FROM ranked WHERE rank <= 10"""


def top_movers_by_date(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's strongest gainers and losers."""
    return agg.top_movers(_current(spark, tables_dir), k)


SYMBOLS_NEVER_LOADED_SQL = """SELECT symbol_id, symbol, exchange_code, listed_on, delisted_on FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM staged_bars s WHERE s.symbol = l.symbol AND s.date IS NOT NULL)"""


def symbols_never_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.symbols_never_loaded(tables.listings(spark, tables_dir), tables.staged_bars(spark, tables_dir))


SYMBOL_EXCHANGE_CTE = """symbol_exchange AS (
  SELECT symbol, arg_min(exchange_code, symbol_id) AS exchange_code FROM listings GROUP BY symbol)"""

EXCHANGE_DAILY_ACTIVITY_SQL = f"""WITH {CURRENT_BARS_CTE}, {SYMBOL_EXCHANGE_CTE}
SELECT m.exchange_code, c.date, e.exchange_name, e.currency, count(*) AS symbols,
       CAST(sum(c.daily_volume) AS BIGINT) AS total_volume
FROM current_bars c JOIN symbol_exchange m ON c.symbol = m.symbol
LEFT JOIN exchanges e ON e.exchange_code = m.exchange_code
GROUP BY m.exchange_code, c.date, e.exchange_name, e.currency"""


def exchange_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = tables.listings(spark, tables_dir)
    return agg.exchange_daily_activity(_current(spark, tables_dir), listings, tables.exchanges(spark, tables_dir),
                                       broadcast_dims=tables.fits_broadcast(listings))


EXCHANGE_INDEX_LEVELS_SQL = f"""WITH {CURRENT_BARS_CTE}, {SYMBOL_EXCHANGE_CTE}, g AS (
  SELECT symbol, date, daily_close / lag(daily_close) OVER (PARTITION BY symbol ORDER BY date) AS growth
  FROM current_bars WHERE daily_close > 0 AND isfinite(daily_close) AND symbol <> 'GQX'),
days AS (
  SELECT exchange_code, date, count(growth) AS members, coalesce(avg(growth), 1) AS growth
  FROM g JOIN symbol_exchange USING (symbol) GROUP BY exchange_code, date)
SELECT exchange_code, date, members,
       100 * product(growth) OVER (PARTITION BY exchange_code ORDER BY date) AS index_level FROM days"""


def exchange_index_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price index for every exchange, comparable across currencies."""
    listings = tables.listings(spark, tables_dir)
    return trends.exchange_index(_current(spark, tables_dir), listings,
                                 broadcast_listings=tables.fits_broadcast(listings))


DEEPEST_FALL_BY_SYMBOL_SQL = f"""WITH {CURRENT_BARS_CTE}, c AS (
  SELECT symbol, date, daily_close, max(daily_close) OVER (PARTITION BY symbol ORDER BY date) AS high
  FROM current_bars WHERE daily_close > 0 AND isfinite(daily_close)),
low AS (
  SELECT symbol, min(daily_close / high) AS ratio, arg_min(struct_pack(d := date, c := daily_close, h := high),
         struct_pack(r := daily_close / high, d := date)) AS t FROM c GROUP BY symbol)
SELECT symbol, 100 * (1 - ratio) AS fall_pct,
       CASE WHEN ratio < 1 THEN (SELECT max(date) FROM c WHERE c.symbol = low.symbol AND c.date < t.d
                                 AND c.daily_close = t.h) END AS peak_date,
       CASE WHEN ratio < 1 THEN t.h END AS peak_close, CASE WHEN ratio < 1 THEN t.d END AS trough_date,
       CASE WHEN ratio < 1 THEN t.c END AS trough_close,
       CASE WHEN ratio < 1 THEN (SELECT min(date) FROM c WHERE c.symbol = low.symbol AND c.date > t.d
                                 AND c.daily_close >= t.h) END AS recovered_on
FROM low"""


def deepest_fall_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's deepest fall from a high, and when it was made good."""
    return trends.deepest_falls(_current(spark, tables_dir))


MEAN_VOLUME_BY_EXCHANGE_SQL = f"""WITH {SYMBOL_EXCHANGE_CTE}
SELECT m.exchange_code, count(s.daily_volume) AS bars, avg(s.daily_volume) AS mean_volume
FROM staged_bars s LEFT JOIN symbol_exchange m ON s.symbol = m.symbol
GROUP BY m.exchange_code"""


def mean_volume_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = tables.listings(spark, tables_dir)
    return agg.mean_volume_by_exchange(tables.staged_bars(spark, tables_dir), listings,
                                       broadcast_dims=tables.fits_broadcast(listings))


RELOADED_BATCHES_SQL = """WITH b AS (
  SELECT batch_id, max(loaded_at) AS loaded_at, count(*) AS rows FROM staged_bars GROUP BY batch_id),
r AS (
  SELECT s.batch_id, count(*) AS repeated_rows FROM staged_bars s
  WHERE EXISTS (
    SELECT 1 FROM staged_bars o
    WHERE o.batch_id <> s.batch_id AND o.loaded_at < s.loaded_at
      AND o.date IS NOT DISTINCT FROM s.date AND o.daily_open IS NOT DISTINCT FROM s.daily_open
      AND o.daily_high IS NOT DISTINCT FROM s.daily_high AND o.daily_low IS NOT DISTINCT FROM s.daily_low
      AND o.daily_close IS NOT DISTINCT FROM s.daily_close AND o.daily_volume IS NOT DISTINCT FROM s.daily_volume
      AND o.last_refreshed IS NOT DISTINCT FROM s.last_refreshed AND o.output_size IS NOT DISTINCT FROM s.output_size
      AND o.time_zone IS NOT DISTINCT FROM s.time_zone AND o.description IS NOT DISTINCT FROM s.description
      AND o.symbol IS NOT DISTINCT FROM s.symbol)
  GROUP BY s.batch_id)
SELECT b.batch_id, b.loaded_at, b.rows, coalesce(r.repeated_rows, 0) AS repeated_rows,
       b.rows = coalesce(r.repeated_rows, 0) AS fully_reloaded
FROM b LEFT JOIN r ON b.batch_id = r.batch_id"""


def reloaded_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that repeat rows an earlier batch already loaded."""
    return audit.reloaded_batches(tables.staged_bars(spark, tables_dir))


REPEATED_BAR_KEYS_SQL = """SELECT symbol, date, count(*) AS rows, count(DISTINCT batch_id) AS batches,
       count(DISTINCT daily_close) AS distinct_closes
FROM staged_bars GROUP BY symbol, date HAVING count(*) > 1"""


def repeated_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.repeated_bar_keys(tables.staged_bars(spark, tables_dir))


def _high_volume_sql(threshold: int) -> str:
    return f"SELECT * FROM staged_bars WHERE daily_volume > {int(threshold)}"


HIGH_VOLUME_BARS_SQL = _high_volume_sql(1_000_000)


def high_volume_bars(spark: SparkSession, tables_dir: str, threshold: int = 1_000_000) -> DataFrame:
    """Staged rows with volume strictly above ``threshold``."""
    s = tables.staged_bars(spark, tables_dir)
    return s.filter(F.col("daily_volume") > F.lit(int(threshold))).select("batch_id", *RAW_COLUMNS, "loaded_at")


WATERMARK_GLOBAL_SQL = "SELECT coalesce(max(date), DATE '2000-01-01') AS watermark FROM staged_bars"


def watermark_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest staged date, or the default when staging has none or is
    absent.  Any other read failure is raised."""
    path = tables.table_path(tables_dir, "staged_bars")
    if not path_exists(spark, path):
        return spark.range(1).select(F.lit(DEFAULT_WATERMARK).alias("watermark"))
    return incremental.global_watermark(tables.staged_bars(spark, tables_dir))


WATERMARK_BY_SYMBOL_SQL = """WITH s AS (
  SELECT symbol, max(date) AS wm FROM staged_bars WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol),
l AS (SELECT DISTINCT symbol FROM listings)
SELECT coalesce(s.symbol, l.symbol) AS symbol, coalesce(s.wm, DATE '2000-01-01') AS watermark,
       s.wm IS NOT NULL AS staged, l.symbol IS NOT NULL AS listed
FROM s FULL OUTER JOIN l ON s.symbol = l.symbol"""


def watermark_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.watermark_table(tables.staged_bars(spark, tables_dir), tables.listings(spark, tables_dir))


RETURN_BY_SYMBOL_SQL = f"""WITH {SYMBOL_RETURNS_CTE}
SELECT symbol, date, daily_close, daily_return FROM returns"""


def return_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = bars.with_symbol_return(_current(spark, tables_dir))
    return out.select("symbol", "date", "daily_close", "daily_return")


RETURN_TABLE_WIDE_SQL = f"""WITH {CURRENT_BARS_CTE},
pos AS (SELECT symbol, min(symbol_id) AS list_position FROM listings GROUP BY symbol)
SELECT c.symbol, c.date, p.list_position, c.daily_close,
       c.daily_close - lag(c.daily_close) OVER (
         ORDER BY c.date, p.list_position IS NULL, p.list_position, c.symbol) AS daily_return
FROM current_bars c LEFT JOIN pos p ON c.symbol = p.symbol"""


def return_table_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close minus the previous row's close across all symbols in
    (date, list position) order, kept for parity with the original job."""
    listings = tables.listings(spark, tables_dir)
    out = bars.with_table_wide_return(_current(spark, tables_dir), bars.symbol_positions(listings),
                                      broadcast_positions=tables.fits_broadcast(listings))
    return out.select("symbol", "date", "list_position", "daily_close", "daily_return")


SORTED_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT row_number() OVER (ORDER BY date, symbol) AS position, symbol, date, daily_close FROM current_bars"""


def sorted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = bars.with_export_position(_current(spark, tables_dir))
    return out.select("position", "symbol", "date", "daily_close")


def _sorted_preview_sql(n: int) -> str:
    return f"""WITH {CURRENT_BARS_CTE}
SELECT row_number() OVER (ORDER BY date, symbol) AS position, symbol, date, daily_open, daily_high,
       daily_low, daily_close, daily_volume
FROM current_bars ORDER BY date, symbol LIMIT {int(n)}"""


SORTED_PREVIEW_SQL = _sorted_preview_sql(20)


def sorted_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    out = bars.export_preview(_current(spark, tables_dir), n)
    return out.select("position", "symbol", "date", "daily_open", "daily_high", "daily_low",
                      "daily_close", "daily_volume")


STAGING_QUALITY_REPORT_SQL = """WITH g AS (
  SELECT date, nullif(symbol, '') AS sym, count(*) AS n,
         count(*) FILTER (WHERE date IS NULL) AS missing_date,
         count(*) FILTER (WHERE daily_close IS NULL) AS missing_close,
         count(*) FILTER (WHERE symbol IS NULL OR symbol = '') AS missing_symbol,
         count(*) FILTER (WHERE daily_open < 0 OR daily_close < 0) AS negative_price,
         count(*) FILTER (WHERE daily_close < daily_low OR daily_close > daily_high) AS close_out_of_range
  FROM staged_bars GROUP BY 1, 2),
t AS (SELECT sum(missing_date) a, sum(missing_close) b, sum(missing_symbol) c,
             count(*) FILTER (WHERE n > 1) d, sum(negative_price) e, sum(close_out_of_range) f FROM g)
SELECT * FROM (
  SELECT 'missing_date' AS rule, 1 AS rule_order, CAST(a AS BIGINT) AS violations FROM t UNION ALL
  SELECT 'missing_close', 2, CAST(b AS BIGINT) FROM t UNION ALL
  SELECT 'missing_symbol', 3, CAST(c AS BIGINT) FROM t UNION ALL
  SELECT 'duplicate_key', 4, CAST(d AS BIGINT) FROM t UNION ALL
  SELECT 'negative_price', 5, CAST(e AS BIGINT) FROM t UNION ALL
  SELECT 'close_out_of_range', 6, CAST(f AS BIGINT) FROM t)"""


def staging_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quality rule's violations over the whole staging table."""
    s = tables.staged_bars(spark, tables_dir).withColumn("_all", F.lit(1))
    return quality.quality_report(s, ["_all"]).drop("_all")


def approx_close_quantiles_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.close_quantiles_by_symbol(_current(spark, tables_dir))


def approx_return_median_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.return_median_by_date(_current(spark, tables_dir))


# Listed symbols behind their exchange's latest bar (or never loaded).
STALE_SYMBOLS_SQL = f"""WITH {CURRENT_BARS_CTE},
ps AS (SELECT symbol, max(date) AS last_date FROM current_bars GROUP BY symbol),
att AS (SELECT symbol, arg_min(exchange_code, symbol_id) AS ex FROM listings GROUP BY symbol),
pe AS (SELECT att.ex AS exchange_code, max(ps.last_date) AS exchange_last_date
       FROM ps JOIN att ON ps.symbol = att.symbol GROUP BY att.ex)
SELECT l.symbol_id, l.symbol, l.exchange_code, ps.last_date, pe.exchange_last_date,
       CAST(pe.exchange_last_date - ps.last_date AS INTEGER) AS days_behind
FROM listings l LEFT JOIN ps ON l.symbol = ps.symbol LEFT JOIN pe ON l.exchange_code = pe.exchange_code
WHERE l.delisted_on IS NULL AND (ps.last_date IS NULL OR ps.last_date < pe.exchange_last_date)"""


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols whose staged history stops before their exchange's."""
    listings = tables.listings(spark, tables_dir)
    return audit.stale_symbols(_current(spark, tables_dir), listings, broadcast_dims=tables.fits_broadcast(listings))


# Current bars on weekdays their exchange does not trade.
OFF_CALENDAR_BARS_SQL = f"""WITH {CURRENT_BARS_CTE},
att AS (SELECT symbol, arg_min(exchange_code, symbol_id) AS exchange_code FROM listings GROUP BY symbol)
SELECT c.symbol, c.date, a.exchange_code, CAST(isodow(c.date) AS INTEGER) AS iso_weekday, c.daily_close, c.batch_id
FROM current_bars c JOIN att a ON c.symbol = a.symbol JOIN exchanges e ON e.exchange_code = a.exchange_code
WHERE NOT list_contains(e.trading_weekdays, CAST(isodow(c.date) AS INTEGER))"""


def off_calendar_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged bars dated on a weekday their exchange does not trade."""
    listings = tables.listings(spark, tables_dir)
    return audit.off_calendar_bars(_current(spark, tables_dir), listings, tables.exchanges(spark, tables_dir),
                                   broadcast_dims=tables.fits_broadcast(listings))
