"""One trusted price history from all that was ever received.

Service responses, extract files and staging all hold versions of the same
bars.  Per listing and date the newest version that can be right is kept,
whichever source delivered it; bars of which no version can be right are
listed, to be requested again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.columns import pick_first
from barworks.operators.joins import join_per_key
from barworks.operators.payloads import payload_bars
from barworks.plans.staging import write_split
from barworks.schemas import MEASURE_COLUMNS, PRICE_COLUMNS

HISTORY_COLUMNS = ["symbol_id", "symbol", "date", *MEASURE_COLUMNS, "version_at"]
_VERSION = ["symbol", "date", *MEASURE_COLUMNS, "version_at"]


@dataclass
class PriceHistory:
    bars: DataFrame
    unsound: DataFrame


def plain_symbol(symbol: str) -> Column:
    """A symbol without outer spaces, A-Z read as a-z; NULL if empty."""
    lower = F.translate(F.trim(symbol), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.nullif(lower, F.lit(""))


def is_sound() -> Column:
    """A dated bar with four prices above 0 and the close within the day's
    range; a price of 0 stands for a field that was left out."""
    prices = reduce(Column.__and__, [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in PRICE_COLUMNS])
    inside = F.col("daily_close").between(F.col("daily_low"), F.col("daily_high"))
    return F.coalesce(F.col("date").isNotNull() & prices & inside, F.lit(False))


def all_versions(responses: DataFrame, lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Every received version of every bar, with the time it came."""
    served = pick_first(payload_bars(responses), ["response_id", "date"], [F.col("_pos").desc()])
    sources = [(served, "received_at"), (lines, "extracted_at"), (staged, "loaded_at")]
    return reduce(DataFrame.unionByName,
                  [rows.withColumn("version_at", F.col(at)).select(*_VERSION) for rows, at in sources])


def build_price_history(versions: DataFrame, listings: DataFrame, work_dir: str,
                        broadcast_listings: bool = False) -> PriceHistory:
    """The newest sound version per listing and date, and the newest version
    of the bars that have no sound one.

    Versions belong to the listing with their symbol, whatever its case and
    outer spaces; of several such listings, to the one with the least id.
    Both tables are parts of one write.  Windows hold the versions of one
    bar, which each task thins before the shuffle."""
    listed = (listings.withColumn("_plain", plain_symbol("symbol")).filter("_plain IS NOT NULL").groupBy("_plain")
              .agg(F.min(F.struct("symbol_id", "symbol")).alias("_listing")))
    owned = (join_per_key(versions.withColumn("_plain", plain_symbol("symbol")).filter("_plain IS NOT NULL"),
                          listed, "_plain", "inner", broadcast_listings)
             .select("_listing.*", *_VERSION[1:], is_sound().alias("_sound")))
    measures = ["daily_close", *(c for c in MEASURE_COLUMNS if c != "daily_close")]
    newest = pick_first(owned, ["symbol_id", "date"],
                        [F.desc("_sound"), F.desc("version_at"), *(F.desc_nulls_last(c) for c in measures)])
    parts = write_split(newest.select(*HISTORY_COLUMNS, "_sound"), F.col("_sound"), f"{work_dir}/history",
                        ("unsound", "sound"))
    return PriceHistory(parts["sound"].select(*HISTORY_COLUMNS), parts["unsound"].select(*HISTORY_COLUMNS))
