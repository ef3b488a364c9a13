"""Typing of the price service's text values.

Service values are text.  A date key is year-month-day with optional zero
padding; a price is a plain decimal number (optional minus sign, digits,
optional fraction); a volume is digits only.  Anything else is malformed:
NULL in lenient mode, a job failure in strict mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes for date keys, prices and volumes.
DATE_KEY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
VOLUME_PATTERN = r"^[0-9]+\z"


def parse_date_key(key: Column) -> Column:
    """The key as a date, or NULL when it is not a real calendar date."""
    return F.when(key.rlike(DATE_KEY_PATTERN), F.try_to_date(key, "yyyy-M-d"))


def valid_date_key(key: Column) -> Column:
    return F.coalesce(parse_date_key(key).isNotNull(), F.lit(False))


def parse_measure(entry: Column, key: str, kind: str) -> Column:
    """Type one measure of a series entry (a map of text).

    An absent key reads as 0; a JSON null or text of the wrong shape reads as
    NULL.
    """
    raw = entry[key]
    if kind == "price":
        typed = F.when(raw.rlike(PRICE_PATTERN), raw.cast("double"))
        zero = F.lit(0.0)
    else:
        typed = F.when(raw.rlike(VOLUME_PATTERN), raw.try_cast("bigint"))
        zero = F.lit(0).cast("bigint")
    return F.when(~F.map_contains_key(entry, F.lit(key)), zero).otherwise(typed)


def measure_fault(entry: Column, key: str, kind: str) -> Column:
    """True when the measure is present but NULL or not a number of its kind."""
    raw = entry[key]
    pattern = PRICE_PATTERN if kind == "price" else VOLUME_PATTERN
    present = F.map_contains_key(entry, F.lit(key))
    return present & (raw.isNull() | ~F.coalesce(raw.rlike(pattern), F.lit(False)))
