"""Column names, schemas and defaults shared by every job.

A bar is one symbol's open/high/low/close/volume for one trading day.  The
eleven *raw* columns are the layout of the extract files and of the staging
table; everything else in the library is derived from them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The eleven raw bar columns, in file order.
RAW_COLUMNS = [
    "date",
    "daily_open",
    "daily_high",
    "daily_low",
    "daily_close",
    "daily_volume",
    "last_refreshed",
    "output_size",
    "time_zone",
    "description",
    "symbol",
]

PRICE_COLUMNS = ["daily_open", "daily_high", "daily_low", "daily_close"]
MEASURE_COLUMNS = PRICE_COLUMNS + ["daily_volume"]
METADATA_COLUMNS = ["last_refreshed", "output_size", "time_zone", "description", "symbol"]

# Header names the raw extract file is written with; columns are bound back by position.
RAW_CSV_HEADER = [
    "date",
    "daily_open",
    "daily_high",
    "daily_low",
    "daily_close",
    "daily_volume",
    "last_refreshed",
    "Output Size",
    "Time Zone",
    "Description",
    "symbol",
]

RAW_BAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("daily_open", T.DoubleType()),
        T.StructField("daily_high", T.DoubleType()),
        T.StructField("daily_low", T.DoubleType()),
        T.StructField("daily_close", T.DoubleType()),
        T.StructField("daily_volume", T.LongType()),
        T.StructField("last_refreshed", T.StringType()),
        T.StructField("output_size", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

STAGED_BAR_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + list(RAW_BAR_SCHEMA.fields)
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

EXTRACT_LINE_SCHEMA = T.StructType(
    [T.StructField("extract_run", T.LongType()), T.StructField("line_no", T.LongType())]
    + list(RAW_BAR_SCHEMA.fields)
    + [T.StructField("extracted_at", T.TimestampNTZType())]
)

API_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_symbol", T.StringType()),
        T.StructField("symbol_id", T.LongType()),
        T.StructField("output_size", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LISTING_COLUMNS = [
    "symbol_id",
    "symbol",
    "exchange_code",
    "company_name",
    "currency",
    "listed_on",
    "delisted_on",
]

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("symbol_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

# Watermark used when staging holds no dated bar for a table or symbol.
DEFAULT_WATERMARK = _dt.date(2000, 1, 1)
# Fixed cutoff date of the original extract job.
DEFAULT_CUTOFF = _dt.date(2023, 1, 1)

# Payload keys of the price service's daily-series document.
SERIES_KEY = "Time Series (Daily)"
META_KEY = "Meta Data"
# Metadata field -> (payload key, default when absent), in raw column order.
META_FIELDS = {
    "last_refreshed": ("3. Last Refreshed", ""),
    "output_size": ("4. Output Size", "N/A"),
    "time_zone": ("5. Time Zone", "N/A"),
    "description": ("1. Information", ""),
    "symbol": ("2. Symbol", ""),
}
# Measure column -> payload key inside one series entry.
MEASURE_KEYS = {
    "daily_open": "1. open",
    "daily_high": "2. high",
    "daily_low": "3. low",
    "daily_close": "4. close",
    "daily_volume": "5. volume",
}
