"""Stored price-service responses: validation, metadata and flattening.

A response body is normally a JSON object with a "Meta Data" object and a
"Time Series (Daily)" object keyed by date.  It is parsed once with
``from_json`` into maps of text: series entries stay raw JSON text until
each is parsed on its own, so a malformed entry never hides the rest of the
body.  A date key repeated in one body yields one row per occurrence
(``posexplode`` keeps document order and duplicates).

All parsing is built-in JVM expressions; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.columns import keep_where, pick_first, present_text
from barworks.functions.parsing import measure_fault, parse_date_key, parse_measure, valid_date_key
from barworks.schemas import (DEFAULT_WATERMARK, MEASURE_KEYS, META_FIELDS, META_KEY, METADATA_COLUMNS, RAW_COLUMNS,
                              SERIES_KEY)

BODY_SCHEMA = f"struct<`{META_KEY}`: map<string,string>, `{SERIES_KEY}`: map<string,string>>"
ENTRY_SCHEMA = "map<string,string>"
# A body read as the first of two members; the second shows that it ended there.
FRAMED_SCHEMA = f"struct<body: {BODY_SCHEMA}, end: int>"
# JSON proper: no single quotes and no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PRICE_FIELDS = ["daily_open", "daily_high", "daily_low", "daily_close"]


def _framed(body: Column) -> Column:
    """The body parsed as ``body`` of an object whose ``end`` is 1.

    Text that closes the object early, or does not close itself, loses the
    end.  A text that brings an end of its own is no single element of an
    array, which :func:`_one_element` tells."""
    return F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), FRAMED_SCHEMA, STRICT)


def _one_element(body: Column) -> Column:
    return F.json_array_length(F.concat(F.lit("["), body, F.lit(",1]"))) == 2


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed form of every response.

    ``_json_ok``: the body is exactly one complete JSON document, whatever
    its size; ``_is_object``: that document is an object; ``_keys`` its
    top-level keys; ``_meta`` / ``_series`` the two known members as maps of
    text (NULL when absent or not objects).
    """
    body = F.col("body")
    return (responses
            .withColumn("_keys", F.json_object_keys(body))
            .withColumn("_doc", _framed(body))
            .withColumn("_json_ok", F.coalesce((F.col("_doc.end") == 1) & _one_element(body), F.lit(False)))
            .withColumn("_is_object", F.col("_keys").isNotNull() & F.col("_json_ok"))
            .withColumn("_doc", F.when(F.col("_is_object"), F.col("_doc.body")))
            .withColumn("_meta", F.col("_doc").getField(META_KEY))
            .withColumn("_series", F.col("_doc").getField(SERIES_KEY))
            .withColumn("_usable", F.coalesce((F.col("status_code") == 200) & F.col("_is_object")
                                              & F.col("_series").isNotNull(), F.lit(False)))
            .drop("_doc"))


def _status() -> Column:
    """http_error, malformed_json, missing_series or ok, checked in that order."""
    has_series = F.coalesce(F.array_contains(F.col("_keys"), F.lit(SERIES_KEY)), F.lit(False))
    return (F.when(F.col("status_code") != 200, F.lit("http_error"))
             .when(F.col("body").isNull() | ~F.col("_json_ok"), F.lit("malformed_json"))
             .when(~F.col("_is_object") | ~has_series, F.lit("missing_series"))
             .otherwise(F.lit("ok")))


def validate(responses: DataFrame, *more: str) -> DataFrame:
    """Status of every response: http_error, malformed_json, missing_series
    or ok, checked in that order, with the series size for ok rows and the
    columns ``more`` of the responses."""
    p = parse_responses(responses)
    return (p.withColumn("status", _status())
            .withColumn("series_size", F.when((F.col("status") == "ok") & F.col("_series").isNotNull(),
                                               F.size("_series")).cast("int"))
            .select("response_id", "request_symbol", "status", "series_size", *more))


def validation_failures(responses: DataFrame) -> DataFrame:
    """The responses whose status is not 'ok', with their status.

    Filtered with ``keep_where``: a plain filter on the status would be
    pushed below the validation and parse every body again."""
    checked = validate(responses)
    return keep_where(checked, F.col("status") != "ok")


def _meta_value(field: str) -> Column:
    key, default = META_FIELDS[field]
    return F.when(F.map_contains_key(F.col("_meta"), F.lit(key)), F.col("_meta")[key]).otherwise(F.lit(default))


def metadata(responses: DataFrame) -> DataFrame:
    """The five metadata fields of every 200 response with a JSON object body."""
    p = parse_responses(responses)
    p = keep_where(p, (F.col("status_code") == 200) & F.col("_is_object"))
    return p.select(
        "response_id",
        _meta_value("description").alias("description"),
        _meta_value("symbol").alias("symbol"),
        _meta_value("last_refreshed").alias("last_refreshed"),
        _meta_value("output_size").alias("output_size"),
        _meta_value("time_zone").alias("time_zone"),
        F.coalesce(F.array_contains(F.col("_keys"), F.lit(SERIES_KEY)), F.lit(False)).alias("has_series"),
    )


def series_entries(responses: DataFrame) -> DataFrame:
    """One row per series entry occurrence of every usable response, with its
    position in the body, raw key and the entry parsed to a map of text."""
    p = parse_responses(responses)
    # posexplode yields nothing for a NULL map, so unusable responses drop
    # out without a filter that would re-parse the body.
    usable_series = F.when(F.col("_usable"), F.col("_series"))
    return (p.select("*", F.posexplode(usable_series).alias("_pos", "date_key", "_entry_text"))
            .withColumn("_entry", F.from_json("_entry_text", ENTRY_SCHEMA)))


def _measures(entry: Column) -> list[Column]:
    return ([parse_measure(entry, MEASURE_KEYS[c], "price").alias(c) for c in PRICE_FIELDS]
            + [parse_measure(entry, MEASURE_KEYS["daily_volume"], "volume").alias("daily_volume")])


def payload_bars(responses: DataFrame) -> DataFrame:
    """Raw bar rows of every usable response (lenient typing).

    Keeps ``received_at``, ``request_symbol``, ``date_key`` and ``_pos`` for
    callers that pick among repeated deliveries.
    """
    return series_entries(responses).select(
        "response_id", "request_symbol", "received_at", "date_key", "_pos",
        parse_date_key(F.col("date_key")).alias("date"),
        *_measures(F.col("_entry")),
        *[_meta_value(f).alias(f) for f in METADATA_COLUMNS],
    )


def read_for_load(responses: DataFrame, watermarks: DataFrame) -> DataFrame:
    """All that a load needs of each response, from one parse of its body.

    One row per response: its ``status`` and ``series_size``, the metadata,
    and of a usable one the ``entries`` (date, text) dated after the
    ``watermark`` of the symbol that it states and the number of
    ``late_entries`` dated on or before it.  ``usable`` is false where the
    response holds no series."""
    p = parse_responses(responses).select(
        "response_id", "request_symbol", "received_at", "status_code", _status().alias("status"),
        F.col("_usable").alias("usable"), F.when(F.col("_usable"), F.col("_series")).alias("_series"),
        *[_meta_value(f).alias(f) for f in METADATA_COLUMNS])
    known = watermarks.select(F.col("symbol").alias("_known"), "watermark")
    dated = F.transform(F.map_entries("_series"), lambda e: F.struct(
        parse_date_key(e["key"]).alias("date"), e["value"].alias("text")))
    after = F.coalesce(F.col("watermark"), F.lit(DEFAULT_WATERMARK))
    return (p.join(known, p["symbol"] == known["_known"], "left").drop("_known")
            .withColumn("series_size", F.when(F.col("status") == "ok", F.size("_series")).cast("int"))
            .withColumn("_series", dated)
            .withColumn("entries", F.filter("_series", lambda e: e["date"] > after))
            .withColumn("late_entries", F.size(F.filter("_series", lambda e: e["date"] <= after)))
            .drop("_series", "watermark"))


def entry_bars(read: DataFrame) -> DataFrame:
    """The bars of what :func:`read_for_load` kept, with their response."""
    rows = read.select("response_id", "request_symbol", *METADATA_COLUMNS, F.explode("entries").alias("_e"))
    rows = rows.withColumn("_entry", F.from_json("_e.text", ENTRY_SCHEMA))
    return rows.select("response_id", "request_symbol", F.col("_e.date").alias("date"), *_measures(F.col("_entry")),
                       *METADATA_COLUMNS).select("response_id", "request_symbol", *RAW_COLUMNS)


def flatten(responses: DataFrame) -> DataFrame:
    return payload_bars(responses).select("response_id", *RAW_COLUMNS)


def value_faults(responses: DataFrame) -> DataFrame:
    """Every value a strict extract rejects: impossible date keys, and
    measures that are present but JSON null or not numbers of their kind."""
    e = series_entries(responses)
    entry = F.col("_entry")
    faults = [F.struct(F.lit("date").alias("field"), F.col("date_key").alias("raw_value"),
                       (~valid_date_key(F.col("date_key"))).alias("_bad"))]
    for col_name, key in MEASURE_KEYS.items():
        kind = "volume" if col_name == "daily_volume" else "price"
        faults.append(F.struct(F.lit(key).alias("field"), entry[key].alias("raw_value"),
                               F.coalesce(measure_fault(entry, key, kind), F.lit(False)).alias("_bad")))
    return (e.select("response_id", "date_key", F.explode(F.filter(F.array(*faults), lambda f: f["_bad"])).alias("f"))
            .select("response_id", "date_key", "f.field", "f.raw_value"))


def symbol_mismatches(responses: DataFrame) -> DataFrame:
    """Responses whose stated symbol differs from the requested one."""
    p = parse_responses(responses)
    key = META_FIELDS["symbol"][0]
    stated = F.col("_meta")[key]
    listed = ((F.col("status_code") == 200) & F.col("_is_object")
              & F.coalesce(F.map_contains_key(F.col("_meta"), F.lit(key)), F.lit(False))
              & ~stated.eqNullSafe(F.col("request_symbol")))
    p = keep_where(p.withColumn("stated_symbol", stated), listed)

    def norm(c: Column) -> Column:
        return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))

    return p.select("response_id", "request_symbol", "stated_symbol",
                    F.coalesce(norm(F.col("stated_symbol")) == norm(F.col("request_symbol")), F.lit(False))
                     .alias("case_only"))


def latest_usable(responses: DataFrame) -> DataFrame:
    """Each requested symbol's newest usable response (then largest id)."""
    p = parse_responses(responses)
    # An aggregation over usable rows only (the ordering is NULL for the
    # others, and max_by skips NULL orderings): no filter re-parses bodies,
    # and partial aggregation keeps one candidate per symbol per task.
    order = F.when(F.col("_usable"), F.struct("received_at", "response_id"))
    best = F.max_by(F.struct("response_id", "received_at",
                             F.size("_series").cast("int").alias("series_size")), order)
    out = p.groupBy("request_symbol").agg(best.alias("_b"), F.max(order).alias("_o"))
    return out.filter(F.col("_o").isNotNull()).select(
        "request_symbol", "_b.response_id", "_b.received_at", "_b.series_size")


def latest_bar_per_key(bars: DataFrame) -> DataFrame:
    """Per (symbol, date): the bar of the latest response (then largest id),
    and within one body the last occurrence of a repeated date key."""
    order = [F.col("received_at").desc(), F.col("response_id").desc(), F.col("_pos").desc()]
    return pick_first(bars, ["symbol", "date"], order)


def after_cutoff(bars: DataFrame, cutoff) -> DataFrame:
    return bars.filter(F.col("date").isNotNull() & (F.col("date") > F.lit(cutoff)))


def keyed(bars: DataFrame) -> DataFrame:
    """Bars with a date and a symbol that is neither NULL nor ''.

    The symbol comes from the parsed metadata; a plain filter on it would be
    pushed below the parse and parse every body again, so it goes through
    ``keep_where``."""
    return keep_where(bars, F.col("date").isNotNull() & present_text("symbol"))


def response_failure_summary(responses: DataFrame) -> DataFrame:
    """Per requested symbol: calls, outcome counts, the latest usable
    response time and the latest call's status, to monitor the service."""
    checked = validate(responses, "received_at")
    st = F.col("status")
    latest = F.max_by(st, F.struct("received_at", "response_id"))
    return (checked.groupBy("request_symbol")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(st == "ok").alias("ok"),
                 F.count_if(st == "http_error").alias("http_errors"),
                 F.count_if(st == "malformed_json").alias("malformed"),
                 F.count_if(st == "missing_series").alias("missing_series"),
                 F.max(F.when(st == "ok", F.col("received_at"))).alias("last_ok_at"),
                 latest.alias("last_status")))
