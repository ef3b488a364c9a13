"""A plain-Python reading of stored responses, used only to check the Spark
jobs row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

SERIES = "Time Series (Daily)"
META = "Meta Data"
PRICE_RE = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
VOLUME_RE = re.compile(r"^[0-9]+$")
DATE_RE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$")
PRICES = [("daily_open", "1. open"), ("daily_high", "2. high"), ("daily_low", "3. low"), ("daily_close", "4. close")]
META_FIELDS = [("last_refreshed", "3. Last Refreshed", ""), ("output_size", "4. Output Size", "N/A"),
               ("time_zone", "5. Time Zone", "N/A"), ("description", "1. Information", ""),
               ("symbol", "2. Symbol", "")]


class Obj(list):
    """A JSON object kept as its (key, value) pairs, repeated keys included."""

    def get(self, key, default=None):
        for k, v in self:
            if k == key:
                return v
        return default

    def has(self, key):
        return any(k == key for k, _ in self)


def parse(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body, object_pairs_hook=Obj)
    except (ValueError, TypeError):
        return False, None


def status(row):
    if row["status_code"] != 200:
        return "http_error", None
    ok, doc = parse(row["body"])
    if not ok:
        return "malformed_json", None
    if not isinstance(doc, Obj) or not doc.has(SERIES):
        return "missing_series", None
    series = doc.get(SERIES)
    return "ok", (len(series) if isinstance(series, Obj) else None)


def as_date(key):
    m = DATE_RE.match(key)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def measure(entry, key, volume=False):
    if not entry.has(key):
        return 0 if volume else 0.0
    v = _text(entry.get(key))
    if v is None:
        return None
    if volume:
        return int(v) if VOLUME_RE.match(v) and int(v) < 2**63 else None
    return float(v) if PRICE_RE.match(v) else None


def meta_values(doc):
    meta = doc.get(META)
    out = {}
    for col, key, default in META_FIELDS:
        if isinstance(meta, Obj) and meta.has(key):
            out[col] = _text(meta.get(key))
        else:
            out[col] = default
    return out


def usable_doc(row):
    if row["status_code"] != 200:
        return None
    ok, doc = parse(row["body"])
    if ok and isinstance(doc, Obj) and isinstance(doc.get(SERIES), Obj):
        return doc
    return None


def bars(row):
    """(position, date_key, bar dict) for every series entry of a usable response."""
    doc = usable_doc(row)
    if doc is None:
        return []
    meta = meta_values(doc)
    out = []
    for pos, (key, entry) in enumerate(doc.get(SERIES)):
        entry = entry if isinstance(entry, Obj) else Obj()
        bar = {"response_id": row["response_id"], "date": as_date(key)}
        for col, k in PRICES:
            bar[col] = measure(entry, k)
        bar["daily_volume"] = measure(entry, "5. volume", volume=True)
        bar.update(meta)
        out.append((pos, key, bar))
    return out


def faults(row):
    doc = usable_doc(row)
    if doc is None:
        return []
    out = []
    for key, entry in doc.get(SERIES):
        if as_date(key) is None:
            out.append((row["response_id"], key, "date", key))
        if not isinstance(entry, Obj):
            continue
        for k, volume in [(k, False) for _, k in PRICES] + [("5. volume", True)]:
            if not entry.has(k):
                continue
            v = _text(entry.get(k))
            pattern = VOLUME_RE if volume else PRICE_RE
            if v is None or not pattern.match(v):
                out.append((row["response_id"], key, k, v))
    return out
