"""The extract job: stored responses -> raw bar rows -> CSV folder.

Every response is validated and each failure is reported with its reason;
bars dated strictly after the cutoff are written as one CSV folder with the
raw header, replacing the previous output.  In strict mode any malformed
measure in a kept entry, or any impossible date key, fails the run before
anything is written; in lenient mode those values become NULL.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.operators.payloads import after_cutoff, payload_bars, validate, validation_failures, value_faults
from barworks.schemas import DEFAULT_CUTOFF, RAW_COLUMNS
from barworks.sources.files import write_raw_csv
from barworks.sources.publish import publish_replacing, write_once


class MalformedPayloadError(ValueError):
    """A strict extract met values it cannot type."""


@dataclass
class ExtractResult:
    bars: DataFrame
    report: DataFrame
    failures: DataFrame


def extract_bars(responses: DataFrame, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """response_id and the eleven raw columns of every bar after ``cutoff``."""
    return after_cutoff(payload_bars(responses), cutoff).select("response_id", *RAW_COLUMNS)


def strict_faults(responses: DataFrame, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Faults that make a strict run fail: impossible date keys anywhere and
    malformed measures of entries dated after the cutoff."""
    faults = value_faults(responses)
    kept_entry = F.try_to_date(F.col("date_key"), "yyyy-M-d") > F.lit(cutoff)
    return faults.filter((F.col("field") == "date") | F.coalesce(kept_entry, F.lit(False)))


def run_extract(responses: DataFrame, out_path: str, cutoff: _dt.date = DEFAULT_CUTOFF,
                lenient: bool = False, report_path: str | None = None,
                work_path: str | None = None) -> ExtractResult:
    """Validate, extract and write.  With ``work_path`` the bars are computed
    once into a Parquet copy there, and the CSV and the returned frame both
    read that copy."""
    report = validate(responses)
    failures = validation_failures(responses)
    if not lenient:
        bad = strict_faults(responses, cutoff).limit(5).collect()
        if bad:
            shown = "; ".join(f"response {r.response_id} key {r.date_key!r} {r.field}={r.raw_value!r}" for r in bad)
            raise MalformedPayloadError(f"malformed values, nothing written: {shown}")
    bars = extract_bars(responses, cutoff)
    if work_path:
        bars = write_once(bars, work_path)
    write_raw_csv(bars, out_path)
    if report_path:
        publish_replacing(responses.sparkSession, lambda folder: failures.write.mode("error").parquet(folder),
                          report_path)
    return ExtractResult(bars=bars, report=report, failures=failures)
