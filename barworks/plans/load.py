"""The daily load: responses -> validated, gated bars -> staging.

1. read every response once: its status, and its bars dated after the bar
   symbol's own staged watermark.  This is written, and nothing later parses
   a body again;
2. keep each requested symbol's newest usable response, and report those
   that failed;
3. run the quality rules over its bars: rule-breaking rows go to the
   quarantine table with the rules they break (quarantine mode) or stop the
   load (gate mode, nothing is staged);
4. write the accepted rows once, append them to staging as one batch with a
   new batch id and load time, all or nothing;
5. refresh the aggregate tables: rebuilt from staging, or, given the
   previous refresh, recomputed for the batch's symbols only.

The accepted rows are written before the append, and the returned frame
reads that copy: it does not change when staging moves on.  ``work_dir``
belongs to one batch: running again with the same folder is a retry and
reuses the watermarks the batch first computed.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.payloads import entry_bars, read_for_load
from barworks.operators.quality import quality_gate, with_broken_rules
from barworks.plans.concurrent import run_all
from barworks.plans.incremental import written_watermarks
from barworks.plans.refresh import refresh_aggregates, refresh_changed
from barworks.plans.staging import StagingTable, write_split
from barworks.schemas import RAW_COLUMNS
from barworks.sources.publish import write_once


class QualityGateError(RuntimeError):
    """The batch broke a quality rule and gate mode staged nothing."""


@dataclass
class LoadResult:
    accepted: DataFrame
    quarantined: DataFrame | None
    failures: DataFrame
    read: DataFrame
    batch_id: int | None
    refreshed: str | None


def newest_usable(read: DataFrame) -> DataFrame:
    """Of responses as ``read_for_load`` gives them, each requested symbol's
    newest usable one (then the largest id)."""
    newest = (read.filter("usable").groupBy("request_symbol")
              .agg(F.max_by("response_id", F.struct("received_at", "response_id")).alias("response_id")))
    return read.join(newest.select("response_id"), "response_id", "left_semi")


def load_candidates(read: DataFrame) -> DataFrame:
    """The bars that a load would stage if they break no rule."""
    return entry_bars(newest_usable(read)).select("response_id", *RAW_COLUMNS)


def load_to_staging(spark: SparkSession, responses: DataFrame, staging: StagingTable, work_dir: str,
                    quarantine_mode: bool = True, refresh_root: str | None = None,
                    loaded_at: _dt.datetime | None = None, record_dropped: bool = False,
                    watermarks: DataFrame | None = None, previous_refresh: str | None = None) -> LoadResult:
    work_dir = work_dir.rstrip("/")
    if watermarks is None:
        # Computed once for this load and broadcast when proven small.
        watermarks, _ = written_watermarks(spark, staging.read(), f"{work_dir}/watermarks")
    read = write_once(read_for_load(responses, watermarks), f"{work_dir}/read")
    candidates = load_candidates(read)
    failures = read.filter(F.col("status") != "ok").select("response_id", "request_symbol", "status", "series_size")
    side = [lambda: write_once(failures, f"{work_dir}/failed_responses")]
    if record_dropped:
        late = newest_usable(read).groupBy("symbol").agg(F.sum("late_entries").alias("dropped_bars"))
        side.append(lambda: write_once(late.filter("dropped_bars > 0"), f"{work_dir}/dropped"))
    if quarantine_mode:
        # Rules are evaluated once; the accepted rows and the quarantine are
        # the two partitions of one write.
        split = {}

        def checked():
            flagged = with_broken_rules(candidates, [])
            split.update(write_split(flagged, F.size("broken_rules") > 0, f"{work_dir}/checked",
                                     ("accepted", "quarantine")))

        side.append(checked)
        run_all(side)
        quarantined = split["quarantine"]
        accepted = split["accepted"].select("response_id", *RAW_COLUMNS)
    else:
        run_all(side)
        gate = quality_gate(candidates.withColumn("_batch", F.lit(0)), ["_batch"]).first()
        if gate is not None and not gate["passed"]:
            raise QualityGateError(f"rule {gate['failed_rule']} broken {gate['violations']} times; nothing staged")
        accepted = write_once(candidates.select("response_id", *RAW_COLUMNS), f"{work_dir}/accepted")
        quarantined = None
    batch_id = None
    refreshed = None
    if not accepted.isEmpty():
        # A retry appends nothing twice but still refreshes the aggregates.
        batch_id = staging.append_once(accepted, work_dir, loaded_at)
        if refresh_root and previous_refresh:
            # Only the symbols of this batch are recomputed.
            refreshed = refresh_changed(spark, previous_refresh, staging.batch(batch_id), refresh_root)
        elif refresh_root:
            refreshed = refresh_aggregates(spark, staging.read(), refresh_root)
    return LoadResult(accepted=accepted, quarantined=quarantined, failures=failures,
                      read=read, batch_id=batch_id, refreshed=refreshed)
