"""Requests to the price service, with every answer stored once.

A service is a function from a DataFrame of requests to the same rows with
their answers: ``live_service`` calls over the network from the executors,
``recorded_service`` answers from recorded calls.  ``fetch_once`` sends each
request of a run once and stores the answer before anyone parses it, since
computing a fetched DataFrame again would call the service again.
"""

from __future__ import annotations

import datetime as _dt
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.columns import pick_first
from barworks.schemas import API_RESPONSE_SCHEMA
from barworks.sources.publish import path_exists, write_once

Transport = Callable[[str, str], tuple[int, str | None]]
Service = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = ("request_symbol string, symbol_id bigint, output_size string, "
                   "requested_at timestamp_ntz, received_at timestamp_ntz, status_code int, body string")


def http_transport(base_url: str, key_env: str, timeout: float = 30.0,
                   function: str = "TIME_SERIES_DAILY") -> Transport:
    """A transport calling ``base_url`` with the service's daily-series query.

    The access key is read from the environment variable ``key_env`` on the
    executor at call time, so it never enters the plan or the pickled task.
    """

    def call(symbol: str, output_size: str) -> tuple[int, str | None]:
        params = {"function": function, "symbol": symbol, "outputsize": output_size,
                  "apikey": os.environ.get(key_env, "")}
        url = base_url + "?" + urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError) as err:
            return 599, str(err)

    return call


def requests_for(listings: DataFrame, output_size: str = "full") -> DataFrame:
    """One request for each listed symbol, under its smallest id."""
    return (listings.filter(F.col("symbol").isNotNull()).groupBy(F.col("symbol").alias("request_symbol"))
            .agg(F.min("symbol_id").alias("symbol_id")).withColumn("output_size", F.lit(output_size)))


def fetch(requests: DataFrame, transport: Transport, partitions: int = 8) -> DataFrame:
    """Call the service once per request row, in parallel across partitions."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for sym, sid, size in zip(pdf["request_symbol"], pdf["symbol_id"], pdf["output_size"]):
                sent = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                status, body = transport(sym, size)
                got = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                # One answer at a time: a full history can be large.
                yield pd.DataFrame([(sym, sid, size, sent, got, int(status), body)], columns=[
                    "request_symbol", "symbol_id", "output_size", "requested_at", "received_at", "status_code", "body"])

    return requests.repartition(partitions).mapInPandas(run, RESPONSE_SCHEMA)


def save_responses(responses: DataFrame, path: str, first_id: int = 1) -> None:
    """Append fetched responses with unique ids: ``first_id`` and up, or
    above the largest id already stored at ``path``."""
    spark = responses.sparkSession
    if path_exists(spark, path):
        stored = spark.read.parquet(path).agg(F.max("response_id")).first()[0]
        first_id = max(first_id, (stored or 0) + 1)
    with_id = responses.withColumn("response_id", F.monotonically_increasing_id() + F.lit(first_id))
    with_id.select("response_id", "request_symbol", "symbol_id", "output_size", "requested_at",
                   "received_at", "status_code", "body").write.mode("append").parquet(path)


def live_service(transport: Transport, calls_per_task: int = 20) -> Service:
    """Calls ``transport`` from the executors, a few requests a task, so that
    a task lost on the way repeats only those."""
    return lambda requests: fetch(requests, transport, max(1, -(-requests.count() // calls_per_task)))


def recorded_service(recordings: DataFrame) -> Service:
    """Answers requests as recorded: the latest recording (largest
    ``recording_id``) of the symbol and output size, nothing for others."""
    request = ["request_symbol", "output_size"]

    def answer(requests: DataFrame) -> DataFrame:
        latest = pick_first(recordings, request, [F.col("recording_id").desc()]).select(*request, "status_code", "body")
        now = F.localtimestamp()
        return requests.join(latest, request, "left").withColumns({"requested_at": now, "received_at": now})

    return answer


def fetch_once(requests: DataFrame, service: Service, folder: str, calls_per_step: int = 10_000) -> DataFrame:
    """The answers to ``requests``, one row each, in the form of stored
    responses; ``response_id`` is the ``symbol_id``, and a request without an
    answer has no ``status_code``.

    ``folder`` belongs to one run.  The requests are stored first and sent in
    steps; the answers of a step are stored before the next one starts.  A run
    that starts again in the same folder asks only what has no stored answer."""
    spark, folder = requests.sparkSession, folder.rstrip("/")
    asked = write_once(requests.select("request_symbol", "symbol_id", "output_size"), f"{folder}/requests")
    steps = max(1, -(-asked.count() // calls_per_step))
    step = F.pmod(F.xxhash64("request_symbol", "output_size"), F.lit(steps))
    columns = [F.col("symbol_id").alias("response_id")] + [F.col(c) for c in API_RESPONSE_SCHEMA.names[1:]]
    for k in range(steps):
        write_once(service(asked.filter(step == k)).select(*columns), f"{folder}/answers/step={k}")
    return spark.read.schema(API_RESPONSE_SCHEMA).parquet(*[f"{folder}/answers/step={k}" for k in range(steps)])
