"""Visits: each client's requests without a long pause, grouped while the log streams in.

The state holds only visits that can still grow.  A visit is written once the
watermark has passed its last request by the pause; late requests within the
allowed lateness lengthen a visit or join two.  Visits still open when the
input ends are read from the query's checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.functions.clients import client_key
from kedai.session import FS
from kedai.streaming.quota import DEFAULT_LATENESS_S, request_stream
from kedai.streaming.runs import await_all_rows, read_sink

VISIT_SCHEMA = "client string, session_start timestamp, last_request timestamp, requests bigint"
#: Merges each task's rows of a visit before the shuffle, so that a busy client's requests are not all sent to one task.
MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def client_visits(requests: DataFrame, pause_s: int) -> DataFrame:
    """One row per visit; a request ``pause_s`` seconds or more after the one before starts a new one."""
    # Spark joins windows that touch, so the gap ends just before the pause is over.
    gap = f"{pause_s - 1} seconds 999999 microseconds"
    return (
        requests.select(client_key().alias("client"), "ts")
        .groupBy("client", F.session_window("ts", gap).alias("visit"))
        .agg(F.max("ts").alias("last_request"), F.count(F.lit(1)).alias("requests"))
        .select("client", F.col("visit.start").alias("session_start"), "last_request", "requests")
    )


def open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Visits that the last committed batch left open."""
    if not FS(spark, checkpoint).exists(f"{checkpoint}/state"):
        return spark.createDataFrame([], VISIT_SCHEMA)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("value.client", F.col("value.session_window.start").alias("session_start"),
                        F.col("value.max").alias("last_request"), F.col("value.count").alias("requests"))


def run_client_visits(spark: SparkSession, source: str, base: str, pause_s: int = 1800,
                      lateness_s: int = DEFAULT_LATENESS_S, max_files_per_trigger: int | None = None,
                      name_glob: str | None = None, timeout_s: float | None = None) -> DataFrame:
    """All visits of the log.  Restarting with the same ``base`` continues from the checkpoint."""
    sink, checkpoint = f"{base}/visits", f"{base}/checkpoint"
    before = spark.conf.get(MERGE_BEFORE_SHUFFLE)
    spark.conf.set(MERGE_BEFORE_SHUFFLE, "true")
    try:
        query = (
            client_visits(request_stream(spark, source, lateness_s, max_files_per_trigger, name_glob), pause_s)
            .writeStream.outputMode("append").format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(MERGE_BEFORE_SHUFFLE, before)
    await_all_rows(query, timeout_s)
    return read_sink(spark, sink, VISIT_SCHEMA).unionByName(open_visits(spark, checkpoint))
