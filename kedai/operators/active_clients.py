"""Active clients of any range of days, from one small stored summary per day.

A summary is a HyperLogLog sketch of the day's clients.  Sketches of several
days merge into the sketch of all their clients, so a client active on many
days counts once, and the request log need not be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.functions.clients import client_key
from kedai.streaming.runs import RunLog

SUMMARY_SCHEMA = "day date, clients binary"
#: 2 ** 14 registers: a standard error of 0.8 %, in at most 16 KB a day.
SKETCH_BITS = 14
RANGES = (1, 7, 28)


class DailyClients:
    """The summaries under one folder.  Each delivery of requests adds its own parts of the days it touches."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = RunLog(spark, path)

    def add(self, key: str, requests: DataFrame) -> None:
        """Summarise a delivery.  One already added under this key is skipped; repeated requests change nothing."""
        if self.log.is_committed(key):
            return
        days = requests.select(F.to_date("ts").alias("day"), client_key().alias("client")).groupBy("day")
        self.log.write(key, "clients", days.agg(F.hll_sketch_agg("client", F.lit(SKETCH_BITS)).alias("clients")))
        self.log.commit(key)

    def summaries(self) -> DataFrame:
        """One sketch per day."""
        parts = self.log.read_all("clients", SUMMARY_SCHEMA)
        return parts.groupBy("day").agg(F.hll_union_agg("clients").alias("clients"))

    def active(self, ranges: tuple[int, ...] = RANGES) -> DataFrame:
        """Per day with requests, the estimated clients of the days that end with it: ``clients_<days>d`` each."""
        later = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("later")
        spread = self.summaries().select("day", "clients", later)
        counts = [
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < days, F.col("clients")))).alias(f"clients_{days}d")
            for days in ranges
        ]
        own = F.max(F.col("later") == 0).alias("own")
        reached = spread.groupBy(F.date_add("day", F.col("later")).alias("day")).agg(own, *counts)
        return reached.where("own").drop("own")
