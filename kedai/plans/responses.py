"""A response table keyed by question, merged from batches of generation attempts.

Each merge writes a new version of the table: the stored rows and the batch
are grouped by ``query_id`` and the greatest (attempt, generated_at,
answer_id) wins.  Taking a maximum makes a merge idempotent and independent
of batch order, so re-running a batch changes nothing.  Versions are
published with marker files, like the document index, and a batch's marker
records that it has been merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.config import DEFAULT, Settings
from kedai.functions.markdown import with_normalized_markdown
from kedai.session import FS

STORED = ("query_id", "answer_id", "attempt", "generated_at", "answer", "n_sources", "error_kind")


class ResponseTable:
    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.path = path.rstrip("/")
        self.settings = settings
        self.fs = FS(spark, self.path)

    def _versions(self) -> list[str]:
        return sorted(n for n in self.fs.list_names(f"{self.path}/_published") if not n.startswith("."))

    def read(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v-{versions[-1]}")

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        rows = with_normalized_markdown(batch.select(
            "query_id", "answer_id", "attempt", "generated_at", "answer",
            F.when(F.col("sources").isNull(), 0).otherwise(F.size("sources")).cast("int").alias("n_sources"),
            "error_kind",
        ), "answer", "answer", self.settings).select(*STORED)
        current = self.read()
        merged = rows if current is None else current.select(*STORED).unionByName(rows)
        order = F.struct("attempt", "generated_at", "answer_id")
        best = merged.groupBy("query_id").agg(F.max(F.struct(order.alias("o"), *[F.col(c) for c in STORED[1:]])).alias("b"))
        out = best.select("query_id", *[F.col(f"b.{c}").alias(c) for c in STORED[1:]])
        seq = f"{len(self._versions()):06d}-{batch_id}"
        out.write.mode("overwrite").parquet(f"{self.path}/v-{seq}")
        self.fs.mkdirs(f"{self.path}/_published")
        self.fs.write_text(f"{self.path}/_published/{seq}", "")

    def read_final(self) -> DataFrame:
        current = self.read()
        if current is None:
            return self.spark.createDataFrame(
                [], "query_id bigint, answer_id bigint, answer string, n_sources int, error_kind string")
        return current.select("query_id", "answer_id", "answer", "n_sources", "error_kind")
