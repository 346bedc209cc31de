"""How long questions wait for a successful answer, while both arrive as streams.

Questions and answers are joined on their key and on time.  Two watermarks
bound the state: a question is forgotten once no answer in time can follow, an
answer once no question that it could belong to can.  A question without an
answer is written when it is forgotten; questions still waiting when the input
ends are read from the checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.session import FS
from kedai.streaming.quota import DEFAULT_LATENESS_S
from kedai.streaming.runs import await_all_rows, file_stream, read_sink

QUESTION_SCHEMA = "query_id bigint, asked_at timestamp"
ANSWER_SCHEMA = "answer_id bigint, query_id bigint, generated_at timestamp, error_kind string"
PAIR_SCHEMA = "query_id bigint, asked_at timestamp, answer_id bigint, generated_at timestamp"


def answers_in_time(questions: DataFrame, answers: DataFrame, within_s: int, lateness_s: int) -> DataFrame:
    """Each question with each successful answer of the ``within_s`` seconds after it, or with nulls."""
    asked = questions.withWatermark("asked_at", f"{lateness_s} seconds")
    given = (
        answers.where("error_kind is null").select("answer_id", F.col("query_id").alias("answered_id"), "generated_at")
        .withWatermark("generated_at", f"{lateness_s} seconds")
    )
    in_time = F.expr(
        f"query_id = answered_id and generated_at >= asked_at and generated_at <= asked_at + interval {within_s} seconds")
    return asked.join(given, in_time, "left_outer").select("query_id", "asked_at", "answer_id", "generated_at")


def waiting_questions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Questions that the last committed batch still held, answered or not."""
    if not FS(spark, checkpoint).exists(f"{checkpoint}/state"):
        return spark.createDataFrame([], QUESTION_SCHEMA)
    state = spark.read.format("statestore").option("joinSide", "left").load(checkpoint)
    return state.select("value.query_id", "value.asked_at")


def first_answers(pairs: DataFrame) -> DataFrame:
    """One row per question: its earliest answer in time and the seconds until then, if there is one."""
    answer = F.when(F.col("answer_id").isNotNull(), F.struct("generated_at", "answer_id", "asked_at"))
    wait = (F.unix_micros("first.generated_at") - F.unix_micros("first.asked_at")) / 1e6
    return pairs.groupBy("query_id").agg(F.min(answer).alias("first")).select(
        "query_id", F.col("first").isNotNull().alias("answered"), "first.answer_id", wait.alias("wait_seconds"))


def run_answer_waits(spark: SparkSession, questions: str, answers: str, base: str, within_s: int = 86_400,
                     lateness_s: int = DEFAULT_LATENESS_S, max_files_per_trigger: int | None = None,
                     timeout_s: float | None = None) -> DataFrame:
    """``first_answers`` of two tables read as streams.  Restarting with the same ``base`` continues."""
    sink, checkpoint = f"{base}/pairs", f"{base}/checkpoint"
    asked = file_stream(spark, questions, QUESTION_SCHEMA, max_files_per_trigger)
    given = file_stream(spark, answers, ANSWER_SCHEMA, max_files_per_trigger)
    query = (
        answers_in_time(asked, given, within_s, lateness_s)
        .writeStream.outputMode("append").format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    await_all_rows(query, timeout_s)
    pairs = read_sink(spark, sink, PAIR_SCHEMA)
    return first_answers(pairs.unionByName(waiting_questions(spark, checkpoint), allowMissingColumns=True))
