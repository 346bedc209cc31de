"""Model inference as Spark operators: embeddings and chat completions.

Each task builds one client from the factory and streams its Arrow batches
through it, so connections are reused and the number of concurrent calls is
bounded by the number of partitions.  Model calls are side effects, so
results are materialized with a reliable checkpoint before any job reuses
them; a re-read never re-sends a prompt.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.config import DEFAULT, Settings
from kedai.models.calls import embed_batches, generate_with_retry
from kedai.session import checkpoint_root, ship_package


class ModelMismatchError(ValueError):
    """Questions and index were embedded by different models."""


def _check(factory) -> None:
    check = getattr(factory, "check", None)
    if callable(check):
        check()


def model_info(factory) -> tuple[str, int | None]:
    client = factory()
    return getattr(client, "name", type(client).__name__), getattr(client, "dim", None)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint under the shared folder: later reads never recompute model calls."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def embed_texts(df: DataFrame, key_col: str, text_col: str, prefix: str, factory,
                settings: Settings = DEFAULT, partitions: int | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, *keep, embedding`` for every row; calls hold at most ``embed_batch_size`` texts.

    Columns named in ``keep`` pass through unchanged, which saves joining the
    vectors back to their rows.
    """
    ship_package(df.sparkSession)
    _check(factory)
    passed = [key_col] + [c for c in keep if c != key_col]
    schema = T.StructType([df.schema[c] for c in passed] + [T.StructField("embedding", T.ArrayType(T.FloatType()))])
    cols = passed + ([text_col] if text_col not in passed else [])
    batch, attempts, base = settings.embed_batch_size, settings.max_attempts, settings.retry_base_delay_s

    def run(batches):
        client = None
        for pdf in batches:
            if pdf.empty:
                continue
            if client is None:
                client = factory()
            texts = [prefix + ("" if t is None else str(t)) for t in pdf[text_col]]
            vecs = embed_batches(client, texts, batch, attempts, base)
            out = pdf[passed].copy()
            out["embedding"] = vecs
            yield out

    src = df.select(*cols)
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(run, schema)


def embed_passages(documents: DataFrame, factory, settings: Settings = DEFAULT,
                   partitions: int | None = None) -> DataFrame:
    """``id, embedding`` of ``'passage: ' + content`` for every document."""
    return embed_texts(documents, "id", "content", "passage: ", factory, settings, partitions)


def embed_documents(documents: DataFrame, factory, settings: Settings = DEFAULT,
                    partitions: int | None = None) -> DataFrame:
    """Documents with their ``embedding`` appended, content and metadata carried through."""
    return embed_texts(documents, "id", "content", "passage: ", factory, settings, partitions,
                       keep=("content", "metadata"))


def embed_queries(questions: DataFrame, factory, settings: Settings = DEFAULT,
                  index_model: str | None = None, partitions: int | None = None) -> DataFrame:
    """``query_id, embedding`` of ``'query: ' + question`` for non-blank questions."""
    from kedai.functions.text import is_blank

    if index_model is not None:
        name, _ = model_info(factory)
        if name != index_model:
            raise ModelMismatchError(f"questions would use {name!r} but the index uses {index_model!r}")
    todo = questions.where(~is_blank("question"))
    return embed_texts(todo, "query_id", "question", "query: ", factory, settings, partitions)


ANSWER_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("answer", T.StringType()),
    T.StructField("error_kind", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])


def _run_generation(prompts: DataFrame, factory, settings: Settings, parallelism: int | None,
                    with_temperature: bool) -> DataFrame:
    ship_package(prompts.sparkSession)
    _check(factory)
    opts = {"max_tokens": settings.max_tokens, "timeout": settings.call_timeout_s}
    if with_temperature:
        opts["temperature"] = settings.temperature

    def run(batches):
        client = None
        for pdf in batches:
            if pdf.empty:
                continue
            if client is None:
                client = factory()
            rows = []
            for qid, msgs in zip(pdf["query_id"], pdf["messages"]):
                messages = [{"role": m["role"], "content": m["content"]} for m in msgs]
                answer, kind, n = generate_with_retry(client, messages, settings, **opts)
                rows.append((int(qid), answer, kind, int(n)))
            yield pd.DataFrame(rows, columns=["query_id", "answer", "error_kind", "attempts"])

    src = prompts.select("query_id", "messages")
    n = parallelism or prompts.sparkSession.sparkContext.defaultParallelism
    return materialize(src.repartition(n).mapInPandas(run, ANSWER_SCHEMA))


def generate_answers(prompts: DataFrame, factory, settings: Settings = DEFAULT,
                     parallelism: int | None = None) -> DataFrame:
    """``query_id, answer, error_kind, attempts`` for every prompt; failures never fail the job."""
    return _run_generation(prompts, factory, settings, parallelism, with_temperature=True)


def complete_prompts(questions: DataFrame, factory, settings: Settings = DEFAULT,
                     parallelism: int | None = None) -> DataFrame:
    """Each non-blank question as a bare one-message prompt, without a temperature."""
    from kedai.functions.text import is_blank

    prompts = questions.where(~is_blank("question")).select(
        "query_id",
        F.array(F.struct(F.lit("user").alias("role"), F.col("question").alias("content"))).alias("messages"),
    )
    return _run_generation(prompts, factory, settings, parallelism, with_temperature=False)
