"""Corpus projections: required columns, dense ids, cleaning and document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.config import DEFAULT, Settings
from kedai.functions.text import clean_field

# Rows per numbering bucket; a bucket is one window partition, so it bounds a task.
ID_BUCKET_LINES = 100_000


class MissingColumnsError(ValueError):
    """The raw corpus lacks required columns."""


def select_corpus_columns(raw: DataFrame, settings: Settings = DEFAULT,
                          keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Check that the raw field columns exist by exact name, then keep and rename them.

    Fails with the missing and the available names if any is absent.
    Columns named in ``keep`` that exist pass through in front.
    """
    available = list(raw.columns)
    missing = [src for src, _ in settings.corpus_columns if src not in available]
    if missing:
        raise MissingColumnsError(
            f"missing required columns {missing}; available columns are {available}")
    kept = [F.col(f"`{c}`") for c in keep if c in available]
    fields = [F.col(f"`{src}`").alias(dst) for src, dst in settings.corpus_columns]
    return raw.select(*kept, *fields)


def clean_fields(corpus: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Apply the field cleaning rule to every clean field column, in place."""
    out = corpus
    for _, name in settings.corpus_columns:
        out = out.withColumn(name, clean_field(name, settings.na_tokens))
    return out


def clean_text(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw venue records to clean fields keyed by row_id."""
    return clean_fields(select_corpus_columns(raw, settings), settings)


def assign_ids(df: DataFrame, order_cols=("src_file", "src_line"), tie_col: str = "row_id",
               start: int | object = 1, bucket_lines: int = ID_BUCKET_LINES) -> DataFrame:
    """Number rows densely ``start, start+1, ...`` in the order of ``order_cols``.

    A window without a partition key would run in one task, so rows are cut
    into buckets of the order key (the file name and a range of line numbers),
    numbered inside each bucket, and shifted by the running count of earlier
    buckets.  The bucket summary has one row per bucket, so its running sum is
    small; the bucket bounds depend only on the data, so a recomputed task
    gets the same ids.  ``start`` may be an int or a column expression.
    """
    file_col, line_col = order_cols
    bucket = F.floor(F.col(line_col) / F.lit(bucket_lines))
    keyed = df.withColumn("_bf", F.col(file_col)).withColumn("_bl", bucket)
    counts = keyed.groupBy("_bf", "_bl").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.sum("_n").over(Window.orderBy("_bf", "_bl").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bf", "_bl", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_bf", "_bl").orderBy(F.col(line_col), F.col(tie_col))
    start_col = start if not isinstance(start, int) else F.lit(start)
    return (
        keyed.join(offsets, ["_bf", "_bl"])
        .withColumn("id", (start_col + F.col("_off") + F.row_number().over(w) - 1).cast("long"))
        .drop("_bf", "_bl", "_off")
    )


def content_expr(settings: Settings = DEFAULT):
    """The document text, built from the template with ``concat`` so data braces stay literal."""
    parts = []
    rest = settings.content_template
    names = [dst for _, dst in settings.corpus_columns]
    while rest:
        positions = [(rest.find("{" + n + "}"), n) for n in names if rest.find("{" + n + "}") >= 0]
        if not positions:
            parts.append(F.lit(rest))
            break
        pos, name = min(positions)
        if pos > 0:
            parts.append(F.lit(rest[:pos]))
        parts.append(F.col(name))
        rest = rest[pos + len(name) + 2:]
    return F.concat(*parts)


def build_documents(clean: DataFrame, settings: Settings = DEFAULT, id_col: str = "id") -> DataFrame:
    """Clean records to ``id, content, metadata`` documents."""
    return clean.select(
        F.col(id_col).cast("long").alias("id"),
        content_expr(settings).alias("content"),
        F.struct(
            F.col(id_col).cast("long").alias("id"),
            F.col("category"),
            F.col("location"),
            F.col("source"),
        ).alias("metadata"),
    )


def venue_documents(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Documents keyed by the raw row_id (no renumbering), for stored-vector indexes."""
    return build_documents(clean_text(raw, settings), settings, id_col="row_id")
