"""Exact duplicates: documents whose texts are identical but for white space.

Documents are grouped by a 128-bit hash of their normalised text.  Only digests
are shuffled for that.  The texts of possible copies are then compared byte by
byte, so that two different texts with one hash stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.session import checkpoint_root

#: Entries at most in the broadcast filter that finds texts worth comparing.
FILTER_SLOTS = 1 << 20


def without_white_space(text: Column) -> Column:
    """The text without the characters space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _slot(content_hash: Column) -> Column:
    return F.pmod(F.xxhash64(content_hash), F.lit(FILTER_SLOTS))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = md5_bytes
) -> DataFrame:
    """One row per document: which copy of its text stays, and how many copies there are.

    Columns: the id, ``keep_id`` (the row that stays: most code points before
    normalising, then smallest id), ``group_size``, ``kept`` and
    ``text_sha256``.  Null texts are equal to empty ones.  Ids must be unique;
    other columns are ignored.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("raw")).select(
        "id", F.length(F.coalesce("raw", F.lit(""))).alias("n_chars"), without_white_space(F.col("raw")).alias("norm")
    )
    hashed = source.withColumn("hash", content_hash(F.col("norm")))
    digests = hashed.select("id", "n_chars", "hash", F.sha2("norm", 256).alias("text_sha256")).checkpoint()

    group = [F.count("*").alias("group_size"), F.min(F.struct((-F.col("n_chars")).alias("rank"), "id"))["id"].alias("keep_id")]
    shared = digests.groupBy("hash").agg(*group).where("group_size > 1").checkpoint()

    slots = shared.select(_slot(F.col("hash")).alias("slot")).distinct()
    suspects = hashed.join(F.broadcast(slots), _slot(F.col("hash")) == F.col("slot"), "left_semi")
    collided = (
        suspects.groupBy("hash", "norm").count().groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1")
        .select("hash").checkpoint()
    )
    members = digests
    if not collided.isEmpty():
        clashing = hashed.join(collided, "hash", "left_semi")
        true_groups = clashing.groupBy("hash", "norm").agg(*group)
        apart = clashing.join(true_groups, ["hash", "norm"]).select(
            "id", "keep_id", "group_size", F.sha2("norm", 256).alias("text_sha256")
        )
        members = digests.join(collided, "hash", "left_anti")
    found = members.join(shared, "hash", "left").select(
        "id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256"
    )
    if members is not digests:
        found = found.unionByName(apart)
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without all but one copy of each text; columns stay as they are."""
    dropped = exact_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
