"""Near duplicates: documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from kedai.llm import vantage
from kedai.llm.batches import by_size, texts
from kedai.llm.components import connected_components
from kedai.session import checkpoint_root, ship_package

SEED = 42
#: Shards at most; a shard beyond its usual size splits further inside its task.
MAX_SHARDS = 4096
#: Distinct fingerprints that one shard should hold.
SHARD_SIZE = 2_000
#: Fingerprints sampled for each shard to place the shards' boundaries.
SAMPLE_PER_SHARD = 16


def fingerprint(text: str, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer words has one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxh64_intdigest(x, SEED) for x in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``print`` (the fingerprint's bits as a signed long) of every document; null counts as empty."""
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            prints = np.array([fingerprint(t, shingle_words) for t in texts(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    return source.mapInArrow(run, StructType([source.schema["id"], StructField("print", LongType())]))


def _close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other."""
    n = prints.count()
    shards = min(MAX_SHARDS, -(-n // SHARD_SIZE)) or 1
    wanted = shards * SAMPLE_PER_SHARD
    kept = F.pmod(F.xxhash64("print", F.lit(1)), F.lit(1 << 30)) <= int((1 << 30) * min(1.0, wanted / max(n, 1)))
    sample = np.array([row[0] for row in prints.where(kept).limit(2 * wanted).collect()], np.int64).view(np.uint64)
    tree = vantage.build(np.sort(sample), shards) if len(sample) else 0

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for shard, rows in vantage.route(tree, values.view(np.uint64), max_bits):
                columns = [pa.array(np.full(len(rows), shard, np.int64)), pa.array(values[rows])]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "print"])

    def link(table: pa.Table) -> pa.Table:
        values = table.column("print").to_numpy().view(np.uint64)
        a, b = vantage.close_links(values, max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("print").mapInArrow(deal, "shard long, print long")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Null and empty texts share fingerprint 0 and are linked like any
    others.  Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id")).checkpoint()
    roots = connected_components(_close_links(distinct, max_bits))
    labelled = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    ).checkpoint()
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    components = labelled.join(smallest, "root").select("print", "component_id").checkpoint()
    return prints.join(components, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without all but the smallest id of each near-duplicate component; columns stay as they are."""
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
