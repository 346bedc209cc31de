from array import array
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kedai.llm.packing import best_fit, pack, pack_documents, pieces

TEXTS = [None, "", "one two", "<|endoftext|> x", "word " * 5000, " " * 60_000, "é🙂" * 900, "a b c " * 682] + [f"{i} words " * i for i in range(300)]


@pytest.fixture
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


def test_every_token_has_its_place(documents, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = pack_documents(documents(TEXTS), tokenizer_path).orderBy("doc_id", "piece").collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        assert [r.piece for r in by_doc[i]] == list(range(-(-len(ids) // 2048)))
        assert sum(r.length for r in by_doc[i]) == len(ids) and all(r.length == 2048 for r in by_doc[i][1:])
        for r in by_doc[i]:
            assert r.ids_crc32 == crc32(array("I", ids[r.start : r.start + r.length]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= 1.02 * total / 2048 + 1


def test_every_capacity_holds():
    demands = np.array([[n, 1, n * n] for n in range(1, 101)], float)
    capacities = np.array([100, 3, 6000.0])
    chosen, offsets = best_fit(demands[demands[:, 2] <= 6000], capacities, np.ones(3))
    for sequence in set(chosen):
        assert (demands[: len(chosen)][chosen == sequence].sum(axis=0) <= capacities).all()


def test_documents_are_packed_within_given_capacities(documents, tokenizer_path):
    docs = documents(TEXTS[:60])
    rows = pack_documents(docs, tokenizer_path, capacities=(200, 3, 10_000)).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r.length)
    assert all(sum(n) <= 200 and len(n) <= 3 and sum(i * i for i in n) <= 10_000 for n in by_sequence.values())
    assert max(map(len, by_sequence.values())) == 3
    assert sum(r.length for r in rows) == sum(r.length for r in pack_documents(docs, tokenizer_path).collect())


def test_pieces_larger_than_a_sequence_are_refused(spark):
    parts = spark.createDataFrame([(1, 0, 30)], "id long, piece int, length long")
    with pytest.raises(Exception, match="larger than a sequence"):
        pack(parts, (20, 20, 400)).collect()


def test_empty_table_ids_and_clashing_columns(documents, tokenizer_path):
    assert pack_documents(documents([]), tokenizer_path).count() == 0
    docs = documents(["one"]).withColumn("piece", F.lit(9)).withColumn("id", F.lit(9))
    assert pack_documents(docs, tokenizer_path).first().piece == 0
    assert pieces(docs, tokenizer_path).first().ids == [505, 0]
