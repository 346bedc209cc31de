import hashlib
import re

from pyspark.sql import functions as F

from kedai.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

TEXTS = ["a b", "ab", "a  b", "a\tb\n", None, "", " \r\n", "A b", "a b", "é x", "éx", "x" * 100_000, "x" * 100_000, "ab", "c"]


def expected(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), i))
    return {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(norm.encode()).hexdigest())
        for norm, g in groups.items()
        for _, i in g
    }


def found(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def test_groups_match_a_plain_grouping(documents):
    assert found(exact_duplicates(documents(TEXTS))) == expected(TEXTS)


def test_texts_with_equal_hashes_stay_apart(documents):
    weak = lambda text: F.substring(F.md5(text), 1, 1)
    assert found(exact_duplicates(documents(TEXTS), content_hash=weak)) == expected(TEXTS)


def test_empty_table_and_clashing_columns(documents):
    assert exact_duplicates(documents([])).count() == 0
    docs = documents(TEXTS).withColumn("hash", F.lit(1)).withColumn("norm", F.lit("n")).withColumn("id", F.lit(3))
    assert found(exact_duplicates(docs)) == expected(TEXTS)


def test_dropping_keeps_one_copy_and_all_columns(documents):
    docs = documents(TEXTS)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in expected(TEXTS).items() if v[2]}
