import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kedai.llm import token_alignment
from kedai.llm.packing import byte_characters
from kedai.llm.token_alignment import SparseRows, align, rate_links

PARTS = ["a", "th", "e", " ", "  ", "ing", "tion", "\n", "\t", "é", "12", "!", "'s", "日本", "🙂", "ß", "<|endoftext|>", " "]


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"


def expected(texts, files):
    """The alignment by comparing every pair of tokens."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte, found = byte_characters(), []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
                   second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            a = b = bytes_a = bytes_b = []
        ends_a, ends_b = (np.cumsum([len(t) for t in side]).astype(int).tolist() for side in (bytes_a, bytes_b))
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if ends_a[i] - len(bytes_a[i]) < ends_b[j] and ends_b[j] - len(bytes_b[j]) < ends_a[i]]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append([[str(i) for i, e in zip(side, ends) if start < e <= end] for side, ends in ((a, ends_a), (b, ends_b))])
            start = end
        found.append((len(a), len(b), groups, links))
    return found


@pytest.fixture(scope="module")
def made():
    draw = random.Random(8)
    odd = [None, "", " ", "changes ▁ here", "x\x00y", "ﬁne", "word " * 3000]
    return odd + ["".join(draw.choices(PARTS, k=draw.randint(1, 25))) for _ in range(300)] * 2


def test_equals_comparing_all_tokens(documents, files, made):
    wanted = expected(made, files)
    table = documents(made).checkpoint()
    rows = rate_links(align(table, *files).checkpoint()).orderBy("doc_id").collect()
    totals = Counter(link for *_, links in wanted for link in links)
    best = {}
    for (_, b), n in totals.items():
        best[b] = max(n, best.get(b, 0))
    for row, (n_a, n_b, groups, links) in zip(rows, wanted, strict=True):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(links))
        assert row.groups == ";".join("|".join(map(",".join, group)) for group in groups)
        assert row.n_sharing == sum(len(a) * len(b) for a, b in groups)
        assert row.count_sum == sum(totals[link] for link in links)
        assert row.n_best == sum(totals[link] == best[link[1]] for link in links)
    assert sum(n_a == 0 for n_a, *_ in wanted) >= 3


def test_slices_change_nothing(files, made, monkeypatch):
    with open(files[0], encoding="utf-8") as first, open(files[1], "rb") as second:
        pair = token_alignment.TokenPair(first.read(), second.read())
    texts = [t or "" for t in made]
    whole = [c.to_pylist() for c in pair.align(texts)]
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 40)
    monkeypatch.setattr(token_alignment, "LONG_RUN", 1)
    assert [c.to_pylist() for c in pair.align(texts)] == whole


def test_product_of_matrices():
    draw = np.random.default_rng(2)
    dense = [draw.integers(0, 3, shape) * draw.integers(0, 2, shape) for shape in ((7, 5), (5, 9))]

    def sparse(m):
        rows, columns = np.nonzero(m)
        return SparseRows(np.searchsorted(rows, np.arange(len(m) + 1)), columns, m[rows, columns], m.shape[1])

    product = sparse(dense[0]).times(sparse(dense[1]))
    shown = np.zeros((7, 9), int)
    shown[product.row_numbers(), product.columns] = product.values
    assert (shown == dense[0] @ dense[1]).all()
    assert (product.transposed().columns == np.nonzero(shown.T)[1]).all()


def test_empty_table_repeated_ids_and_clashing_columns(documents, files):
    assert rate_links(align(documents([]), *files)).count() == 0
    docs = documents(["one two", "one"]).withColumn("links", F.lit(1)).withColumn("n_a", F.lit(1)).withColumn("doc_id", F.lit(4))
    assert sorted((r.n_a, r.count_sum) for r in rate_links(align(docs, *files).checkpoint()).collect()) == [(1, 2), (2, 3)]
