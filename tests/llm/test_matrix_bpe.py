import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from kedai.llm import matrix_bpe
from kedai.llm.matrix_bpe import MatrixBpe, decode, encode, read_ranks, split_patterns

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "th", "e", " ", "  ", "ing", "\n", "\x1c", "\x85", "é", "1", "²", "!", "'s", "'", "日本", "🙂", "\x00", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def texts():
    draw = random.Random(3)
    mixed = ["".join(draw.choices(PARTS, k=draw.randint(0, 20))) for _ in range(3000)]
    long = ["".join(draw.choices("abcdetion", k=n)) for n in range(120, 2000, 90)]
    return [None, "", "a" * 3001, "ab" * 999, " " * 2000 + "x", "word " * 30_000] + mixed + long


def test_round_trip_equals_the_library(documents, path, library):
    made = texts()
    rows = decode(encode(documents(made), path), path).orderBy("doc_id").collect()
    for row, text in zip(rows, made, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_every_character_is_split_as_the_library_does(path, library):
    bpe = MatrixBpe(read_ranks(path), split_patterns())
    characters = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x110000)]]
    random.Random(1).shuffle(characters)
    made = ["".join(characters[i : i + 6]) for i in range(0, len(characters), 6)]
    expected = [np.array(ids, "<u4").tobytes() for ids in library.encode_ordinary_batch(made)]
    assert bpe.encode(made) == expected


def test_forgetting_words_changes_nothing(path, monkeypatch):
    bpe = MatrixBpe(read_ranks(path), split_patterns())
    made = [t or "" for t in texts()[6:500]]
    whole = bpe.encode(made)
    monkeypatch.setattr(matrix_bpe, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(matrix_bpe, "MATRIX_CELLS", 200)
    assert [bpe.encode([t])[0] for t in made] == whole


def test_empty_table_null_ids_and_clashing_columns(documents, path):
    assert decode(encode(documents([]), path), path).count() == 0
    docs = documents(["one", None]).withColumn("ids", F.lit(1)).withColumn("decoded", F.lit(1))
    encoded = encode(docs, path).withColumn("ids", F.expr("nullif(ids, X'')")).withColumn("decoded", F.lit(1))
    assert [bytes(r.decoded) for r in decode(encoded, path).orderBy("doc_id").collect()] == [b"one", b""]
