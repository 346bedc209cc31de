import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kedai.llm.prefix_bpe import WordBpe, decode, encode

PARTS = ["a", "th", "e", " ", "aa", "ing", "tion", "\n", "\x85", "é", "é", "ß", "1", "²", "!", "'s", "'", "LL", "日本", "🙂", "\x00", "İ", "Σ", "<|endoftext|>"]


def texts():
    draw = random.Random(6)
    mixed = ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(3000)]
    return [None, "", "a" * 3000, "word " * 30_000] + mixed + ["".join(draw.choices("ab", k=n)) for n in range(60)]


def test_round_trip_equals_the_tokenizers_library(documents, tokenizer_dir):
    path, made = f"{tokenizer_dir}/word_bpe_49k.json", texts()
    tokenizer = Tokenizer.from_file(path)
    rows = decode(encode(documents(made), path), path).orderBy("doc_id").collect()
    for row, text in zip(rows, made, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_every_character_is_split_as_the_library_does(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    # The ideographs' and the private ranges are alike throughout.
    chars = [chr(c) for c in [*range(0x3500), *range(0x4D00, 0x4F00), *range(0x9F00, 0xD800), *range(0xF800, 0x20000), *range(0x2A600, 0x32500)]]
    made = [f"a{c}b1" for c in chars]
    expected = [e.ids for e in tokenizer.encode_batch(made, add_special_tokens=False)]
    assert [char for char, ids, wanted in zip(chars, bpe.encode(made), expected) if ids.tolist() != wanted] == []


def test_forgetting_words_changes_nothing(tokenizer_dir, monkeypatch):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    made = [t or "" for t in texts()[4:900]]
    whole = [ids.tolist() for ids in bpe.encode(made)]
    monkeypatch.setattr("kedai.llm.prefix_bpe.REMEMBERED_WORDS", 5)
    monkeypatch.setattr("kedai.llm.prefix_bpe.REMEMBERED_PAIRS", 5)
    assert [bpe.encode([t])[0].tolist() for t in made] == whole


def test_empty_table_and_clashing_columns(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    assert encode(documents([]), path).count() == 0
    docs = documents(["one"]).withColumn("ids", F.lit(1)).withColumn("decoded", F.lit(1))
    assert decode(encode(docs, path), path).first().decoded == "one</w>"
