"""All personal data in these texts is made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from kedai.llm.personal_data import find_personal_data, redact, spans_text

KINDS = ("email", "ip", "card", "phone")
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def base(text):
    found = []
    for rank, (kind, pattern) in enumerate(zip(KINDS, PATTERNS)):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return ",".join(f"{KINDS[rank]}:{start}:{end}" for start, rank, end in sorted(found))


def texts():
    draw = random.Random(4)
    parts = ["a.b@c.de", "x@y.z_w@v.u", "@", "1.2.3.4", "0255.1.1.1", "256.1.1.1", "4111111111111111", "4111 1111-1111 1111", "+1 (316) 555-2121"]
    parts += [" ", "é", "🙂", ".", "+", "-", "7", "00", "word", "\n", "@x.y", "+44 20 7946 0958", "79927398713", "9.9.9.9.9.9.9.9.9"]
    return [None, "", "a" * 60_000, "1" * 60_000, "1 " * 30_000, "+1" * 9_000, "a@" * 9_000] + [
        "".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(1500)
    ]


def test_base_spans_match_plain_patterns(documents):
    made = texts()
    rows = find_personal_data(documents(made)).select("doc_id", spans_text(F.col("base_spans"))).collect()
    assert {r[0]: r[1] for r in rows} == {i: base(t) for i, t in enumerate(made)}


def test_all_documents_of_a_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = find_personal_data(docs).select("text", spans_text(F.col("base_spans")), spans_text(F.col("spans"))).collect()
    assert [r[1] for r in rows] == [base(r[0]) for r in rows]
    assert all(set(r[1].split(",")) <= set(r[2].split(",")) for r in rows)


def test_checksums_and_context_decide_on_further_finds(documents):
    made = [
        "Account DE89 3704 0044 0532 0130 00 is open",
        "Account DE88 3704 0044 0532 0130 00 is open",
        "my ssn is 219-09-9999",
        "part 219-09-9999",
        "call 316-555-2121 now",
        "item 316-555-2121 now",
        "+1 (605) 555-9305 4111111111111111",
    ]
    rows = find_personal_data(documents(made)).select("doc_id", redact(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert [r[1] for r in rows] == [
        "Account <iban> is open", made[1], "my ssn is <ssn>", made[3], "call <phone> now", made[5], "<phone> <card>",
    ]


def test_empty_table_and_clashing_columns(documents):
    docs = documents(["a.b@c.de"]).withColumn("spans", F.lit("old")).withColumn("at", F.lit(1))
    assert find_personal_data(docs).select(spans_text(F.col("spans"))).first()[0] == "email:0:8"
    assert find_personal_data(documents([])).count() == 0


def test_long_text_with_very_many_finds(documents):
    made = "".join(f"write to user{i}@mail{i % 7}.example or call (316) 555-{i % 10_000:04d}, é " for i in range(30_000))
    started = time.monotonic()
    found = find_personal_data(documents([made])).withColumn("clean", redact(F.col("text"), F.col("spans")))
    row = found.select(spans_text(F.col("base_spans")), F.size("spans"), "clean").first()
    assert time.monotonic() - started < 60
    assert row[0] == base(made)
    assert row[1] == 60_000
    assert row[2] == "write to <email> or call <phone>, é " * 30_000


def test_context_reaches_back_over_earlier_finds(documents):
    made = ["call 316-555-2121 316-555-2122 316-555-2123 316-555-2124", "é" * 50 + " call 316-555-2121", "call " + "é" * 40 + " 316-555-2121"]
    rows = find_personal_data(documents(made)).orderBy("doc_id").select(F.size("spans")).collect()
    assert [r[0] for r in rows] == [3, 1, 0]
