import random
from collections import Counter

from pyspark.sql import functions as F

from kedai.llm import language, quality_classifier, quality_rules
from kedai.llm.samples import held_out

ODD = [None, "", "12 34 !!", "x", "é" * 3, "日本語", "word " * 40_000]


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id < 3000")
    models = language.train(docs)
    found = language.identify(docs, models).join(docs.select("doc_id", "lang"), "doc_id").where(held_out(F.col("doc_id")))
    assert found.where("lang_pred = lang").count() > 0.98 * found.count()


def test_language_of_odd_texts_and_mixtures(spark, documents):
    english, german = "the cat and the other thing is here with that ", "der hund und die andere sache ist nicht schlecht "
    docs = documents([english * 3] * 30).withColumn("lang", F.lit("en")).union(
        documents([german * 3] * 30).withColumn("lang", F.lit("de")).withColumn("doc_id", F.col("doc_id") + 100)
    )
    models = language.train(docs)
    rows = language.identify(documents([*ODD, english * 9 + german * 4]).withColumn("score", F.lit(1)), models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and all(r.lang_pred in ("en", "de") for r in rows[3:])
    assert rows[-1].languages == ["en", "de"] and 0.55 < rows[-1].score < 0.8
    assert language.identify(documents([]), models).count() == 0
    assert language.identify(docs, language.train(documents([]))).where("lang_pred <> 'und'").count() == 0


def test_quality_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id < 4000")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    weights = quality_classifier.train(docs, labels)
    truth = labels.where(held_out(F.col("doc_id")))
    scores = quality_classifier.score(docs, weights).join(truth, "doc_id").toPandas()
    assert ((scores.score >= 0.3) == scores.quality).mean() > 0.95
    model = quality_rules.train(docs, labels)
    kept = quality_rules.apply_rules(docs, model).join(truth, "doc_id").where("not base_failed").toPandas()
    assert (kept.kept == kept.quality).mean() > 0.95
    in_bands = kept.groupby((kept.probability * 2).round()).agg(said=("probability", "mean"), was=("quality", "mean"), n=("quality", "size"))
    assert (in_bands[in_bands.n > 50].eval("abs(said - was)") < 0.1).all()


def test_odd_texts_get_scores_and_missing_labels_are_no_fault(documents):
    docs, labels = documents(ODD), documents([]).selectExpr("doc_id", "1 quality")
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    assert [r.score for r in scores] == [0.5] * len(ODD)
    rules = quality_rules.apply_rules(docs, quality_rules.train(docs, labels)).collect()
    assert len(rules) == len(ODD) and not any(r.kept for r in rules)


def plain_statistics(text):
    words = text.replace("\t", " ").replace("\r", " ").replace("\n", " ").replace("\v", " ").replace("\f", " ").split(" ")
    words = [w for w in words if w]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.strip("\x20\t\r\v\f")]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_match_plain_counts():
    draw = random.Random(2)
    made = [t or "" for t in ODD] + ["".join(draw.choices(["a", "b ", " ", "\n", "é", "#", " ", "\t", "<"], k=draw.randint(0, 80))) for _ in range(3000)]
    assert [quality_rules.text_statistics(t) for t in made] == [plain_statistics(t) for t in made]


def test_long_words_that_differ_are_no_repeats():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=200)) for _ in range(5)]
    swapped = [w[64] + w[1:64] + w[0] + w[65:] if w[0] != w[64] else "x" + w for w in words]
    assert quality_rules.text_statistics(" ".join(words + ["-"] + swapped))[4] == 0
    assert quality_rules.text_statistics(" ".join(words + ["-"] + words))[4] == 10
