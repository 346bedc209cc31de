"""The personal data here is made up for the test."""

import random

from corpus_pipeline import STAGES, identify_language, run

#: Made-up sentences.
SENTENCES = {
    "de": "Der Hund schläft heute unter dem großen Tisch und wartet auf seine Freunde. ",
    "en": "The weather was quite nice when they went through the old town yesterday. ",
    "fr": "Nous avons mangé une bonne soupe chez les voisins avant de rentrer. ",
    "id": "Mereka pergi bersama keluarga untuk membeli sayuran segar di pasar. ",
}


def test_stages_keep_clean_documents(spark, documents, tmp_path):
    clean = [f"the {i} cat and number {i * i} other things are here with that one {i + 7} {i * 3}" for i in range(30)]
    made = [*clean, clean[3] + " ", None, "12 34", clean[5] + " write to a.b@c.de"]
    docs = documents(made, lang="en")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame = docs
    for name, stage in STAGES[:-1]:
        frame = stage(spark, frame, str(tmp_path))
        assert frame.columns == docs.columns, name
        frame = spark.createDataFrame(frame.collect(), docs.schema)
    left = {r.doc_id: r for r in frame.collect()}
    assert set(left) == {*range(30), 33} - {3} | {30}
    assert left[33].text.endswith("write to <email>") and left[33].n_chars == len(left[33].text)
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == set(left)


def test_texts_in_several_languages_stay(spark, documents):
    single = [(i, text * 5, lang) for i, (lang, text) in enumerate(list(SENTENCES.items()) * 20)]
    noise = "".join(random.Random(1).choices("bcdfghjklmnpqrstvwxz ", k=20_000))  # letters without a language, made up for the test
    mixed = [(1000, "".join(text * 5 for text in SENTENCES.values()), None), (1001, noise, None), (1002, "12 34", None)]
    docs = spark.createDataFrame(single + mixed, "doc_id long, text string, lang string")
    left = {r.doc_id for r in identify_language(spark, docs, "").collect()}
    assert left == {*range(80), 1000}


def test_texts_stay_if_no_language_is_named(spark, documents):
    docs = documents(["a text", "ein Text", "12 34", None, "これは"])
    assert {r.doc_id for r in identify_language(spark, docs, "").collect()} == {0, 1, 4}
