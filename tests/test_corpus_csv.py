"""Delivered CSV files: quoted newlines and quotes survive, ids follow file order,
and the raw headers map to the clean fields."""

from __future__ import annotations

import os

import pytest

from kedai.config import DELIVERED_FILES
from kedai.operators.corpus import assign_ids, clean_fields, select_corpus_columns
from kedai.sources.corpus_csv import read_corpus_csv


def test_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "venues_b0.csv")
    # Made-up records: a quoted newline, doubled quotes, an NA token and an extra column.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Kota,Akun Instagram,Kategori Tempat,deskripsi,opini,Jam Buka\n')
        fh.write('Sleman,@a,Cafe,"line one\nline two","said ""good"", twice",08-22\n')
        fh.write('Bantul,NA,Cafe,quiet  place,,09-21\n')
        fh.write('Sleman,@a,Cafe,"line one\nline two","said ""good"", twice",08-22\n')
    settings = DELIVERED_FILES
    raw = read_corpus_csv(spark, path)
    fields = select_corpus_columns(raw, settings, keep=("src_file", "src_line"))
    rows = clean_fields(assign_ids(fields, tie_col="src_line"), settings).orderBy("id").collect()
    assert [r["id"] for r in rows] == [1, 2, 3]
    assert rows[0]["description"] == "line one line two"
    assert rows[0]["opinion"] == 'said "good", twice'
    assert (rows[1]["source"], rows[1]["description"], rows[1]["opinion"]) == ("", "quiet place", "")
    assert rows[2]["description"] == rows[0]["description"]
    assert "Jam Buka" not in fields.columns


def test_missing_file_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_corpus_csv(spark, os.path.join(scratch, "absent.csv"))


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)
