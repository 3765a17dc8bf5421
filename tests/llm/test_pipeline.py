"""Each stage of the corpus pipeline over odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def words(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_near_copies_go_and_different_texts_under_one_id_stay(spark):
    one, two, three, late = words(1), words(2), words(3), words(4)
    rows = [
        (5, one), (5, two), (3, one + " end"), (7, two + " end"),  # two groups that share the id 5
        (8, three), (8, three), (None, three + " end"), (None, late), (None, late),
        (9, None), (9, None), (10, ""), (11, " "),
    ]
    docs = spark.createDataFrame([(*r, i, 0.5) for i, r in enumerate(rows)], "doc_id long, text string, node int, kept double")
    got = corpus_pipeline.one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=repr) == sorted(
        [(3, one + " end"), (5, two), (8, three), (None, late), (9, None), (10, ""), (11, " ")], key=repr)
    assert corpus_pipeline.one_of_each(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_clashing_columns(spark, small, name, stage):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    plain = docs.limit(1)
    odd = plain.withColumn("text", F.explode(F.array(
        F.lit(None), F.lit(""), F.lit(" "), F.lit("½ 20"), F.repeat(F.lit("long words "), 200_000))))
    rows = docs.unionByName(odd).unionByName(plain.withColumn("doc_id", F.lit(None).cast("long"))).withColumns(
        {c: F.lit("own") for c in ("score", "size", "predicted", "node", "ids", "row_key")})
    got = stage(spark, rows, small)
    if name == "tokens":
        assert got.count() == rows.count() and got.where("n_tokens > 100000").count() == 1
    else:
        assert set(got.columns) == set(rows.columns)
        assert got.where("score = 'own' and node = 'own'").count() == got.count() > docs.count() / 3
    if name == "language":
        assert got.where("text is null or text = '½ 20'").count() == 0
    assert stage(spark, rows.limit(0), small).count() == 0


def test_texts_in_a_language_nobody_labelled_score_low(spark, data_dir):
    """French texts without their labels: many go, and nearly all others stay."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("length(text) > 200 and lang is not null")
    unnamed = docs.withColumn("source", F.col("lang")).withColumn("lang", F.expr("nullif(lang, 'fr')"))
    before = {r["source"]: r["count"] for r in unnamed.groupBy("source").count().collect()}
    after = {r["source"]: r["count"] for r in corpus_pipeline.known_language(spark, unnamed, "").groupBy("source").count().collect()}
    kept = {lang: after.get(lang, 0) / n for lang, n in before.items()}
    assert kept.pop("fr") < 0.8 and min(kept.values()) > 0.95
