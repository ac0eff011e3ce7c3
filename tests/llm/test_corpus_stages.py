"""Stages of the corpus pipeline, by what they keep and change, on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, chance string, row string"


def sentence(n, seed, pool="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(pool) for _ in range(4)) for _ in range(n))


def documents(spark, rows):
    """Documents with further columns whose names the stages could use inside."""
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "f", "c", "r") for i, t, lang in rows], SCHEMA)


def kept(docs):
    assert {(r.found, r.chance, r.row) for r in docs.collect()} <= {("f", "c", "r")}
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in docs.collect())


def test_language_stage_drops_what_has_no_language(spark):
    sides = {"aa": "abcdefgh", "bb": "mnopqrst"}
    rows = [(i, sentence(60, i, sides[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = documents(spark, rows + [(500, None, "aa"), (501, "12 !", "aa"), (None, sentence(60, 7, sides["bb"]), None)])
    found = corpus_pipeline.keep_known_language(spark, docs, "")
    assert kept(found) == sorted([(False, i, t) for i, t, _ in rows] + [(True, 0, sentence(60, 7, sides["bb"]))])
    assert found.where("doc_id is null").first().lang == "bb" and found.columns == docs.columns
    nameless = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_language(spark, nameless, "").count() == docs.count()


def test_quality_stage_drops_poor_texts(spark, tmp_path):
    rows = [(i, sentence(40, i, "abcd" if i % 2 else "wxyz"), "aa") for i in range(300)]
    docs = documents(spark, rows + [(None, "", None)])
    spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    found = {i for _, i, t in kept(corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))) if t}
    assert found == set(range(1, 300, 2))


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    base, other, third = sentence(300, 1), sentence(300, 2), sentence(300, 3)
    near = base.replace(base.split()[5], "changed", 1)
    rows = [(4, base), (2, near), (7, base), (None, base), (None, other), (None, other), (9, third), (9, third), (9, sentence(300, 4))]
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, [(i, t, "aa") for i, t in rows]), "")
    assert kept(found) == sorted([(False, 2, near), (True, 0, other), (False, 9, third), (False, 9, sentence(300, 4))])


@pytest.mark.parametrize("name", ["language", "near_duplicates", "personal_data"])
def test_stages_take_empty_tables(spark, name):
    docs = documents(spark, [])
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert found.count() == 0 and found.columns == docs.columns
