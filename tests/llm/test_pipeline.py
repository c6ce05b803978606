"""The document pipeline on a small made-up table with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {"en": "the river and this house were in that old town with many people who came from far away".split(),
         "de": "der fluss und dieses haus waren in jener alten stadt mit vielen leuten die von weit her kamen".split()}
SCHEMA = "doc_id long, text string, lang string, lang_pred string, n_removed string, __key string, overlap int"


def made_up_text(seed: int, lang: str, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + (str(pick.randrange(10)) if pick.random() < 0.3 else "") for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("documents"))
    texts = [(k, made_up_text(k, lang), lang) for k, lang in enumerate(["en", "de"] * 40)]
    item = made_up_text(900, "en", 25)
    texts += [(200, texts[0][1], "en"), (201, texts[1][1] + " end", "de"), (202, f"{made_up_text(7000, 'en')} {item}", "en"),
              (203, None, "en"), (204, "12 34 ... 56", None), (205, "", None),
              (206, f"{made_up_text(7001, 'en')}\n{texts[2][1]}", "en")]
    rows = [(d, text, lang, f"own {d}", f"own {d}", f"own {d}", d) for d, text, lang in texts]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents_and_their_columns(spark, root):
    found = corpus_pipeline.run(spark, root)
    rows = {r.doc_id: r for r in found.collect()}
    # Copies, the contaminated document and those without letters go; all others stay.
    assert set(rows) == {*range(80), 206}
    assert found.columns[:7] == ["doc_id", "text", "lang", "lang_pred", "n_removed", "__key", "overlap"]
    assert all(r.lang_pred == r.n_removed == r["__key"] == f"own {d}" and r.overlap == d for d, r in rows.items())
    assert rows[206].text.strip() == made_up_text(7001, "en")  # its second line stands in document 2
    assert all(r.token_ids for r in rows.values())


def test_documents_without_known_languages_stay(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for unlabelled in (docs.withColumn("lang", F.lit(None).cast("string")), docs.drop("lang")):
        assert corpus_pipeline.keep_known_languages(spark, unlabelled, root).count() == docs.count()


def test_stages_accept_empty_tables(spark, root):
    empty = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0, name
