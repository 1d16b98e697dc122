"""Every stage over odd rows: NULLs in any column, repeats, ties, long texts, clashing names, and no rows at all."""

import os

import pytest

import corpus_pipeline
from orderlens.llm import archive, decontamination, language_model, near_duplicates, packing, quality, quality_rules, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, leaks string, length long, ids string, row string, content string, `a.b` string"


def odd_rows():
    words = " ".join(f"word{i}" for i in range(60))
    texts = [words, words, None, "", " \n ", "x" * 300_000, "long " * 60_000, words.upper(), "é\u3000\U0001f600"]
    rows = [(i, t, None, None, None, None, "b", 3, "c", "d", None, "e") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, words, *rows[0][2:]), (None, None, *[None] * 10)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("odd"))
    spark.createDataFrame(odd_rows(), COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (0, 0, 0), (1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(None, None), (1, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(None, None, None), (1, None, ""), (1, "http://a.net/", "x")], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


JOBS = [
    toxicity.toxicity_scores,
    quality.quality_scores,
    quality_rules.quality_verdicts,
    language_model.document_language_scores,
    near_duplicates.near_duplicate_classes,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_jobs_return_each_row(spark, folder, job):
    assert job(spark, folder).count() == len(odd_rows())


def test_other_jobs(spark, folder):
    assert decontamination.benchmark_leaks(spark, folder).count() == 0
    assert archive.archived_pages(spark, folder).count() == 3
    if os.environ.get("TOKENIZER_DIR"):
        assert packing.packed_documents(spark, folder).select("doc_id").distinct().count() == 10


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_stages_keep_the_columns(spark, folder, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert [(f.name, f.dataType) for f in kept.schema] == [(f.name, f.dataType) for f in docs.schema]
        # Without usable labels nothing is rejected; of the copies one stays.
        assert kept.count() == (6 if name == "near_duplicates" and rows else len(rows))
    if os.environ.get("TOKENIZER_DIR"):
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0) == bool(rows)


def test_pipeline_runs(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 0
