"""The whole-table jobs and the corpus pipeline, on clean and on odd tables."""

import pytest

import corpus_pipeline
from tidemark.llm import queries

JOBS = {
    "documents": [queries.licence_report, queries.near_duplicates, queries.quality_verdicts, queries.secret_report, queries.benchmark_overlap, queries.lm_score_report],
    "pages": [queries.url_verdicts, queries.page_texts],
}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("table, job", [(table, job) for table, jobs in JOBS.items() for job in jobs])
def test_one_row_for_every_input_row(spark, data_root, name, table, job):
    assert job(spark, f"{data_root}/{name}").count() == spark.read.parquet(f"{data_root}/{name}/{table}.parquet").count()


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = corpus_pipeline.saved(stage(spark, docs, folder), f"test-{name}")
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after <= before and after
        if name == "quality":
            assert all(labels.get(k) != 0 for k in after)
        if name != "mixture":
            assert docs.columns == columns and docs.count() == len(after)
    assert docs.columns == [*columns, "epoch"]


def test_pipeline_on_an_empty_table_and_repeated_rows(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    twice = corpus_pipeline.drop_near_copies(spark, docs.limit(50).union(docs.limit(50)), folder)
    assert twice.count() == twice.distinct().count() > 0
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
        assert empty.count() == 0


def test_stages_judge_rows_whose_ids_repeat_or_are_null(spark, data_root):
    folder = f"{data_root}/odd"
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 0").first().text
    # Made up for the test: id 2 names two texts, one of them a copy of id 1's, and two rows have no id.
    rows = [(1, "one text here"), (2, "one text here"), (2, "something else entirely"), (None, f"before {item} after"), (None, "a clean text")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.drop_near_copies(spark, made, folder)
    assert {tuple(r) for r in single.collect()} == {rows[0], *rows[2:]}
    clean = corpus_pipeline.drop_benchmark_passages(spark, made, folder)
    assert sorted(r.text for r in clean.collect()) == sorted(text for _, text in rows if "before" not in text)
