"""Physical plans: column pruning and filter pushdown at the scan, no Python in core jobs, one tokenization."""

from __future__ import annotations

import os

import pytest

from termweave.jobs import documents, files, runs, search
from termweave.plans.corpus import doc_word_count
from termweave.session import INPUT_PARTITIONS, spread
from tests.conftest import data_root


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.001")


def test_tfidf_reads_two_columns_and_tokenizes_once(spark, sf):
    df = documents.tfidf(spark, sf)
    plan = _executed(df)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan or \
        "struct<doc_id:bigint,text:string>" in plan
    assert "lang" not in plan.split("ReadSchema")[1][:200]
    assert "ReusedExchange" in plan or plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("job", [documents.tfidf, documents.ranked_postings_job, files.tfidf_files_by_path,
                                 search.search_boolean_and, runs.merge_score_runs, runs.validate_run_arguments])
def test_core_jobs_stay_in_the_jvm(spark, sf, job):
    plan = _physical(job(spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_run_filters_reach_the_scan(spark, sf):
    plan = _physical(runs.validate_run_arguments(spark, sf))
    assert "EqualTo(program,tfidf)" in plan


def test_listing_scan_reads_only_needed_columns(spark, sf):
    plan = _physical(files.read_corpus_files(spark, sf))
    assert "ReadSchema: struct<file_id:bigint,path:string>" in plan
    assert "size_bytes" not in plan and "modified_at" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf):
    plan = _physical(documents.top_terms_per_document(spark, sf))
    assert "WindowGroupLimit" in plan


def test_building_a_plan_over_a_join_starts_no_job(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    joined = docs.join(docs.select("doc_id").hint("merge"), "doc_id")
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        doc_word_count(joined)
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_the_caller_sets_how_text_is_dealt_out(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    assert spread(docs) is docs
    spark.conf.set(INPUT_PARTITIONS, "5")
    try:
        assert "RepartitionByExpression" in spread(docs)._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
