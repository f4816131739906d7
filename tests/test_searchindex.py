"""The block index and ranking from it, against SQL and against ranking all postings."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from termweave.jobs import search as J
from termweave.operators import searchindex as I
from tests.conftest import assert_same_ranking, assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark

TABLES = ["search_queries", "documents"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_and_search_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, TABLES)
    blocks = J.search_index_blocks(spark, data_dir)
    assert_same_rows(rows_of_spark(blocks), rows_of_duck(con, J.SEARCH_INDEX_BLOCKS_SQL))
    found = rows_of_spark(J.search_stored_index(spark, data_dir))
    assert_same_ranking(found, rows_of_duck(con, J.SEARCH_TOP_DOCUMENTS_SQL), group=0, rank=1, item=2, value=3)


@pytest.fixture(scope="module")
def small(spark):
    """Made-up weights: '.' in all documents but one, others ever rarer, in blocks of four."""
    rng = random.Random(8)
    rows = [(".", d, 1.0 + rng.random()) for d in range(1, 400)]
    rows += [(f"w{t}", d, rng.choice([1.0, 1.3, 1.5, 2.0])) for t in range(12) for d in sorted(rng.sample(range(400), 200 // (t + 1)))]
    weights = spark.createDataFrame(rows, "term string, doc_id long, wf double")
    idf = weights.groupBy("term").agg(F.log10(400 / F.count("*")).alias("idf"))
    scores = weights.join(idf, "term").select("term", "doc_id", (F.col("wf") * F.col("idf")).alias("tfidf"))
    return I.index_blocks(weights, idf, size=4), scores
