"""A stored weight matrix together with the document count it was built from.

Layout under the chosen folder: ``weights/`` (Parquet, ``term, doc_id, wf``)
and ``corpus/`` (Parquet, one row ``n_docs``).  Scoring can start from it
without the text; documents without tokens leave no weight rows, which is
why the count is stored alongside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.sources.textfiles import require_absent


def save_weights(weights: DataFrame, path: str, n_docs: Column) -> None:
    """Write the weights and the count; fails if ``path`` already exists."""
    base = path.rstrip("/")
    require_absent(weights.sparkSession, base)
    weights.select("term", "doc_id", "wf").write.mode("errorifexists").parquet(f"{base}/weights")
    spark = weights.sparkSession
    spark.range(1).select(n_docs.cast("bigint").alias("n_docs")) \
        .write.mode("errorifexists").parquet(f"{base}/corpus")


def load_weights(spark: SparkSession, path: str) -> tuple[DataFrame, Column]:
    """``(weights, n_docs)``; the count comes back as a scalar column."""
    base = path.rstrip("/")
    weights = spark.read.parquet(f"{base}/weights")
    n_docs = spark.read.parquet(f"{base}/corpus").select(F.max("n_docs")).scalar()
    return weights, n_docs
