"""A weight matrix that takes in runs one by one, with its document frequencies.

Each run's rows are appended once.  Which run a document's rows come from, and
how many documents hold each term, are small tables of their own: a new run
adds one for each of its pairs and takes one off for each pair of the rows
that it replaces.  Scores are worked out on reading, so nothing old is
written again when the number of documents changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.weights import idf_column


@dataclass(frozen=True)
class MatrixState:
    """The matrix in folder ``root`` after its ``version``-th run."""

    spark: SparkSession
    root: str
    version: int = 0

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}-{self.version}")

    def weights(self) -> DataFrame:
        """``(term, doc_id, wf)``: each document's rows from its latest run."""
        rows = self.spark.read.parquet(*[f"{self.root}/rows-{v}" for v in range(1, self.version + 1)])
        return rows.join(self._table("documents"), ["doc_id", "version"]).select("term", "doc_id", "wf")

    def frequencies(self) -> DataFrame:
        """``(term, df)``: documents with a positive weight."""
        return self._table("frequencies")

    def add_run(self, rows: DataFrame) -> MatrixState:
        """Take in ``rows(term, doc_id, wf)``, one for each pair; they replace all rows of their documents.

        Only these rows and those that they replace are read.
        """
        after = MatrixState(self.spark, self.root, self.version + 1)
        path = f"{self.root}/{{}}-{after.version}".format
        rows.select("term", "doc_id", "wf", F.lit(after.version).alias("version")).write.mode("errorifexists").parquet(path("rows"))
        rows = self.spark.read.parquet(path("rows"))
        documents = rows.select("doc_id", "version").distinct()
        change = rows.where("wf > 0").select("term", F.lit(1).alias("by"))
        if self.version:
            replaced = self.weights().join(documents.select("doc_id"), "doc_id", "left_semi")
            change = change.union(replaced.where("wf > 0").select("term", F.lit(-1)))
            change = change.union(self.frequencies().select("term", F.col("df").alias("by")))
            documents = self._table("documents").join(documents, "doc_id", "left_anti").union(documents)
        change.groupBy("term").agg(F.sum("by").alias("df")).where("df <> 0").write.mode("errorifexists").parquet(path("frequencies"))
        documents.write.mode("errorifexists").parquet(path("documents"))
        return after

    def scores(self) -> DataFrame:
        """``(term, doc_id, tfidf)`` of the current matrix; a zero weight scores 0.0."""
        n_docs = self._table("documents").agg(F.count(F.lit(1))).scalar()
        value = F.when(F.col("wf") == 0, F.lit(0.0)).otherwise(F.col("wf") * idf_column(n_docs, F.col("df")))
        return self.weights().join(self.frequencies(), "term", "left").select("term", "doc_id", value.alias("tfidf"))
