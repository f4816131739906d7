"""File-to-file runs of the three computations.

Each reads text files, computes counts, weights or TF-IDF, and writes
``term#####doc<TAB>value`` lines to a new output folder: counts and weights in
byte order of ``term#####doc``, scores by term and then document.  A document is a file's base name unless ``doc_id="path"``.
TF-IDF takes its document count from the caller or from the file listing,
where empty files count, and stores the weight matrix as an intermediate
Parquet table before scoring, so a failed scoring step restarts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators.weights import (
    check_n_docs,
    document_frequency,
    idf,
    n_docs_column,
    score,
)
from termweave.plans.corpus import doc_word_count, term_frequency
from termweave.session import cut_lineage, fresh_dir
from termweave.sources.scorefiles import write_scores
from termweave.sources.textfiles import listed_documents, read_text_files, require_absent


def _written(scores: DataFrame, output_path: str, value_col: str, order: str = "key") -> DataFrame:
    """``scores``, stored once and written as text; pairs that no line can hold go to a table beside it."""
    scores = cut_lineage(scores)
    write_scores(scores, output_path, value_col, order, rejects_path=output_path.rstrip("/") + "-rejected")
    return scores


def doc_word_count_text(spark: SparkSession, input_paths, output_path: str,
                        doc_id: str = "name", recursive: bool = False) -> DataFrame:
    """Count terms per file and write ``term#####doc<TAB>tf`` lines; returns the counts."""
    require_absent(spark, output_path)
    return _written(doc_word_count(read_text_files(spark, input_paths, doc_id, recursive)), output_path, "tf")


def term_frequency_text(spark: SparkSession, input_paths, output_path: str,
                        doc_id: str = "name", recursive: bool = False) -> DataFrame:
    """Log-scaled weights per file, written as ``term#####doc<TAB>wf`` lines."""
    require_absent(spark, output_path)
    return _written(term_frequency(read_text_files(spark, input_paths, doc_id, recursive)), output_path, "wf")


def tfidf_text(spark: SparkSession, input_paths, output_path: str, n_docs=None,
               doc_id: str = "name", recursive: bool = False,
               intermediate_path: str | None = None) -> DataFrame:
    """TF-IDF per file, written as ``term#####doc<TAB>tfidf`` lines.

    A given ``n_docs`` is validated before anything is read.  The weights
    go to ``intermediate_path`` (a fresh folder under the shared folder by
    default) and scoring reads them back.
    """
    if n_docs is not None:
        check_n_docs(n_docs)
    require_absent(spark, output_path)
    corpus = read_text_files(spark, input_paths, doc_id, recursive)
    weights_path = intermediate_path or fresh_dir(spark, "weights")
    term_frequency(corpus).write.mode("errorifexists").parquet(weights_path)
    weights = spark.read.parquet(weights_path)
    if n_docs is None:
        n = n_docs_column(listed_documents(spark, input_paths, doc_id, recursive))
    else:
        n = n_docs_column(None, n_docs)
    return _written(score(weights, idf(document_frequency(weights, "wf"), n)), output_path, "tfidf", order="term")
