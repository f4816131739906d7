"""Term statistics over large text collections, built on Spark DataFrames.

Tokens, per-document term counts, log-scaled weights, document frequencies,
inverse document frequencies and TF-IDF scores, over any table with a
document id and a text column or over text files, plus the file formats,
search, similarity and streaming jobs built on them.

The main operators, by stage:

* sources: ``read_corpus`` (text files to ``doc_id, text``), ``write_scores``
  and ``read_scores`` (the ``term#####doc<TAB>value`` format),
  ``save_weights`` and ``load_weights`` (a weight matrix with its N)
* tokens: ``tokenize``
* aggregation: ``term_counts``, ``document_frequency``, ``corpus_size``,
  ``inverted_index``, ``postings``
* weighting: ``log_weights``, ``idf``, ``score``
* end to end: ``doc_word_count``, ``term_frequency``, ``tfidf``
"""

from termweave.operators.index import inverted_index, postings
from termweave.operators.tokenize import tokenize
from termweave.operators.weights import (
    corpus_size,
    document_frequency,
    idf,
    log_weights,
    score,
    term_counts,
)
from termweave.plans.corpus import doc_word_count, term_frequency, term_statistics, tfidf
from termweave.sources.scorefiles import read_score_files as read_scores
from termweave.sources.scorefiles import write_scores
from termweave.sources.textfiles import read_text_files as read_corpus
from termweave.sources.weightstore import load_weights, save_weights

__all__ = [
    "corpus_size", "doc_word_count", "document_frequency", "idf", "inverted_index", "load_weights",
    "log_weights", "postings", "read_corpus", "read_scores", "save_weights", "score", "term_counts",
    "term_frequency", "term_statistics", "tfidf", "tokenize", "write_scores",
]
