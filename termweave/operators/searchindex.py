"""A search index of posting lists in blocks, and ranking that passes over hopeless blocks.

Every block names its highest score.  A query's best documents need a certain
score at least: that of the ``k``-th best block of one of its terms.  Terms so
common that all of them together stay below it cannot lift a document into
the result; their blocks are read only for documents that its other terms
have found, and of those only for the ones that can still make it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.operators.ordering import number_in_order
from termweave.operators.search import query_terms, term_sets
from termweave.operators.vocabulary import top_per_group
from termweave.session import cut_lineage

BLOCK = 128


def index_blocks(weights: DataFrame, term_idf: DataFrame, size: int = BLOCK) -> DataFrame:
    """``(term, block, first_id, last_id, n_docs, max_tfidf, postings, idf)``: each term's postings in blocks of ``size``.

    ``weights(term, doc_id, wf)`` and ``term_idf(term, idf)``.  Postings are
    numbered over the whole index, sorted by term and document, so the blocks
    of a term found everywhere are made by many tasks and no row grows with
    the corpus.
    """
    numbered = number_in_order(weights.select("term", "doc_id", "wf"), F.struct("term", "doc_id"))
    firsts = numbered.groupBy("term").agg(F.min("pos").alias("first"))
    cut = numbered.join(firsts, "term").withColumn("block", F.floor((F.col("pos") - F.col("first")) / size).cast("bigint"))
    blocks = cut.groupBy("term", "block").agg(F.sort_array(F.collect_list(F.struct("doc_id", "wf"))).alias("postings"),
                                              F.max("wf").alias("most"))
    return (blocks.join(term_idf.select("term", "idf"), "term")
            .select("term", "block", F.col("postings")[0]["doc_id"].alias("first_id"), F.element_at("postings", -1)["doc_id"].alias("last_id"),
                    F.size("postings").cast("bigint").alias("n_docs"), (F.col("most") * F.col("idf")).alias("max_tfidf"), "postings", "idf"))


def _postings(blocks: DataFrame, *keep: str) -> DataFrame:
    """``(*keep, term, doc_id, tfidf)``: what blocks hold."""
    rows = blocks.select(*keep, "term", "idf", F.explode("postings").alias("posting"))
    return rows.select(*keep, "term", "posting.doc_id", (F.col("posting.wf") * F.col("idf")).alias("tfidf"))


def term_bounds(term_sets: DataFrame, blocks: DataFrame, k: int, tolerance: float) -> DataFrame:
    """``(term_set, term, most, needed, total, reach, leads)`` for each term of each set.

    ``most`` is the term's highest score, ``total`` the sum over the set.
    ``needed`` is a score that ``k`` documents are sure to reach: that of a
    term's ``k``-th best block, or its lowest possible score if ``k``
    documents hold it.  Terms lead unless all up to them, from the weakest
    on, add up to less (``reach``).
    """
    asked = term_sets.select("term_set", F.explode("term_set").alias("term"))
    heads = blocks.select("term", "block", "max_tfidf", "n_docs", "idf").join(asked.select("term").distinct(), "term", "left_semi")
    heads = heads.where("max_tfidf > 0")
    kth = (top_per_group(heads, "term", [F.desc("max_tfidf"), F.asc("block")], k, ["term", "rank", "max_tfidf"])
           .where(F.col("rank") == k).select("term", F.col("max_tfidf").alias("kth")))
    bounds = (heads.groupBy("term").agg(F.max("max_tfidf").alias("most"), F.when(F.sum("n_docs") >= k, F.first("idf")).alias("least"))
              .join(kth, "term", "left").select("term", "most", F.coalesce(F.greatest("kth", "least"), F.lit(0.0)).alias("sure")))
    one_set = Window.partitionBy("term_set")
    reach = F.sum("most").over(one_set.orderBy("most", "term").rowsBetween(Window.unboundedPreceding, 0))
    return (asked.join(bounds, "term")
            .select("term_set", "term", "most", F.max("sure").over(one_set).alias("needed"), F.sum("most").over(one_set).alias("total"), reach.alias("reach"))
            .withColumn("leads", F.col("reach") >= F.col("needed") - tolerance))


def _blocks_of(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(term, block)``: the blocks whose range of documents takes in a pair of ``pairs(term, doc_id)``.

    Heads of blocks and pairs are sorted together; a pair belongs to the last
    head before it.
    """
    heads = blocks.join(pairs.select("term").distinct(), "term", "left_semi").select("term", F.col("first_id").alias("doc_id"), "block")
    both = heads.union(pairs.select("term", "doc_id", F.lit(None).cast("bigint")))
    last = F.last("block", ignorenulls=True).over(Window.partitionBy("term").orderBy("doc_id", F.col("block").isNull()))
    return both.withColumn("within", last).where("block IS NULL AND within IS NOT NULL").select("term", F.col("within").alias("block")).distinct()


def search_blocks(queries: DataFrame, blocks: DataFrame, k: int = 10, tolerance: float = 1e-9) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: each query's ``k`` best documents by summed score, from ``index_blocks``.

    The result is that of ranking all postings.  ``tolerance`` keeps
    documents that rounding might put just below a bound.
    """
    sets = cut_lineage(term_sets(query_terms(queries)))
    terms = cut_lineage(term_bounds(sets.select("term_set").distinct(), blocks, k, tolerance))
    leading = terms.where("leads").withColumn("least", F.col("needed") - F.col("total") + F.col("most") - tolerance)
    hopeful = blocks.join(leading.groupBy("term").agg(F.min("least").alias("least")), "term").where("max_tfidf >= least AND max_tfidf > 0")
    found = _postings(hopeful, "max_tfidf").join(leading.select("term_set", "term", "least"), "term").where("max_tfidf >= least")
    weak = terms.where("NOT leads").groupBy("term_set").agg(F.max("reach").alias("rest"))
    partial = cut_lineage(found.groupBy("term_set", "doc_id").agg(F.sum("tfidf").alias("part")))
    bar = (top_per_group(partial, "term_set", [F.desc("part"), F.asc("doc_id")], k, ["term_set", "rank", "part"])
           .where(F.col("rank") == k).select("term_set", F.col("part").alias("bar")))
    reachable = F.col("part") + F.coalesce("rest", F.lit(0.0)) >= F.coalesce("bar", F.lit(0.0)) - tolerance
    left = cut_lineage(partial.join(weak, "term_set", "left").join(bar, "term_set", "left").where(reachable).select("term_set", "doc_id", "part"))
    missing = left.join(terms.where("NOT leads").select("term_set", "term"), "term_set")
    read = blocks.join(_blocks_of(missing.select("term", "doc_id").distinct(), blocks), ["term", "block"], "left_semi")
    more = missing.join(_postings(read), ["term", "doc_id"]).select("term_set", "doc_id", F.col("tfidf").alias("part"))
    scores = left.union(more).groupBy("term_set", "doc_id").agg(F.sum("part").alias("score"))
    ranked = top_per_group(scores, "term_set", [F.desc("score"), F.asc("doc_id")], k, ["term_set", "rank", "doc_id", "score"])
    return sets.join(ranked, "term_set").select("query_id", "rank", "doc_id", "score")
