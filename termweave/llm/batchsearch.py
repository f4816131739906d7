"""Ranking documents for many queries at once, sharing the work between them.

Queries have words in common.  Sets of terms that several queries share are
mined first, pair by pair, so that a set may be part of a larger one.  Then
every document gets one partial score for each term and each shared set, and
each query adds up the few sets and terms that make it up: along the graph of
shared sets, no sum is worked out twice.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.storage import stored, text_of
from termweave.operators.vocabulary import top_per_group

#: Queries that share one graph and one reading of the documents.
QUERIES_AT_ONCE = 500
#: Documents scored at a time within a task.
DOCS_AT_ONCE = 512
#: Letters A-Z in lower case; other ASCII signs than letters and digits part terms.
_TERMS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").encode().translate(_TERMS).split()


def share_terms(queries: list[set[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """``(shared, parts)``: sets of terms that several queries hold, and what makes up each query.

    Terms are numbered from 0.  Shared set ``i`` has number ``terms + i`` and
    joins two terms or earlier sets; a query's parts do not overlap.
    """
    shared, parts = [], [set(q) for q in queries]
    while True:
        holders = Counter(pair for q in parts for pair in combinations(sorted(q), 2))
        frequent = sorted((p for p, n in holders.items() if n > 1), key=lambda p: (-holders[p], p))
        by_part: dict[int, set[int]] = {}
        for at, q in enumerate(parts):
            for part in q:
                by_part.setdefault(part, set()).add(at)
        before = len(shared)
        for pair in frequent:
            both = by_part[pair[0]] & by_part[pair[1]]
            if len(both) > 1:
                for at in both:
                    parts[at] = parts[at] - set(pair) | {terms + len(shared)}
                by_part[pair[0]] -= both
                by_part[pair[1]] -= both
                shared.append(pair)
        if len(shared) == before:
            return shared, [sorted(q) for q in parts]


def _count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, tf)``: length of each document, and how often it holds the numbered terms."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, terms, numbers = [], [], []
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                times = Counter(t for t in map(known.get, found) if t is not None)
                lengths.append(len(found))
                terms.append(list(times))
                numbers.append(list(times.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(numbers, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "tf"])

    rows = docs.where("doc_id IS NOT NULL").select("doc_id", text_of("text").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, tf array<long>")


def _rank(docs: DataFrame, queries: list[tuple[object, set[bytes]]], k: int) -> DataFrame:
    """``(at, doc_id, score)``: for the ``at``-th query, at least its ``k`` best documents."""
    number = {term: at for at, term in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
    counts = stored(_count_terms(docs, number), "query-terms")
    size = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(len(number), dtype=np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = math.floor(1000 * math.log((2 * size.docs + 2) / (2 * row["count"] + 1)))
    shared, parts = share_terms([{number[t] for t in terms} for _, terms in queries], len(number))
    plan = docs.sparkSession.sparkContext.broadcast((weights, shared, parts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, shared, parts = plan.value
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            for first in range(0, len(batch), DOCS_AT_ONCE):
                some = batch.slice(first, DOCS_AT_ONCE)
                terms, tf = some.column("terms").flatten().to_numpy(), some.column("tf").flatten().to_numpy()
                doc = np.repeat(np.arange(len(some)), pc.list_value_length(some.column("terms")).to_numpy())
                length = 10 + 90 * some.column("n").to_numpy() * size.docs // max(size.terms, 1)
                sums = np.zeros((len(weights) + len(shared), len(some)), dtype=np.int64)
                sums[terms, doc] = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                for at, (left, right) in enumerate(shared, len(weights)):
                    np.add(sums[left], sums[right], out=sums[at])
                totals = np.stack([sums[query].sum(axis=0) for query in parts])
                best = np.argsort(-totals, axis=1, kind="stable")[:, :k]
                scores = np.take_along_axis(totals, best, axis=1)
                query, place = np.nonzero(scores > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query.astype(np.int32)), some.column("doc_id").take(pa.array(best[query, place])),
                     pa.array(scores[query, place])], ["at", "doc_id", "score"])

    return counts.mapInArrow(score, f"at int, doc_id {counts.schema['doc_id'].dataType.simpleString()}, score long")


def rank_for_queries(docs: DataFrame, queries: DataFrame, k: int = 10, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for each of ``queries(item_id, text)``.

    Scores grow with a term's count and rarity and shrink with the document's
    length, in whole numbers; equal ones are ranked by ``doc_id``.  Documents
    without an id, and null or empty texts, are not found; queries without a
    term that occurs give no rows.  ``at_once`` queries are answered together, and the
    documents are read again for each such block.
    """
    queries = stored(queries.select("item_id", text_of("text").alias("text")).withColumn("at", F.monotonically_increasing_id()), "queries")
    blocks = max(1, math.ceil(queries.count() / at_once))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("at"), F.lit(blocks)) == block).orderBy("at").collect()
        wanted = [(row.at, set(terms_of(row.text))) for row in rows]
        best = _rank(docs, wanted, k) if any(terms for _, terms in wanted) else None
        if best is not None:
            numbers = docs.sparkSession.createDataFrame([(i, row.at) for i, row in enumerate(rows)], "place int, query long")
            best = best.join(F.broadcast(numbers), F.col("at") == F.col("place")).select("query", "doc_id", "score")
            found = best if found is None else found.union(best)
    if found is None:
        found = docs.select(F.lit(0).cast("long").alias("query"), "doc_id", F.lit(0).cast("long").alias("score")).where("false")
    ranked = top_per_group(found, "query", [F.desc("score"), F.asc("doc_id")], k, ["query", "rank", "doc_id", "score"])
    return ranked.join(queries, ranked["query"] == queries["at"]).select("item_id", "rank", "doc_id", "score")
