"""Ranked lexical search of all documents for a set of query texts, scoring equal documents once.

Only the terms of the queries matter for a score, so a document becomes the bag of these terms
with their counts, and a number ``m`` that stands for its length. Documents with equal bags and
``m`` form a class: they are found by hash and compared in full. A class is scored once per
query, against all queries in one pass, and each task passes on only its best classes. The best
classes are then expanded to their documents in ascending order of id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan.llm import words as W
from voltaplan.llm.common import read_table
from voltaplan.session import new_run_dir

BEST = 10
# Query texts whose terms are sent to all tasks together; more are handled in several passes.
QUERIES_AT_ONCE = 2000
# Rows scored at once.
ROWS_AT_ONCE = 512

# Terms are runs of ASCII letters and digits and of everything outside ASCII.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Vocabulary:
    """The distinct terms of the query texts, and which of them each query has."""

    def __init__(self, texts: list[str | None]):
        found = W.scan(pa.array(texts, pa.string()), breaks=_BREAKS)
        self.terms, column = np.unique(found.hash, return_inverse=True)
        pairs = np.unique(np.stack([found.doc, column]), axis=1)
        self.queries = [pairs[1, pairs[0] == q] for q in range(len(texts))]


def bags(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and ``bag`` of every row.

    A bag is the sorted positions in ``terms`` of the terms that occur, then their counts, as
    32-bit integers. A null text has no terms.
    """
    def count(batches):
        for batch in batches:
            found = W.scan(batch.column(1), breaks=_BREAKS)
            n = np.bincount(found.doc, minlength=batch.num_rows)
            at, known = W.look_up(terms, found.hash)
            cell, times = np.unique(found.doc[known] * len(terms) + at[known], return_counts=True)
            doc, place = np.divmod(cell, max(len(terms), 1))
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            both = np.stack([place, times]).astype("<i4")
            packed = [both[:, a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(packed, pa.binary())],
                                             ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(count, "doc_id long, n long, bag binary")


def _cells(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every cell of some bags."""
    parts = [np.frombuffer(b, "<i4").reshape(2, -1) for b in packed]
    row = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
    term, count = np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1).astype(np.int64)
    return row, term, count


def document_counts(rows: DataFrame, n_terms: int) -> np.ndarray:
    """How many rows of :func:`bags` hold each term."""
    def count(batches):
        seen = np.zeros(n_terms, np.int64)
        for batch in batches:
            seen += np.bincount(_cells(batch.column(0).to_pylist())[1], minlength=n_terms)
        term = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(seen[term])], ["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for row in rows.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def best_classes(classes: DataFrame, queries: list[np.ndarray], weights: np.ndarray, best: int) -> DataFrame:
    """For each query, the ``best`` classes of every task: ``query``, ``class`` and ``score``.

    ``class`` is the smallest id of a class. Equal scores are ordered by it.
    """
    columns = np.concatenate(queries) if queries else np.zeros(0, np.int64)
    sizes = np.array([len(q) for q in queries])
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]

    def score(batches):
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(filled)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                ids, m = part.column(0).to_numpy(), part.column(1).to_numpy()
                row, term, tf = _cells(part.column(2).to_pylist())
                gain = np.zeros((len(weights), part.num_rows), np.int64)
                gain[term, row] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
                scores = np.add.reduceat(gain[columns], starts, axis=0)
                for q, own in enumerate(scores):
                    held, names = top[q]
                    low_mark = held[-1] if len(held) == best else 1
                    good = np.flatnonzero(own >= low_mark)
                    if len(good):
                        held, names = np.append(held, own[good]), np.append(names, ids[good])
                        order = np.lexsort((names, -held))[:best]
                        top[q] = held[order], names[order]
        for q, (held, names) in zip(filled.tolist(), top):
            yield pa.RecordBatch.from_arrays([pa.array([q] * len(held), pa.int32()), pa.array(names), pa.array(held)],
                                             ["query", "class", "score"])

    if not len(filled):
        return classes.sparkSession.createDataFrame([], "query int, class long, score long")
    return classes.mapInArrow(score, "query int, class long, score long")


def search(docs: DataFrame, texts: list[str | None], best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query text: ``query`` (its place), ``rank``, ``doc_id``, ``score``.

    Documents without a term of the query are not returned, and equal scores are ordered by
    ascending ``doc_id``. Rows with a null ``doc_id`` count towards the frequencies but are never
    returned. Rows that repeat an id count as documents of their own.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "search")
    vocabulary = Vocabulary(texts)

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = keep(bags(docs, vocabulary.terms), "bags")
    documents, length = rows.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = document_counts(rows, len(vocabulary.terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held],
                       np.int64)
    m = F.expr(f"10 + (90 * n * {documents}L) div {length or 1}L").alias("m")
    rows = rows.filter("doc_id is not null and length(bag) > 0").select("doc_id", m, "bag")
    classes = keep(rows.groupBy("bag", "m").agg(F.min("doc_id").alias("class")), "classes")
    place = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    chosen = keep(best_classes(classes.select("class", "m", "bag"), vocabulary.queries, weights, best)
                  .withColumn("place", F.row_number().over(place)).filter(F.col("place") <= best), "chosen")
    # At most ``best`` classes per query, so they can be sent to all tasks.
    named = classes.join(F.broadcast(chosen.select("class").distinct()), "class")
    order = Window.partitionBy("class").orderBy("doc_id")
    members = rows.join(F.broadcast(named), ["bag", "m"]).select("class", "doc_id") \
        .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= best).drop("place")
    rank = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return chosen.drop("place").join(members, "class").withColumn("rank", F.row_number().over(rank)) \
        .filter(F.col("rank") <= best).select("query", "rank", "doc_id", "score")


def search_items(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """:func:`search` for every row of ``items`` (``item_id`` and ``text``), by its ``item_id``.

    Of rows that repeat an ``item_id`` the text that sorts first counts.
    """
    spark = docs.sparkSession
    items = items.groupBy("item_id").agg(F.min("text").alias("text"))
    passes = -(-items.count() // QUERIES_AT_ONCE)
    found = []
    for k in range(max(passes, 1)):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(max(passes, 1))) == k).collect()
        names = spark.createDataFrame([(q, r["item_id"]) for q, r in enumerate(part)],
                                      f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(search(docs, [r["text"] for r in part], best).join(F.broadcast(names), "query"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("item_id", "rank", "doc_id", "score")


def run_search_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
