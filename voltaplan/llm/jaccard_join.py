"""Exact similarity join of documents by their word shingles, as a grouped prefix join.

Two sets with a Jaccard similarity of at least ``t`` share one of their first
``n - ceil(t n) + 1`` members under any common order. Common shingles come last in the
order, so prefixes hold rare ones.

1. Documents with equal sets form a class; classes with equal prefixes and size form a group.
2. Groups meet on a shared prefix shingle, if what follows it allows the similarity. Each group is
   first compared with one hub per shingle only, and its members with its own first member.
   Large families of near copies join up here, at a cost in proportion to their size.
3. What still lies in different components and shares a prefix shingle is expanded to its
   members and verified pair by pair, members of the same group as well. So no link between
   different components is missed.

Each step is written for the next ones, and removed after the last that reads it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan.llm import words as W
from voltaplan.llm.common import read_table, without
from voltaplan.llm.components import connected_components
from voltaplan.session import StepTables

WIDTH = 5
PERCENT = 80
# A shingle this frequent among the documents of one batch counts as common. The commonest
# ones are put last in the order of shingles; the number only affects speed, not results.
COMMON_IN_BATCH = 6
MOST_COMMON = 200_000
# Cells of the counts that rule out most pairs before their sets are compared.
CELLS = 512
# Ids that may be sent to every task to pick documents (16 bytes each).
MOST_BROADCAST_IDS = 1_000_000


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64, copy=False).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(
        _signed(np.concatenate(values)) if values else np.zeros(0, np.int64)))


def common_shingles(texts: DataFrame, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted by hash, and the rank of each (commonest last)."""
    def count(batches):
        for batch in batches:
            sets = {s.tobytes(): s for s in W.shingle_sets(W.scan(batch.column(0)), width)}
            shingle, times = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]),
                                       return_counts=True)
            often = times >= COMMON_IN_BATCH
            yield pa.RecordBatch.from_arrays([pa.array(_signed(shingle[often])), pa.array(times[often])],
                                             ["shingle", "n"])

    rows = (texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toArrow())
    shingle = rows["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], (len(shingle) - np.arange(len(shingle)))[order]


def prefixes(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], width: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``n`` (set size), ``set_key``, ``group_key`` and ``prefix``."""
    names, ranks = common

    def cut(batches):
        for batch in batches:
            sets = W.shingle_sets(W.scan(batch.column(1)), width)
            keys, groups, heads = [], [], []
            for own in sets:
                n = len(own)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                if len(names) and n:
                    at = np.minimum(np.searchsorted(names, own), len(names) - 1)
                    rank = np.where(names[at] == own, ranks[at], 0)
                    head = own[np.lexsort((own, rank))[:keep]] if rank.any() else own[:keep]
                else:
                    head = own[:keep]
                size = np.uint64(n)
                keys.append(W.mix(np.array([W.mix(own).sum(dtype=np.uint64) + size]))[0])
                groups.append(W.mix(np.array([W.mix(head ^ np.uint64(7)).sum(dtype=np.uint64) + size]))[0])
                heads.append(head)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(_signed(np.array(keys, np.uint64))), pa.array(_signed(np.array(groups, np.uint64))),
                 _lists(heads)], ["doc_id", "n", "set_key", "group_key", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, n long, set_key long, group_key long, prefix array<long>")


def _spread(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of ``CELLS`` cells; two sets share at most the sum of the minima."""
    cells = np.bincount((shingles % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    return np.minimum(cells, 0xFFFF).astype("<u2").tobytes()


def _texts_of(pairs: DataFrame, docs: DataFrame, tables: StepTables, name: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``pairs``; their ids become the table ``name``."""
    ids = tables.keep(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), name)
    if ids.count() <= MOST_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")


def _verified(pairs: DataFrame, docs: DataFrame, tables: StepTables, name: str, width: int,
              percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose shingle sets are similar enough, as the table ``name``.

    Counts of shingles rule out most pairs, so whole sets are only written for the few documents left.
    """
    def spreads(batches):
        for batch in batches:
            found = W.shingle_sets(W.scan(batch.column(1)), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_spread(s) for s in found], pa.binary())], ["id", "spread"])

    def sets(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(W.shingle_sets(W.scan(batch.column(1)), width))], ["id", "shingles"])

    def possible(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), "<u2").reshape(-1, CELLS).astype(np.int64)
                    for c in batch.columns[2:])
            full = (np.maximum(x, y) == 0xFFFF).any(axis=1)
            reach = (100 + percent) * np.minimum(x, y).sum(axis=1) >= percent * (x.sum(axis=1) + y.sum(axis=1))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(reach | full))

    counts = tables.keep(_texts_of(pairs, docs, tables, f"{name}-ids").mapInArrow(
        spreads, "id long, spread binary"), f"{name}-counts")
    pairs = tables.keep(pairs.join(counts.select(F.col("id").alias("a"), F.col("spread").alias("x")), "a")
                        .join(counts.select(F.col("id").alias("b"), F.col("spread").alias("y")), "b")
                        .select("a", "b", "x", "y").mapInArrow(possible, "a long, b long"), f"{name}-possible")
    tables.drop(f"{name}-ids", f"{name}-counts")
    found = tables.keep(_texts_of(pairs, docs, tables, f"{name}-left").mapInArrow(
        sets, "id long, shingles array<long>"), f"{name}-sets")
    left = found.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = found.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    links = tables.keep(pairs.join(left, "a").join(right, "b")
                        .filter(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"), name)
    tables.drop(f"{name}-possible", f"{name}-left", f"{name}-sets")
    return links


def one_text_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with only the text that sorts first of each repeated ``doc_id``."""
    repeated = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return docs
    first = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(first)


def similar_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest ``doc_id`` reachable by links).

    Documents link when their distinct ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` per cent. Null and wordless texts have no shingles and no links.
    ``doc_id`` should be unique: rows that repeat one share its links, by the text that sorts
    first. Rows with a null ``doc_id`` are returned without a component. Other columns are left out.
    """
    tables = StepTables(docs.sparkSession, "similar-texts")
    keep = tables.keep
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    single = one_text_per_id(docs)
    # Nothing before the first common shingle is shared, so what follows it in both must suffice.
    can_link = f"{100 + percent} * least(p.n - p.at, q.n - q.at) >= {percent} * (p.n + q.n)"

    rows = keep(prefixes(docs, common_shingles(docs, width), width, percent), "rows")
    known = rows.filter("n > 0 and doc_id is not null")
    classes = keep(known.groupBy("set_key", "group_key", "n").agg(F.min("doc_id").alias("id")), "classes")
    groups = keep(known.groupBy("group_key", "n").agg(
        F.min(F.struct("doc_id", "prefix")).alias("first"),
        (F.min("set_key") < F.max("set_key")).alias("mixed")), "groups")
    rows = keep(rows.drop("prefix"), "sizes")
    tables.drop("rows")
    # Most shingles occur in one group; only the others are worth keeping, and the first one of
    # each group with several classes, on which its own members meet.
    met = groups.select(F.col("first.doc_id").alias("id"), "mixed", F.posexplode("first.prefix").alias("at", "shingle"))
    shared = keep(met.withColumn("m", F.count("*").over(Window.partitionBy("shingle")))
                  .filter("m > 1 or mixed and at = 0").select("shingle", "id", "at"), "shared")
    tables.drop("groups")
    heads = classes.groupBy("group_key", "n").agg(F.min("id").alias("id"))
    postings = keep(shared.join(heads, "id"), "postings")
    tables.drop("shared")
    copies = rows.filter("n > 0 and doc_id is not null").join(classes.select("set_key", "id"), "set_key").select(
        F.col("doc_id").alias("a"), F.col("id").alias("b"))

    # Each group's members against one hub per shingle, and against the group's first member.
    hubs = postings.groupBy("shingle").agg(F.min(F.struct("id", "n", "at")).alias("hub")).select("shingle", "hub.*")
    near = postings.alias("p").join(hubs.alias("q"), "shingle").filter(can_link).select(
        "p.group_key", F.col("q.id").alias("b"))
    firsts = classes.groupBy("group_key").agg(F.min("id").alias("b"))
    first_pairs = keep(near.unionByName(firsts).distinct().join(classes, "group_key").select(
        F.col("id").alias("a"), "b").filter("a <> b").distinct(), "first-pairs")
    links = _verified(first_pairs, single, tables, "hub-links", width, percent)

    # All other members that share a prefix shingle but lie in different components.
    parts = connected_components(links)
    placed = keep(classes.join(parts, F.col("id") == F.col("node"), "left").select(
        "group_key", "id", "n", F.coalesce("component", "id").alias("part")), "placed")
    mixed = postings.select("shingle", "group_key", "at").join(placed, "group_key")
    torn = mixed.groupBy("shingle").agg(F.min("part").alias("x"), F.max("part").alias("y")) \
        .filter("x <> y").select("shingle")
    mixed = keep(mixed.join(torn, "shingle").select("shingle", "id", "n", "at", "part"), "mixed")
    tables.drop("postings", "placed")
    met = mixed.groupBy("shingle", "part").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    meetings = met.alias("p").join(met.alias("q"), "shingle").filter(
        f"p.part < q.part and 100 * p.high >= {percent} * q.low and 100 * q.high >= {percent} * p.low"
    ).select("shingle", F.col("p.part").alias("x"), F.col("q.part").alias("y"))
    rest = (meetings.join(mixed.select("shingle", F.col("part").alias("x"), F.struct("id", "n", "at").alias("p")),
                          ["shingle", "x"])
            .join(mixed.select("shingle", F.col("part").alias("y"), F.struct("id", "n", "at").alias("q")),
                  ["shingle", "y"])
            .filter(can_link).select(F.col("p.id").alias("a"), F.col("q.id").alias("b")).distinct()
            .join(first_pairs.select("a", "b").union(first_pairs.select("b", "a")), ["a", "b"], "left_anti"))
    rest = keep(rest, "rest-pairs")
    tables.drop("mixed", "first-pairs")
    more = _verified(rest, single, tables, "more-links", width, percent)

    whole = connected_components(links.union(more).union(copies))
    tables.drop("classes", "rest-pairs", "hub-links", "more-links")
    return rows.join(whole, rows["doc_id"] == whole["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stand for their component.

    The document with the smallest id stays. Rows that repeat both its id and its text are
    reduced to one; rows with a null ``doc_id`` stay.
    """
    dropped = similar_components(docs).filter("doc_id <> component_id").select("doc_id")
    kept = without(docs, dropped, {"doc_id": docs["doc_id"].cast("long")})
    repeated = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns)
                              .dropDuplicates(["doc_id", "text"]))


def run_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of near-duplicate documents: five-word shingles, similarity of 0.8 or more."""
    return similar_components(read_table(spark, base, "documents"))
