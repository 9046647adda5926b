"""Near-duplicate documents by SimHash fingerprints, as a self-join of binary tries.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word shingles. Two
fingerprints with at most ``BUDGET`` differing bits link their documents.

All distinct fingerprints form a binary trie. The join starts with a pair of equal nodes and
goes down in both nodes of a pair at once: it adds up the bits in which they differ and drops a
pair as soon as these exceed the budget. Of three differing bits at most one lies in the first or
at most one in the second half of a fingerprint, so the join runs over two tries, one per half
put first, and allows one difference in the upper half of each. That leaves few pairs of nodes.

The subtrees of a trie are the groups that Spark deals to tasks. One with too many fingerprints
is cut further down. A fingerprint also goes to the subtrees that differ from its own in one bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.llm import words as W
from voltaplan.llm.common import read_table
from voltaplan.llm.components import connected_components
from voltaplan.session import new_run_dir

WIDTH = 3
SEED = 42
BUDGET = 3
HALF = 32
# Depths at which a trie can be cut, and the most fingerprints of a subtree before the next cut.
CUTS = (8, 16, 24, 32)
MOST_IN_SUBTREE = 100_000
# Shingles hashed, and node pairs taken further, at once.
SHINGLES_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 1 << 16
# Fingerprints that may be sent to every task with their component (16 bytes each).
MOST_SENT = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


# ---------------------------------------------------------------- fingerprints

def majority_bits(column: pa.Array, width: int = WIDTH) -> np.ndarray:
    """The fingerprint of each text: a bit is 1 if more than half of the shingle hashes have it.

    Shingles are ``width`` lower-cased words joined by spaces, repeats included. A text with fewer
    words is one shingle; null and wordless texts have fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    found = W.scan(column, folded=False)
    n_docs = len(found.offsets) - 1
    size = found.end - found.start
    start = np.cumsum(size + 1) - size - 1
    joined = np.full(int(size.sum()) + len(size), 32, np.uint8)
    inside = np.ones(len(joined), bool)
    inside[start + size] = False
    joined[inside] = _LOWER[found.data[~W.WHITE[found.data]]]
    body = joined.tobytes()

    n_words = np.bincount(found.doc, minlength=n_docs)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    doc = np.repeat(np.arange(n_docs), n_shingles)
    within = np.arange(len(doc)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    first = (np.cumsum(n_words) - n_words)[doc] + within
    last = first + np.minimum(n_words, width)[doc] - 1
    opens, closes = start[first], (start + size)[last]
    counts = np.zeros((n_docs, 64), np.int64)
    for low in range(0, len(doc), SHINGLES_AT_ONCE):
        part = slice(low, low + SHINGLES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(body[a:b], SEED) for a, b in
                           zip(opens[part].tolist(), closes[part].tolist())], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        texts, at = np.unique(doc[part], return_index=True)
        counts[texts] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > n_shingles[:, None], axis=1).view(">u8").reshape(-1).astype(np.uint64)


def fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""
    def mark(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(majority_bits(batch.column(1), width).view(np.int64))],
                ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(mark, "doc_id long, bits long")


# ---------------------------------------------------------------- subtrees

def _top(values: np.ndarray, depth) -> np.ndarray:
    """The first ``depth`` bits of each value behind a leading 1, a number for that trie node."""
    depth = np.asarray(depth).astype(np.uint64)
    return (values >> (np.uint64(64) - depth)) | (np.uint64(1) << depth)


def _turned(column: str) -> F.Column:
    """A fingerprint with its halves exchanged."""
    c = F.col(column)
    return F.shiftleft(c, HALF).bitwiseOR(F.shiftrightunsigned(c, HALF))


def full_nodes(entries: DataFrame) -> dict[int, np.ndarray]:
    """For each trie, the nodes that hold too many fingerprints to stay one subtree.

    There are at most 4 / ``MOST_IN_SUBTREE`` of them for each fingerprint.
    """
    out = {0: [], 1: []}
    for depth in CUTS[:-1]:
        node = F.shiftrightunsigned("bits", 64 - depth) + F.lit(1 << depth)
        for row in entries.groupBy("trie", node.alias("node")).count() \
                .filter(F.col("count") > MOST_IN_SUBTREE).collect():
            out[row["trie"]].append(row["node"])
    return {trie: np.array(sorted(nodes), np.uint64) for trie, nodes in out.items()}


def subtree_depth(values: np.ndarray, full: np.ndarray) -> np.ndarray:
    """The depth of the subtree that each value lies in."""
    depth = np.full(len(values), CUTS[0])
    for here, below in zip(CUTS, CUTS[1:]):
        depth = np.where((depth == here) & W.look_up(full, _top(values, here))[1], below, depth)
    return depth


def deal(entries: DataFrame, full: dict[int, np.ndarray]) -> DataFrame:
    """Each fingerprint once per subtree that it meets others in: its own, and every one
    that lacks one of its bits."""
    def send(batches):
        for batch in batches:
            tries = batch.column(0).to_numpy()
            values = batch.column(1).to_numpy().view(np.uint64)
            for trie in (0, 1):
                own = np.flatnonzero(tries == trie)
                x = values[own]
                rows, nodes = [own], [_top(x, subtree_depth(x, full[trie]))]
                for place in range(CUTS[-1]):
                    bit = np.uint64(1 << (63 - place))
                    there = x & ~bit
                    depth = subtree_depth(there, full[trie])
                    go = ((x & bit) > 0) & (place < depth)
                    rows.append(own[go])
                    nodes.append(_top(there[go], depth[go]))
                at, node = np.concatenate(rows), np.concatenate(nodes).view(np.int64)
                moved = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([moved.column(0), pa.array(node), *moved.columns[1:]],
                                                 ["trie", "node", "bits", "id"])

    return entries.mapInArrow(send, "trie int, node long, bits long, id long")


# ---------------------------------------------------------------- the join in one subtree

class _Families:
    """Which fingerprints of a sorted array are linked already."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self._changes = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        pairs = np.unique(np.sort(np.stack([self.label[a], self.label[b]]), axis=0), axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.shape[1]:
            return
        root = np.arange(len(self.label))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for x, y in pairs.T.tolist():
            x, y = find(x), find(y)
            root[max(x, y)] = min(x, y)
        while (root != root[root]).any():
            root = root[root]
        self.label = root[self.label]
        self._changes = np.concatenate([[0], np.cumsum(self.label[1:] != self.label[:-1])])

    def together(self, a0, a1, b0, b1) -> np.ndarray:
        """True where all fingerprints of both ranges are linked with each other."""
        same = self._changes
        return ((same[a0] == same[a1 - 1]) & (same[b0] == same[b1 - 1]) & (self.label[a0] == self.label[b0]))


def join_subtree(values: np.ndarray, node: int, budget: int = BUDGET) -> np.ndarray:
    """A family number for each value of a subtree: equal for those that links connect.

    ``values`` are sorted distinct fingerprints: those below ``node`` and those of subtrees that
    have one more bit. Pairs of nodes are ranges of the sorted values. Those whose values are
    all linked already are not taken further, so a large family costs little more than its size.
    """
    families = _Families(len(values))
    depth = int(node).bit_length() - 1
    base = (int(node) - (1 << depth)) << (64 - depth)
    tops = [base] + [base | 1 << (63 - p) for p in range(depth) if not base >> (63 - p) & 1]
    last = [top + (1 << (64 - depth)) - 1 for top in tops]
    low = np.searchsorted(values, np.array(tops, np.uint64))
    high = np.searchsorted(values, np.array(last, np.uint64), side="right")
    apart = np.array([0] + [1] * (len(tops) - 1))
    own = np.zeros(len(tops), np.int64)
    start = np.stack([own + low[0], own + high[0], low, high, apart])
    stack = [(depth, start[:, (start[0] < start[1]) & (start[2] < start[3])])]
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack.append((level, pairs[:, PAIRS_AT_ONCE:]))
            pairs = pairs[:, :PAIRS_AT_ONCE]
        a0, a1, b0, b1, differ = pairs = pairs[:, ~families.together(*pairs[:4])]
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = np.bitwise_count(values[x] ^ values[y]) <= budget
        families.join(x[near], y[near])
        a0, a1, b0, b1, differ = pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(1 << (63 - level))
        clear = ~((bit << np.uint64(1)) - np.uint64(1)) if level else np.uint64(0)
        am = np.searchsorted(values, (values[a0] & clear) | bit)
        bm = np.searchsorted(values, (values[b0] & clear) | bit)
        cross = a0 != b0  # a node paired with itself needs its two halves paired only once
        below = np.concatenate([
            np.stack([a0, am, b0, bm, differ]), np.stack([am, a1, bm, b1, differ]),
            np.stack([a0, am, bm, b1, differ + 1]), np.stack([am, a1, b0, bm, differ + 1])[:, cross]], axis=1)
        allowed = 1 if level < HALF else budget
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= allowed)]
        stack.append((level + 1, below))
    return families.label


def _links(table: pa.Table) -> pa.Table:
    """The links of one subtree, each family as a star."""
    order = np.argsort(table["bits"].to_numpy().view(np.uint64))
    values = table["bits"].to_numpy().view(np.uint64)[order]
    ids = table["id"].to_numpy()[order]
    label = join_subtree(values, table["node"][0].as_py())
    linked = label != np.arange(len(label))
    return pa.table({"a": ids[linked], "b": ids[label[linked]]})


# ---------------------------------------------------------------- documents

def similar_fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    The component is the smallest ``doc_id`` reachable by links of at most three differing bits.
    Texts without words all have fingerprint 0 and link like others. Rows that repeat a ``doc_id``
    each keep their own fingerprint and join its components. Rows with a null ``doc_id`` have no
    component. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "similar-fingerprints")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = keep(fingerprints(docs, width), "rows")
    known = rows.filter("doc_id is not null")
    marks = keep(known.groupBy("bits").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")), "marks")
    entries = marks.select(F.lit(0).alias("trie"), "bits", "id").unionByName(
        marks.select(F.lit(1).alias("trie"), _turned("bits").alias("bits"), "id"))
    # Subtrees are small in bytes but not in work, so their number of tasks is fixed.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    links = deal(entries, full_nodes(entries)).repartition(tasks, "trie", "node") \
        .groupBy("trie", "node").applyInArrow(_links, "a long, b long")
    repeated = known.groupBy("doc_id").agg(F.min("bits").alias("x"), F.max("bits").alias("y")).filter("x <> y")
    if not repeated.isEmpty():
        own = known.join(repeated.select("doc_id"), "doc_id").join(marks, "bits")
        links = links.unionByName(own.select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    parts = connected_components(links)
    shared = keep(marks.join(parts, F.col("id") == F.col("node"), "left").filter("n > 1 or component is not null")
                  .select("bits", F.coalesce("component", "id").alias("component")), "shared")
    if shared.count() <= MOST_SENT:
        shared = F.broadcast(shared)
    return rows.join(shared, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def run_similar_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document and put those at most three bits apart into one component."""
    return similar_fingerprints(read_table(spark, base, "documents"))
