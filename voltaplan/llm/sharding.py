"""Histogram sort: exact, balanced shards of a sorted table with one exchange.

Row keys are ordered strings. The job counts the exact bytes and rows below candidate
boundaries (key prefixes) over all partitions, looks closer only into the prefixes that hold
a wanted boundary, and stops when every boundary is within tolerance. The counts then give
each range's position, so one exchange both places the rows and numbers them.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan.llm.common import free_name, read_table
from voltaplan.session import new_run_dir

SHARDS = 16
# Largest accepted distance of a boundary from its ideal place, as a share of a shard.
TOLERANCE = 0.002
# Bytes sorted together in one task; a larger shard is sorted as several ranges.
RANGE_BYTES = 16 << 20
MOST_RANGES = 1 << 14

_DIGITS = 3  # hexadecimal digits of the first probes, which all boundaries share
_AFTER = "g"  # sorts after every digit


def order_key(*parts: Column) -> Column:
    """A string that sorts like the given 64-bit integers, first part first (null: smallest)."""
    low = -(1 << 63)
    return F.concat(*(F.lpad(F.hex(F.coalesce(p.cast("long"), F.lit(low)).bitwiseXOR(F.lit(low))),
                             16, "0") for p in parts))


@dataclass(frozen=True)
class Ranges:
    """Boundaries between key ranges, and the exact rows and bytes below each."""

    skip: int
    cuts: list[str]
    rows_below: list[int]
    bytes_below: list[int]

    def index(self, key: Column) -> Column:
        """The range of a key: the number of boundaries at or below it."""
        if not self.cuts:
            return F.lit(0)
        heads = [int(c[self.skip:self.skip + _DIGITS], 16) for c in self.cuts]
        below = ",".join(str(bisect_right(heads, d - 1)) for d in range(16 ** _DIGITS))
        digit = F.conv(F.substring(key, self.skip + 1, _DIGITS), 16, 10).cast("int")
        own: dict[int, list[str]] = {}
        for head, cut in zip(heads, self.cuts):
            own.setdefault(head, []).append(cut)
        close = F.create_map(*(x for head, cuts in own.items() for x in
                               (F.lit(head), F.array(*map(F.lit, cuts)))))
        passed = F.size(F.filter(close[digit], lambda cut: cut <= key))
        return (F.element_at(F.split(F.lit(below), ","), digit + 1).cast("int")
                + F.greatest(passed, F.lit(0)))


def count_below(keys: DataFrame, prefixes: list[str], digits: int) -> dict[str, list]:
    """Exact bytes and rows between probes: each prefix is probed at every value of its next digits.

    Returns each prefix's filled cells in key order, with their smallest and largest key.
    """
    cell = F.lit(None).cast("string")
    for length in {len(p) for p in prefixes}:
        inside = F.substring("key", 1, length).isin([p for p in prefixes if len(p) == length])
        cell = F.when(inside, F.substring("key", 1, length + digits)).otherwise(cell)
    cells: dict[str, list] = {p: [] for p in prefixes}
    counted = keys.withColumn("cell", cell).filter(F.col("cell").isNotNull()).groupBy("cell").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("key").alias("first"),
        F.max("key").alias("last"))
    for row in sorted(counted.collect(), key=lambda r: r["cell"]):
        cells[row["cell"][:-digits]].append(row)
    return cells


def plan_ranges(keys: DataFrame, count: int, tolerance: float = TOLERANCE) -> Ranges:
    """Cut the rows of ``keys`` (``key``, ``size``) into ``count`` key ranges of near equal size.

    After 4096 probes for all boundaries together, each boundary that is still open gets 16 new
    probes a round, between the two that enclose it. So the driver sees a number of rows that
    grows with ``count`` alone. Probes skip the digits that all keys between them share, which
    keeps the rounds few where many keys are close. Rows with equal keys stay in one range.
    """
    first = keys.agg(F.min("key").alias("a"), F.max("key").alias("z"),
                     F.sum("size").alias("size")).first()
    if first["a"] is None or first["a"] == first["z"] or count < 2:
        return Ranges(0, [], [], [])
    length, total = len(first["a"]), first["size"]
    skip = min(len(commonprefix([first["a"], first["z"]])), length - _DIGITS)
    slack = tolerance * total / count
    # prefix -> bytes below it, rows below it, boundaries wanted inside, in ascending order
    open_ = {first["a"][:skip]: (0, 0, [total * j / count for j in range(1, count)])}
    found: dict[str, tuple[int, int]] = {}
    digits = _DIGITS
    while open_:
        cells = count_below(keys, list(open_), digits)
        still: dict[str, tuple[int, int, list[float]]] = {}
        for prefix, (bytes_, rows, wanted) in open_.items():
            done = 0
            for cell in cells[prefix]:
                upto = bytes_ + cell["size"]
                while done < len(wanted) and wanted[done] < upto:
                    target, done = wanted[done], done + 1
                    if min(target - bytes_, upto - target) > slack and cell["first"] != cell["last"]:
                        inner = commonprefix([cell["first"], cell["last"]])
                        still.setdefault(inner, (bytes_, rows, []))[2].append(target)
                    elif target - bytes_ <= upto - target:
                        found[cell["cell"]] = (rows, bytes_)
                    else:
                        found[cell["cell"] + _AFTER] = (rows + cell["rows"], upto)
                bytes_, rows = upto, rows + cell["rows"]
        open_, digits = still, 1
    cuts = sorted(found)
    return Ranges(skip, cuts, [found[c][0] for c in cuts], [found[c][1] for c in cuts])


def keep_keys(keys: DataFrame) -> DataFrame:
    """The columns ``key`` and ``size`` as a written table, so that no round of probes reads the texts again."""
    path = f"{new_run_dir(keys.sparkSession, 'shard-keys')}/keys"
    keys.select("key", F.coalesce("size", F.lit(0)).alias("size")).write.parquet(path)
    return keys.sparkSession.read.parquet(path)


def shard_by_size(df: DataFrame, key: Column, size: Column, shards: int = SHARDS,
                  tolerance: float = TOLERANCE) -> DataFrame:
    """Deal the rows of ``df`` into ``shards`` key ranges of near equal total size.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard by ``key``, gapless
    from 0); both replace columns of that name. ``key`` must be an :func:`order_key`. Rows of
    one key stay together, so put a distinguishing column last in the key if one value can
    outweigh a shard. Null sizes count as zero; an empty table gives an empty result.
    """
    df = df.drop("shard", "slot")
    name, place = free_name(df, "order_key"), free_name(df, "key_range")
    keyed = df.withColumn(name, key)
    keys = keep_keys(keyed.select(F.col(name).alias("key"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, min(MOST_RANGES // shards, -(-total // (shards * RANGE_BYTES))))
    ranges = plan_ranges(keys, shards * parts, tolerance)
    # Which shard each range belongs to, from the exact bytes below it.
    rows_below, bytes_below = [0, *ranges.rows_below], [0, *ranges.bytes_below]
    shard = [min(shards - 1, round(b * shards * parts / max(1, total)) // parts) for b in bytes_below]
    first = {s: rows_below[i] for i, s in reversed(list(enumerate(shard)))}
    lead = [below - first[s] for below, s in zip(rows_below, shard)]

    def pick(values: list[int]) -> Column:
        return F.element_at(F.split(F.lit(",".join(map(str, values))), ","), F.col(place) + 1)

    order = Window.partitionBy(place).orderBy(name)
    return (keyed.withColumn(place, ranges.index(F.col(name)))
            .withColumn("slot", F.row_number().over(order) - 1 + pick(lead).cast("long"))
            .withColumn("shard", pick(shard).cast("int"))
            .drop(name, place))


def run_shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shard all documents by content: equal texts lie in one shard, or in adjacent ones at a boundary."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    sharded = shard_by_size(docs, order_key(F.xxhash64(text), F.col("doc_id")), size)
    return sharded.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
