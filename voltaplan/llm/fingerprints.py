"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the sorted array of the ``SIZE`` smallest distinct 64-bit hashes of all
five-word shingles of a text. Sketches of parts merge into the sketch of the whole, and two
sketches estimate how alike their texts are, how much of one lies in the other, and how
many distinct shingles a text has. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan.llm.common import free_name, read_table
from voltaplan.llm.sharding import keep_keys, order_key, plan_ranges

SIZE = 128
WIDTH = 5
# Text bytes per range when neighbouring documents are brought together.
RANGE_BYTES = 12 << 20
MOST_RANGES = 1 << 14

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, size: int = SIZE, width: int = WIDTH) -> Column:
    """Sketch of a text. Null and wordless texts give an empty array; a text with fewer
    than ``width`` words counts as one shingle."""
    def hashes(words: Column) -> Column:
        last = F.size(words) - width + 1
        starts = F.sequence(F.lit(1), F.greatest(last, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACE), lambda w: w != "")
    return _let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.slice(F.sort_array(F.array_distinct(hashes(w))), 1, size)))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two texts or parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_groups(df: DataFrame, keys: list[str], column: str, size: int = SIZE) -> DataFrame:
    """One merged sketch per group. A group of any size is merged in two steps, the first
    over slices of its rows, so no task holds all sketches of a large group."""
    piece = free_name(df, "slice")

    def fold(c: str) -> Column:
        return F.aggregate(F.collect_list(c), F.array().cast("array<bigint>"),
                           lambda done, one: merge(done, one, size)).alias(column)

    spread = F.pmod(F.xxhash64(column, F.monotonically_increasing_id()), F.lit(4096))
    return (df.withColumn(piece, spread).groupBy(*keys, piece).agg(fold(column))
            .groupBy(*keys).agg(fold(column)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles of two texts that both have (both empty: 1)."""
    both = F.size(F.array_intersect(a, b))
    return _let(merge(a, b, size), lambda u: F.when(F.size(u) == 0, F.lit(1.0)).when(
        both == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second also has (empty: 0)."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_neighbour(df: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, Window, Column]:
    """Place each row in a window beside the next row by descending id.

    Returns the rows, the window whose ``lead`` is that next row (after the last, the
    first), and a condition that tells the rows of ``df`` from the borrowed ones: each range
    of ids also holds the first rows of the range after it. A null id sorts last.
    """
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    sizes = keep_keys(df.select(order_key(order).alias("key"), (F.octet_length(F.coalesce(
        text_column, F.lit(""))) + 1).cast("long").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ranges = plan_ranges(sizes, max(1, min(MOST_RANGES, -(-total // RANGE_BYTES))), 0.1)
    place, borrowed, tie = (free_name(df, n) for n in ("id_range", "borrowed", "tie"))
    tops = {r["place"]: int(r["key"], 16) - (1 << 63) for r in sizes.groupBy(
        ranges.index(F.col("key")).alias("place")).agg(F.max("key").alias("key")).collect()}
    filled = sorted(tops)
    after = {tops[p]: q for p, q in zip(filled, filled[1:] + filled[:1])}
    own = F.struct(ranges.index(order_key(order)).alias(place), F.lit(False).alias(borrowed))
    lends = F.create_map(*(F.lit(x) for pair in after.items() for x in pair)) if after else \
        F.lit(None).cast("map<bigint,int>")
    lent = F.struct(lends[order].alias(place), F.lit(True).alias(borrowed))
    rows = df.select("*", F.xxhash64(text_column).alias(tie), F.inline(F.when(
        lends[order].isNull(), F.array(own)).otherwise(F.array(own, lent))))
    window = Window.partitionBy(place).orderBy(borrowed, order.desc(), tie)
    return rows, window, ~F.col(borrowed)


def run_fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it whose second half comes from its
    neighbour, and compare the document with both."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows, window, own = with_neighbour(docs, "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.lead("text").over(window), F.lit(1), half))
    rows = (rows.withColumn("edited", edited).withColumn("marks", sketch(F.col("text")))
            .withColumn("next_marks", F.lead("marks").over(window)).filter(own)
            .withColumn("edited_marks", sketch(F.col("edited"))))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        resemblance(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        resemblance(F.col("marks"), F.col("next_marks")).alias("near_next"))
