"""Quality rules: length and repetition inside a text, and lines shared across documents.

Lines that many different documents of one host share are boilerplate: menus, notices,
licence lines. The job hashes normalised lines, counts the distinct documents per host that
hold each, removes lines above the limit, and rejects a document that loses most of its
words. Exact copies of a document count once for their lines.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.llm import words as W
from voltaplan.llm.common import free_name, read_table, without
from voltaplan.session import new_run_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Different documents of one host that may hold a line before it is removed.
LINE_LIMIT = 20
# Share of its words that a document may lose with the removed lines.
MAX_LOST = 0.5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_LEADING = (np.arange(256) & 0xC0) != 0x80
_BLANK = " \t\n\v\f\r"

FACTS_SCHEMA = ("doc_id long, text_key long, host string, n_words long, word_chars long, "
                "n_symbols long, n_dup_lines long, n_repeat_words long, "
                "lines array<long>, line_words array<long>")


def _repeated_words(words: W.Words) -> np.ndarray:
    """Per word, whether it lies in a three-word window found more than once in its text."""
    covered = np.zeros(len(words.hash), bool)
    windows = W.window_hashes(words.hash, 3)
    inside = np.flatnonzero(words.doc[:len(windows)] == words.doc[2:]) if len(windows) else []
    if len(inside):
        key = W.mix(windows[inside] + words.doc[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, kind, times = np.unique(key, return_inverse=True, return_counts=True)
        again = inside[times[kind] > 1]
        for k in range(3):
            covered[again + k] = True
    return covered


def _line_key(line: str) -> tuple[int, int]:
    """Hash of a line without regard to case and spacing, and its number of words."""
    words = line.lower().split()
    digest = hashlib.blake2b(" ".join(words).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True), len(words)


def _lines(text: str | None) -> tuple[int, dict[int, int]]:
    """Lines equal to an earlier one, and the words of each distinct normalised line."""
    seen: set[str] = set()
    repeated, words = 0, {}
    for line in (text or "").split("\n"):
        if line in seen:
            repeated += 1
        elif line.strip(_BLANK):
            seen.add(line)
        else:
            continue
        key, own = _line_key(line)
        words[key] = words.get(key, 0) + own
    return repeated, words


def text_facts(docs: DataFrame) -> DataFrame:
    """Counts of every whole text and its distinct lines with their words.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the host). A null text counts as empty.
    """
    def facts(batches):
        for batch in batches:
            found = W.scan(batch.column(3), folded=False)
            at, n = found.offsets, batch.num_rows
            lines = [_lines(t) for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), batch.column(2),
                pa.array(np.bincount(found.doc, minlength=n)),
                pa.array(W.spread_sums(_LEADING[found.data] & ~W.WHITE[found.data], at)),
                pa.array(W.spread_sums(_SYMBOLS[found.data], at)),
                pa.array([r for r, _ in lines], pa.int64()),
                pa.array(np.bincount(found.doc, _repeated_words(found), n).astype(np.int64)),
                pa.array([list(w) for _, w in lines], pa.list_(pa.int64())),
                pa.array([list(w.values()) for _, w in lines], pa.list_(pa.int64())),
            ], [f.split()[0] for f in FACTS_SCHEMA.split(", ")])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text), F.col("source").cast("string"),
                       text).mapInArrow(facts, FACTS_SCHEMA)


def judge_documents(docs: DataFrame, line_limit: int = LINE_LIMIT) -> DataFrame:
    """Judge every row of ``docs`` by its own text and by the lines it shares.

    Returns ``doc_id``, ``text_key`` (hash of the text, so repeated ids stay apart), the
    counts, ``shared_lines`` (hashes of its lines above the limit, or null), ``lost_words``, their
    words, ``base_failed`` and ``kept``. A null host is a host of its own. An
    empty table gives an empty result; other columns are left out.
    """
    spark = docs.sparkSession
    folder = f"{new_run_dir(spark, 'text-facts')}/facts"
    text_facts(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    facts = spark.read.parquet(folder)
    lines = facts.select(
        "row", "text_key", F.coalesce("host", F.lit("")).alias("host"),
        F.explode(F.arrays_zip("lines", "line_words")).alias("line")).select(
        "row", "text_key", "host", F.col("line.lines").alias("line"), F.col("line.line_words").alias("n"))
    common = (lines.select("host", "line", "text_key").distinct().groupBy("host", "line").count()
              .filter(F.col("count") > line_limit).select("host", "line"))
    lost = lines.join(common, ["host", "line"]).groupBy("row").agg(
        F.sum("n").alias("lost_words"), F.collect_set("line").alias("shared_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (facts.drop("lines", "line_words").join(lost, "row", "left").drop("row")
            .withColumn("lost_words", F.coalesce("lost_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (
                F.col("lost_words") <= MAX_LOST * F.col("n_words"))))


def without_lines(text: pd.Series, shared: pd.Series) -> pd.Series:
    """Texts without the lines whose hashes are listed."""
    def clean(body: str, dropped) -> str:
        gone = set(dropped)
        return "\n".join(line for line in body.split("\n") if not line.strip(_BLANK) or _line_key(line)[0] not in gone)
    return pd.Series([body if lines is None else clean(body, lines) for body, lines in zip(text, shared)], dtype=object)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_documents` keeps.

    Their lines above the limit are removed from ``text``. A null text is never kept: it has no words.
    """
    spark = docs.sparkSession
    judged = judge_documents(docs).select("doc_id", "text_key", "kept", "shared_lines")
    path = f"{new_run_dir(spark, 'text-verdicts')}/verdicts"
    judged.filter("not kept or shared_lines is not null").write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    keys = {"doc_id": docs["doc_id"].cast("long"), "text_key": F.xxhash64(docs["text"].cast("string"))}
    good = without(docs, judged.filter(~F.col("kept")).select(*keys), keys)
    names = {c: free_name(docs, f"judged_{c}") for c in ("doc_id", "text_key", "shared_lines")}
    shared = judged.filter("kept").dropDuplicates(["doc_id", "text_key"]).select(
        *(F.col(c).alias(n) for c, n in names.items()))
    same = [value.eqNullSafe(F.col(names[c])) for c, value in keys.items()]
    return good.join(shared, same[0] & same[1], "left").withColumn(
        "text", F.when(F.col(names["shared_lines"]).isNull(), F.col("text")).otherwise(
            F.pandas_udf(without_lines, "string")("text", names["shared_lines"]))).select(*docs.columns)


def run_judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Judge all documents, counting shared lines per source."""
    return judge_documents(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
