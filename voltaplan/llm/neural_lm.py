"""Scoring texts with a log-bilinear neural language model, trained by noise contrast.

Tokens are words and one end per text. The ``FREQUENT`` most frequent words and the end are
units of their own; every other word belongs to one of ``SHAPES`` units by its last letters.
The model predicts a unit from the two before it: the score of a unit is the dot product
of its output vector with the scaled input vectors of the context, plus a bias. Inside a
shape, a word has its smoothed share of the shape's tokens, so all tokens together have a
probability of one.

Counting, training and scoring run where the texts are. Every task trains on its own texts
from the same start, and the parameters are averaged by the number of tokens seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.llm import words as W
from voltaplan.llm.common import id_bucket, read_table
from voltaplan.session import new_run_dir

FREQUENT = 895
SHAPES = 128
UNITS = FREQUENT + SHAPES + 1
END = UNITS - 1
END_HASH = np.uint64(0xE4D0F7E87)
DEPTH = 16
SMOOTHING = 0.1
FOLDS = 10

# Words whose counts are sent to every task (12 bytes each); rarer ones are joined.
SENT_WORDS = 300_000
BATCH = 2048
NOISE = 32
STEP = 0.04
# A task with fewer tokens goes over its texts again until it has seen this many, or often enough.
LEAST_TOKENS = 400_000
MOST_PASSES = 20


class Lexicon(NamedTuple):
    """What every task knows of the training tokens."""

    frequent: np.ndarray  # sorted hashes of the words that are units of their own
    sent: np.ndarray  # sorted hashes of all words sent
    sent_counts: np.ndarray
    unit_counts: np.ndarray
    unit_words: np.ndarray  # distinct words per unit
    tokens: int
    words: int


class Scores(NamedTuple):
    """Log scores of a unit given each context word, and the log of each context's total."""

    bias: np.ndarray
    last: np.ndarray
    second: np.ndarray
    total: np.ndarray


def shapes(found: W.Words) -> np.ndarray:
    """The shape unit of each word, from its last two bytes."""
    if not len(found.end):
        return np.zeros(0, np.int64)
    code = np.arange(256)
    code[65:91] += 32
    last = code[found.data[found.end - 1]]
    before = code[found.data[np.maximum(found.end - 2, found.start)]]
    return FREQUENT + (W.mix((last * 256 + before).astype(np.uint64)) % np.uint64(SHAPES)).astype(np.int64)


def units(found: W.Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The units of all texts end to end, each text closed by the end, and the row of each."""
    at, known = W.look_up(frequent, found.hash)
    own = np.where(known, at, shapes(found))
    n = len(found.offsets) - 1
    ends = np.cumsum(np.bincount(found.doc, minlength=n))
    return np.insert(own, ends, END), np.insert(found.doc, ends, np.arange(n))


def contexts(unit: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The units one and two places before each token; before a text's start stands the end."""
    last, second = np.full(len(unit), END), np.full(len(unit), END)
    last[1:] = np.where(doc[1:] == doc[:-1], unit[:-1], END)
    second[2:] = np.where(doc[2:] == doc[:-2], unit[:-2], END)
    return last, second


def count_words(texts: DataFrame, folder: str) -> tuple[DataFrame, Lexicon]:
    """Count all tokens of ``texts``. The counts stay in a table; the driver gets the lexicon."""
    spark = texts.sparkSession

    def count(batches):
        held, size = [], 0

        def merged():
            word = np.concatenate([h[0] for h in held])
            unit = np.concatenate([h[1] for h in held])
            times = np.concatenate([h[2] for h in held])
            word, first, kind = np.unique(word, return_index=True, return_inverse=True)
            return word, unit[first], np.bincount(kind, times, len(word)).astype(np.int64)

        for batch in batches:
            found = W.scan(batch.column(0))
            word, first, times = np.unique(found.hash, return_index=True, return_counts=True)
            held += [(word, shapes(found)[first], times),
                     (np.array([END_HASH]), np.array([END]), np.array([batch.num_rows]))]
            size += len(word)
            if size > 2_000_000:
                held = [merged()]
                size = len(held[0][0])
                if size > 1_000_000:
                    yield _counts_batch(*held.pop())
                    size = 0
        if held:
            yield _counts_batch(*merged())

    table = f"{folder}/words"
    (texts.select("text").mapInArrow(count, "word long, unit int, n long").groupBy("word")
     .agg(F.min("unit").alias("unit"), F.sum("n").alias("n")).write.parquet(table))
    counts = spark.read.parquet(table)
    end = F.col("word") == int(END_HASH)
    top = counts.filter(~end).orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow()
    word = top["word"].to_numpy().astype(np.int64).view(np.uint64)
    times, unit = top["n"].to_numpy().astype(np.int64), top["unit"].to_numpy()[:FREQUENT]
    per_unit = np.zeros((2, UNITS), np.int64)
    for row in counts.groupBy("unit").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        per_unit[:, row["unit"]] = row["n"], row["v"]
    tokens, words = (int(x) for x in per_unit.sum(axis=1))
    np.subtract.at(per_unit[0], unit, times[:FREQUENT])
    np.subtract.at(per_unit[1], unit, 1)
    frequent = np.argsort(word[:FREQUENT])
    per_unit[0, :len(frequent)] = times[frequent]
    per_unit[1, :len(frequent)] = 1
    order = np.argsort(word)
    return counts, Lexicon(word[:FREQUENT][frequent], word[order], times[order],
                           per_unit[0], per_unit[1], tokens, words)


def _counts_batch(word, unit, times) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(word.astype(np.uint64).view(np.int64)), pa.array(unit.astype(np.int32)),
         pa.array(times.astype(np.int64))], ["word", "unit", "n"])


def _start(counts: np.ndarray) -> np.ndarray:
    """First parameters: a row per unit with input vector, output vector and bias, then the scales."""
    rng = np.random.default_rng(7)
    rows = np.zeros((UNITS + 1, 2 * DEPTH + 1), np.float32)
    rows[:UNITS, :2 * DEPTH] = rng.normal(0, 0.1, (UNITS, 2 * DEPTH))
    rows[:UNITS, -1] = np.log((counts + 0.5) / (counts.sum() + 0.5 * UNITS))
    rows[UNITS] = 1.0
    rows[UNITS, DEPTH:2 * DEPTH] = 0.5
    return rows


def _sums(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum rows of ``values`` per unit."""
    depth = values.shape[1]
    flat = (index[:, None] * depth + np.arange(depth)).ravel()
    return np.bincount(flat, values.ravel(), UNITS * depth).reshape(UNITS, depth)


class Trainer:
    """Noise-contrastive steps with one set of noise units per batch and adaptive step sizes."""

    def __init__(self, counts: np.ndarray, seed: int):
        self.rows = _start(counts).astype(np.float64)
        self._speed = np.full_like(self.rows, 1e-8)
        self._rng = np.random.default_rng(seed)
        share = (counts + 0.5) / (counts.sum() + 0.5 * UNITS)
        self._noise, self._log_noise = np.cumsum(share), np.log(share * NOISE)

    def learn(self, target: np.ndarray, last: np.ndarray, second: np.ndarray) -> None:
        rows, d = self.rows, DEPTH
        near, far = rows[UNITS, :d], rows[UNITS, d:2 * d]
        a, b = rows[last, :d], rows[second, :d]
        hidden = a * near + b * far
        noise = np.minimum(np.searchsorted(self._noise, self._rng.random(NOISE)), UNITS - 1)
        out, bias = rows[:UNITS, d:2 * d], rows[:UNITS, -1]
        real = (hidden * out[target]).sum(axis=1) + bias[target] - self._log_noise[target]
        fake = hidden @ out[noise].T + bias[noise] - self._log_noise[noise]
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        down = 1 / (1 + np.exp(-np.clip(fake, -30, 30)))
        slope = np.zeros_like(rows)
        pull = up[:, None] * out[target] - down @ out[noise]
        slope[:UNITS, :d] = _sums(last, pull * near) + _sums(second, pull * far)
        slope[:UNITS, d:] = _sums(target, up[:, None] * np.column_stack([hidden, np.ones(len(up))]))
        np.subtract.at(slope, (noise, slice(d, 2 * d)), down.T @ hidden)
        np.subtract.at(slope[:, -1], noise, down.sum(axis=0))
        slope[UNITS, :d], slope[UNITS, d:2 * d] = (pull * a).sum(axis=0), (pull * b).sum(axis=0)
        slope /= len(target)
        self._speed += slope ** 2
        rows += STEP * slope / np.sqrt(self._speed)


def train(texts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Train on all of ``texts``; one average per parameter row reaches the driver."""
    def fit(batches):
        model, seen, kept = Trainer(lexicon.unit_counts, 11), 0, []

        def steps(target, last, second):
            order = np.random.default_rng(len(target)).permutation(len(target))
            for at in range(0, len(target), BATCH):
                pick = order[at:at + BATCH]
                model.learn(target[pick], last[pick], second[pick])

        for batch in batches:
            if batch.num_rows:
                unit, doc = units(W.scan(batch.column(0)), lexicon.frequent)
                own = (unit, *contexts(unit, doc))
                steps(*own)
                seen += len(unit)
                if seen < LEAST_TOKENS:
                    kept.append(own)
        if seen:
            for _ in range(min(MOST_PASSES, -(-LEAST_TOKENS // seen)) - 1):
                for own in kept:
                    steps(*own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(UNITS + 1)), pa.array(np.full(UNITS + 1, float(seen))),
                 pa.array(list(model.rows * seen), pa.list_(pa.float64()))], ["row", "weight", "summed"])

    columns = [F.sum(F.col("summed")[i]).alias(f"c{i}") for i in range(2 * DEPTH + 1)]
    rows = (texts.select("text").mapInArrow(fit, "row long, weight double, summed array<double>")
            .groupBy("row").agg(F.sum("weight").alias("weight"), *columns).orderBy("row").toPandas())
    if not len(rows):
        return _start(lexicon.unit_counts)
    return rows.iloc[:, 2:].to_numpy() / rows[["weight"]].to_numpy()


def score_table(rows: np.ndarray) -> Scores:
    """Scores of all units in all contexts; one matrix product gives every context's total."""
    inputs, outputs, bias = rows[:UNITS, :DEPTH], rows[:UNITS, DEPTH:2 * DEPTH], rows[:UNITS, -1]
    last = (inputs * rows[UNITS, :DEPTH]) @ outputs.T
    second = (inputs * rows[UNITS, DEPTH:2 * DEPTH]) @ outputs.T
    total = np.log((np.exp(last) * np.exp(bias)) @ np.exp(second).T)
    return Scores(bias, *(x.astype(np.float32) for x in (last, second, total)))


FACTS_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, known_sum double, "
                "unit_sum double, share_sum double, rare array<long>, times array<long>")


def score_texts(docs: DataFrame, counts: DataFrame, lexicon: Lexicon, scores: Scores, folder: str) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``held_out``, ``text``)."""
    def facts(batches):
        for batch in batches:
            found, n = W.scan(batch.column(2)), batch.num_rows
            unit, doc = units(found, lexicon.frequent)
            last, second = contexts(unit, doc)
            log_p = scores.bias[unit] + scores.last[last, unit] + scores.second[second, unit] - scores.total[last, second]
            at, sent = W.look_up(lexicon.sent, found.hash)
            times = lexicon.sent_counts[at] if len(lexicon.sent) else np.zeros(len(at))
            log_c = np.where(sent, np.log10(times + SMOOTHING), 0.0)
            in_shape = ~W.look_up(lexicon.frequent, found.hash)[1]
            shape = shapes(found)
            room = np.log10(lexicon.unit_counts + SMOOTHING * (lexicon.unit_words + 1))
            share = in_shape * (log_c - room[shape])
            rare_doc, rare_word = found.doc[~sent], found.hash[~sent]
            order = np.lexsort((rare_word, rare_doc))
            rare_doc, rare_word = rare_doc[order], rare_word[order]
            new = np.ones(len(order), bool)
            new[1:] = (rare_doc[1:] != rare_doc[:-1]) | (rare_word[1:] != rare_word[:-1])
            first = np.flatnonzero(new)
            ends = np.searchsorted(rare_doc[first], np.arange(n + 1)).astype(np.int32)
            end_count = lexicon.unit_counts[END]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array(np.bincount(doc, minlength=n)),
                pa.array(np.bincount(found.doc, sent, n).astype(np.int64) + int(end_count > 0)),
                pa.array(np.bincount(found.doc, log_c, n) + np.log10(end_count + SMOOTHING)),
                pa.array(np.bincount(doc, log_p, n) / np.log(10)),
                pa.array(np.bincount(found.doc, share, n).astype(float)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(rare_word[first].view(np.int64))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.diff(first, append=len(order)))),
            ], [f.split()[0] for f in FACTS_SCHEMA.split(", ")])

    docs.select("doc_id", "held_out", "text").mapInArrow(facts, FACTS_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(f"{folder}/facts")
    facts_ = docs.sparkSession.read.parquet(f"{folder}/facts")
    rare = facts_.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select(
        "row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    found = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    size = float(np.log10(lexicon.tokens + SMOOTHING * (lexicon.words + 1)))
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    return facts_.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("known_sum") + rare_sum - F.col("n_tokens") * size).alias("base_score"),
        (F.col("unit_sum") + F.col("share_sum") + rare_sum).alias("score"))


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """Train on the rows of ``docs`` where ``held_out`` is false and score all of them.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score`` (this model), both log10
    probabilities of the whole text. A null text is empty and has one token, the end.
    Repeated rows are each counted and scored; without training rows every token is unseen.
    """
    folder = new_run_dir(docs.sparkSession, "language-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"),
                       F.col("text").cast("string").alias("text"))
    texts = docs.filter("not held_out")
    counts, lexicon = count_words(texts, folder)
    return score_texts(docs, counts, lexicon, score_table(train(texts, lexicon)), folder)


def run_score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents; a tenth is held out from training."""
    return score_documents(read_table(spark, base, "documents"), id_bucket(F.col("doc_id"), FOLDS) == 0)
