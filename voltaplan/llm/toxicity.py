"""Toxicity by weak supervision.

Many noisy voters look at each text: one per word stem that is far more common in labelled
toxic texts than in others (the lexicon), and patterns such as several different stems at
once. A generative label model estimates by expectation maximisation how accurate each voter
is and how strongly voters repeat each other given the class. Its posterior labels train a
linear classifier, which scores every text.

Fitting reads a bounded sample of labelled rows (``SAMPLE_ROWS``); scoring reads everything.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.llm import words as W
from voltaplan.llm.common import id_bucket, read_table

# Labelled rows that fit the lexicon, the label model and the classifier, chosen by hash.
SAMPLE_ROWS = 30_000
STEMS = range(4, 10)  # bytes of a word's beginning
LEXICON_SIZE = 500
MIN_SUPPORT = 4
# How often the human label says toxic on texts that are not, and on texts that are.
LABEL_RATES = (0.02, 0.95)
FOLDS = 5
# Sample rows whose products are formed at once on the driver.
ROWS_AT_ONCE = 2048


class Model(NamedTuple):
    """Sorted stem hashes of the lexicon with their feature, and the classifier's weights."""

    stems: np.ndarray
    weights: np.ndarray


def stem_counts(found: W.Words, stems: np.ndarray) -> np.ndarray:
    """Times each stem of the lexicon begins a word of each text."""
    counts = np.zeros((len(found.offsets) - 1, len(stems)), np.float32)
    if len(stems):
        for which, value in W.stem_hashes(found, STEMS).values():
            at = np.minimum(np.searchsorted(stems, value), len(stems) - 1)
            hit = np.flatnonzero(stems[at] == value)
            np.add.at(counts, (found.doc[which[hit]], at[hit]), 1)
    return counts


def votes(counts: np.ndarray) -> np.ndarray:
    """Votes for toxicity: each stem, and patterns of one, two and three different stems or more."""
    kinds = (counts > 0).sum(axis=1)
    return np.column_stack([counts > 0, kinds > 0, kinds > 1, kinds > 2]).astype(np.float32)


def features(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Inputs of the classifier: stems, patterns, and the share of words the lexicon covers."""
    total = counts.sum(axis=1)
    return np.column_stack([votes(counts), np.log1p(total), np.sqrt(total / np.maximum(n_words, 1)),
                            np.ones(len(counts))]).astype(np.float64)


def _fit_lexicon(sample: DataFrame) -> np.ndarray:
    """Stems whose texts are mostly toxic, strongest first; one of those that occur in the same texts."""
    def count(batches):
        for batch in batches:
            found = W.scan(batch.column(0))
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            key = batch.column(2).to_numpy()
            stems, docs = [], []
            for which, value in W.stem_hashes(found, STEMS).values():
                stems.append(value)
                docs.append(found.doc[which])
            pair = np.rec.fromarrays([np.concatenate(stems), np.concatenate(docs)], names="s,d")
            pair = np.unique(pair)
            stem, first, at = np.unique(pair.s, return_index=True, return_inverse=True)
            hits = np.bincount(at, toxic[pair.d], len(stem)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(stem.view(np.int64)), pa.array(hits), pa.array(np.bincount(at) - hits),
                 pa.array(np.add.reduceat(key[pair.d], first) if len(first) else key[:0])],
                ["stem", "toxic", "other", "texts"])

    n = sample.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    positive, negative = max(1, n["t"] or 0), max(1, (n["n"] or 0) - (n["t"] or 0))
    rate = (F.col("toxic") / positive) / ((F.col("other") + 0.5) / negative)
    strength = F.col("toxic") * F.log(rate)
    # Stems with equal sums of text hashes occur in the same texts, as beginnings of one word do.
    text_key = F.shiftrightunsigned(F.xxhash64("text"), 16)
    rows = (sample.select("text", "toxic", text_key.alias("text_key"))
            .mapInArrow(count, "stem long, toxic long, other long, texts long").groupBy("stem")
            .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"),
                 F.sum(F.col("texts").cast("decimal(20,0)")).alias("texts"))
            .filter((F.col("toxic") >= MIN_SUPPORT) & (rate > 8))
            .groupBy("toxic", "other", "texts").agg(F.max("stem").alias("stem"))
            .orderBy(strength.desc(), "stem").limit(LEXICON_SIZE).collect())
    return np.sort(np.array([r["stem"] for r in rows], np.int64).view(np.uint64))


def _products(x: np.ndarray, weight: np.ndarray, centre: np.ndarray | float = 0.0) -> np.ndarray:
    """Sum over all rows of ``weight`` times the outer product of ``x - centre``, some rows at a time."""
    total = np.zeros((x.shape[1], x.shape[1]))
    for low in range(0, len(x), ROWS_AT_ONCE):
        part = (x[low:low + ROWS_AT_ONCE] - centre) * np.sqrt(weight[low:low + ROWS_AT_ONCE])[:, None]
        total += part.T @ part
    return total


def label_model(given: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of the class for each row of 0/1 votes (first column: the human label).

    A voter's accuracy is its rate of votes in either class. Its evidence is divided by the
    amount of agreement with other voters that the class does not explain, so voters that
    repeat each other do not count several times. The label's own accuracy is ``LABEL_RATES``,
    which ties the class to its meaning.
    """
    posterior = np.clip(given[:, 0] * 0.9 + 0.05, 0.05, 0.95)
    for _ in range(rounds):
        share = posterior.mean()
        rates = [((w.astype(np.float32) @ given).astype(np.float64) + 0.5) / (w.sum() + 1.0) for w in (1 - posterior, posterior)]
        shared = sum(_products(given, w, rate) for w, rate in zip((1 - posterior, posterior), rates))
        scale = np.sqrt(np.maximum(np.diag(shared), 1e-9))
        overlap = 1 + np.maximum(shared / np.outer(scale, scale) - np.eye(len(scale)), 0).sum(axis=1)
        overlap[0], rates[0][0], rates[1][0] = 1, *LABEL_RATES
        yes, no = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.log(share / (1 - share)) + (
            given @ ((yes - no) / overlap).astype(np.float32)) + (no / overlap).sum()
        posterior = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-6, 1 - 1e-6)
    return posterior


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton steps."""
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(_products(x, p * (1 - p) + 1e-9) + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the rows of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks.

    Null labels and ids are left out. Without any toxic row the lexicon is empty and every
    text gets the same score.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
        .dropna().dropDuplicates(["doc_id"])
    total = labels.count()
    if total > SAMPLE_ROWS:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < SAMPLE_ROWS)
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(labels), "doc_id").select("text", "toxic")
    stems = _fit_lexicon(sample)

    def table(batches):
        for batch in batches:
            found = W.scan(batch.column(0))
            counts = stem_counts(found, stems)
            rows, columns = np.nonzero(counts)
            at = np.searchsorted(rows, np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(np.bincount(found.doc, minlength=len(counts))),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(columns.astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(counts[rows, columns].astype(np.int32)))],
                ["toxic", "n_words", "stem", "times"])

    rows = sample.mapInArrow(table, "toxic int, n_words long, stem array<int>, times array<int>").toArrow() \
        .combine_chunks()
    toxic = rows["toxic"].to_numpy().astype(np.float32)
    if not toxic.any():
        return Model(stems, -np.eye(len(stems) + 6)[-1])
    held = pc.list_value_length(rows["stem"]).to_numpy()
    counts = np.zeros((len(toxic), len(stems)), np.float32)
    counts[np.repeat(np.arange(len(toxic)), held), pc.list_flatten(rows["stem"]).to_numpy()] = \
        pc.list_flatten(rows["times"]).to_numpy()
    truth = label_model(np.column_stack([toxic, votes(counts)]))
    return Model(stems, fit_linear(features(counts, rows["n_words"].to_numpy().astype(np.float64)), truth))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``score`` (0 to 1) of every whole text.

    A null text is scored as an empty one, repeated rows are each scored, other columns are left out.
    """
    def score(batches):
        for batch in batches:
            found = W.scan(batch.column(2))
            x = features(stem_counts(found, model.stems), np.bincount(found.doc, minlength=batch.num_rows))
            odds = np.clip(x @ model.weights, -30, 30)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(1 / (1 + np.exp(-odds)))],
                                             ["doc_id", "text_key", "score"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text), text).mapInArrow(
        score, "doc_id long, text_key long, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            found = W.scan(batch.column(at))
            x = features(stem_counts(found, model.stems), np.bincount(found.doc, minlength=batch.num_rows))
            yield batch.filter(pa.array(1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def run_score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents; a fifth of the labelled rows is held out from fitting."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels")
    held_out = id_bucket(F.col("doc_id"), FOLDS) == 0
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
