"""Unigram encoding and decoding with a vocabulary of sentence pieces.

A text is the sequence of pieces whose log scores sum highest, found by the Viterbi
algorithm. The pieces lie in a double-array trie. Many parts of texts are encoded at a time,
position by position, in array operations. A character without a piece falls back to its bytes.
White space is kept: a marker character stands for each space and before the first word.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.llm.common import read_table
from voltaplan.llm.tokenizing import TextEncoder, tokenizer_file

MARK = "▁"
# Score of a character outside the vocabulary, below the lowest score of a piece.
UNKNOWN_PENALTY = 10.0
# Parts encoded together; bounds the working arrays.
PARTS_AT_ONCE = 1 << 14


class Vocabulary(NamedTuple):
    """Pieces by id; ``scores`` is minus infinity for ids that are not ordinary pieces."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray  # id of each byte's fallback piece


def read_vocabulary(path: str) -> Vocabulary:
    """Read the pieces of a sentencepiece model file.

    Files of merge ranks hold no log probabilities (their best score is an integer rank); a
    piece of rank r then gets the log of its share under Zipf's law, 1 / (r + 1).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    scores = np.array([model.get_score(i) for i in range(size)])
    special = np.array([model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                        or model.is_unused(i) for i in range(size)])
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    if (scores[~special] == np.round(scores[~special])).all():
        order = np.argsort(-scores[~special], kind="stable")
        share = 1.0 / np.arange(1, len(order) + 1)
        ranked = np.empty(len(order))
        ranked[order] = np.log(share / share.sum())
        scores[~special] = ranked
    scores[special] = -np.inf
    return Vocabulary(pieces, scores, byte_ids)


class Trie(NamedTuple):
    """Double array: the child of node ``s`` by byte ``b`` is ``base[s] + b + 1`` if ``check`` says so."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray  # piece that ends at the node, or -1


def build_trie(vocabulary: Vocabulary) -> Trie:
    """Place the pieces' byte strings in a double array."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for i, piece in enumerate(vocabulary.pieces):
        if np.isfinite(vocabulary.scores[i]):
            node = 0
            for byte in piece.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = i
    spans = [max(own) - min(own) + 1 if own else 0 for own in children]
    size = sum(spans) + len(children) + 600
    used = np.zeros(size, bool)
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used[:257] = True
    place, free, top = {}, 257, 257
    # Nodes with several children take fresh room; those with one child fill the gaps after them.
    for node in sorted(range(len(children)), key=lambda i: -len(children[i])):
        own = children[node]
        if len(own) > 1:
            place[node] = top - min(own) - 1
            top += spans[node]
            for byte in own:
                used[place[node] + byte + 1] = True
        elif own:
            while used[free]:
                free += 1
            used[free] = True
            place[node] = free - next(iter(own)) - 1
    todo = [(0, 0)]
    while todo:
        node, spot = todo.pop()
        value[spot] = ends[node]
        base[spot] = place.get(node, 0)
        for byte, child in children[node].items():
            to = base[spot] + byte + 1
            check[to] = spot
            todo.append((child, to))
    return Trie(base, check, value)


def best_pieces(parts: list[bytes], trie: Trie, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Highest-scoring pieces of each part end to end, and the number of pieces of each.

    Of equal scores the path found first wins, which is the one with the longer last piece.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    n, width = len(parts), int(sizes.max(initial=0))
    text = np.zeros((n, width + 1), np.uint8)
    flat = np.frombuffer(b"".join(parts), np.uint8)
    row = np.repeat(np.arange(n), sizes)
    text[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    score = np.full((n, width + 1), -np.inf)
    score[:, 0] = 0
    back, piece = np.zeros((n, width + 1), np.int32), np.zeros((n, width + 1), np.int32)
    unknown = float(vocabulary.scores[np.isfinite(vocabulary.scores)].min()) - UNKNOWN_PENALTY
    for i in range(width):
        rows = np.flatnonzero((sizes > i) & np.isfinite(score[:, i]))
        if not len(rows):
            continue
        lead = text[rows, i]
        step = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
        lone = np.ones(n, bool)  # no piece is exactly this character
        char_end = np.zeros(n, np.int64)
        char_end[rows] = i + step
        live, node = rows, np.zeros(len(rows), np.int64)
        for j in range(i, width):
            spot = trie.base[node] + text[live, j].astype(np.int64) + 1
            ok = (sizes[live] > j) & (trie.check[spot] == node) & (spot > 0)
            live, node = live[ok], spot[ok]
            if not len(live):
                break
            found = trie.value[node]
            whole = found >= 0
            to, found = live[whole], found[whole]
            lone[to[char_end[to] == j + 1]] = False
            reach = score[to, i] + vocabulary.scores[found]
            better = reach > score[to, j + 1]
            to = to[better]
            score[to, j + 1], back[to, j + 1], piece[to, j + 1] = reach[better], i, found[better]
        for r in rows[lone[rows]]:
            end = int(min(char_end[r], sizes[r]))
            if score[r, i] + unknown > score[r, end]:
                score[r, end] = score[r, i] + unknown
                back[r, i + 1:end + 1] = np.arange(i, end)
                piece[r, i + 1:end + 1] = vocabulary.byte_ids[text[r, i:end]]
    at, rows, steps = sizes.copy(), np.arange(n), []
    while len(rows := rows[at[rows] > 0]):
        steps.append((rows, piece[rows, at[rows]]))
        at[rows] = back[rows, at[rows]]
    if not steps:
        return np.zeros(0, np.uint32), np.zeros(n, np.int64)
    rows, ids = (np.concatenate(x) for x in zip(*steps[::-1]))
    order = np.argsort(rows, kind="stable")
    return ids[order].astype(np.uint32), np.bincount(rows, minlength=n)


class PieceEncoder(TextEncoder):
    """Encodes texts part by part; no piece continues from a solid character into a space."""

    # Pieces may join letters and signs, case counts, and no text stands for a special token.
    _cuts, _folded, _special = None, False, ()

    def __init__(self, vocabulary: Vocabulary, trie: Trie):
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in vocabulary.pieces):
            raise ValueError("a piece continues from a solid character into a space")
        self.vocabulary, self._trie, self._spaced = vocabulary, trie, True
        self._bytes = [p.replace(MARK, " ").encode() for p in vocabulary.pieces]
        for byte, i in enumerate(vocabulary.byte_ids):
            self._bytes[i] = bytes([byte])
        self.forget()

    def _encode_whole(self, text: str) -> np.ndarray:
        return self._encode_parts(re.findall(r" *[^ ]+| +", f" {text}"))[0]

    def _odd_places(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        opens = offsets[:-1][np.diff(offsets) > 0]
        return np.concatenate([super()._odd_places(data, offsets), opens[data[opens] == 32]])

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The first part of a text comes without its space; the marker stands before it as well.
        coded = [(p if p[:1] == " " else f" {p}").replace(" ", MARK).encode() for p in parts]
        order = sorted(range(len(coded)), key=lambda i: len(coded[i]))
        out: list = [None] * len(coded)
        while order:
            longest = max(64, len(coded[order[0]]) * 2)
            room = max(1, (PARTS_AT_ONCE * 64) // longest)
            own = [i for i in order[:room] if len(coded[i]) <= longest]
            order = order[len(own):]
            ids, counts = best_pieces([coded[i] for i in own], self._trie, self.vocabulary)
            for i, one in zip(own, np.split(ids, np.cumsum(counts)[:-1])):
                out[i] = one
        return np.concatenate(out), np.fromiter(map(len, out), np.int64, len(out))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the marker before the first word."""
        body = b"".join(map(self._bytes.__getitem__, ids.tolist()))
        return body.decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process, kept between tasks."""
    vocabulary = read_vocabulary(path)
    return PieceEncoder(vocabulary, build_trie(vocabulary))


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``ids``.

    A null or empty text has no ids. Repeated rows are each encoded; other columns are left out.
    """
    def encode(batches):
        for batch in batches:
            ids, counts = piece_encoder(path).encode(batch.column(1))
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))],
                ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to ``doc_id`` and ``ids``. Null ids give a null text.

    A text that itself holds the marker character comes back with spaces in its place.
    """
    def decode(batches):
        for batch in batches:
            own = piece_encoder(path)
            texts = [None if not ids.is_valid else own.decode(ids.values.to_numpy()) if len(ids) else ""
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def run_encode_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents into pieces and decode them again: ids, their number and the text's checksum."""
    path = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, base, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          F.crc32("text").alias("decoded_crc32"))
