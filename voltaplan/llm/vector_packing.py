"""Packing examples into training sequences under several limits at once.

An example is a vector of demands, for instance its tokens, its segments (one) and its
loss-bearing tokens, and a sequence has a limit on each. Sequences are filled one by one:
the next example is the one that still fits and has the largest dot product of its demand
with the room left, each dimension weighted by how scarce it is. This keeps the dimensions
in balance, so no limit is reached long before the others.

Packing runs where the rows are, without a shuffle: each partition packs its own rows in
windows of bounded size and hands unfilled sequences on to its next window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaplan.llm.common import read_table
from voltaplan.llm.tokenizing import encode_with_end, encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
SEQUENCE_SEGMENTS = 64
END_ID = 1

# Rows and bytes packed together; more rows pack tighter and take more memory.
WINDOW_ROWS = 8192
WINDOW_BYTES = 24 << 20
# A sequence at least this full in some dimension is final; others may take later rows.
FINAL_FILL = 0.99

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID,
                  longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every whole text (null: empty), add ``end_id`` and cut it into pieces.

    Returns one row per piece of at most ``longest`` ids: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit ids).
    An empty table gives no pieces, repeated rows are cut each on their own, and other
    columns are left out.
    """
    def cut(batches):
        for batch in batches:
            ids, lengths = encode_with_end(tokenizer_path, False, batch.column(1), end_id)
            pieces = -(-lengths // longest)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
            size = np.minimum(lengths[doc] - start, longest)
            at = (np.cumsum(lengths) - lengths)[doc] + start
            body = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(size),
                 pa.array(lengths[doc]),
                 pa.array([body[4 * a:4 * b] for a, b in zip(at, at + size)], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])
        encoder(tokenizer_path, False).forget()  # the worker process goes on to other jobs

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, PIECE_SCHEMA)


def place(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put every example into a sequence: sequence of each row, and how full each sequence is.

    Ties go to the smaller demand vector in lexicographic order, so the result depends on
    the rows alone. An example beyond a limit on its own gets a sequence of its own.
    """
    share = demands / limits
    kinds, kind_of = np.unique(demands, axis=0, return_inverse=True)
    rows = np.argsort(kind_of, kind="stable")
    left = np.bincount(kind_of, minlength=len(kinds))
    last = np.cumsum(left)
    scarce = share.mean(axis=0) / limits
    sequence = np.empty(len(demands), np.int64)
    fill = []
    while len(kinds):
        room = limits.copy()
        weight = kinds * scarce
        while True:
            fits = (kinds <= room).all(axis=1) & (left > 0)
            if not fits.any():
                break
            best = int(np.where(fits, weight @ (room / limits), -1.0).argmax())
            take = 1
            left[best] -= take
            sequence[rows[last[best] - 1]] = len(fill)
            last[best] -= 1
            room = room - kinds[best]
        if (room == limits).all() and (left > 0).any() and not fits.any():
            best = int(np.flatnonzero(left > 0)[0])  # too large for any sequence, or no demand
            left[best] -= 1
            last[best] -= 1
            sequence[rows[last[best]]] = len(fill)
            room = room - kinds[best]
        fill.append(float((1 - room / limits).max()))
        keep = left > 0
        if keep.sum() < 0.8 * len(kinds):
            kinds, left, last = kinds[keep], left[keep], last[keep]
    return sequence, np.array(fill)


def pack_vectors(df: DataFrame, demands: dict[str, int]) -> DataFrame:
    """Pack the rows of ``df`` into sequences.

    ``demands`` maps each demand column to the limit of a sequence. The result has all
    columns of ``df`` and ``sequence_id`` (unique over all partitions) and ``offset``, the
    first demand of the rows before it in its sequence; both replace columns of that name.
    A null demand counts as zero, and an empty table gives an empty result.
    """
    df = df.drop("sequence_id", "offset")
    names, limits = list(demands), np.array(list(demands.values()), float)
    schema = T.StructType([*df.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def packed(table: pa.Table, first_id: int, final: bool):
        """Finished sequences of a window, the rows left over, and the next free number."""
        sizes = np.stack([table.column(n).fill_null(0).to_numpy().astype(float) for n in names], 1)
        sequence, fill = place(sizes, limits)
        done = fill >= FINAL_FILL
        if final or done[sequence].mean() < 0.5:
            done[:] = True
        order = np.argsort(sequence, kind="stable")
        order = order[done[sequence[order]]]
        own, amount = sequence[order], sizes[order, 0].astype(np.int64)
        before = np.cumsum(amount) - amount
        opens = np.flatnonzero(np.diff(own, prepend=-1))
        offset = before - np.repeat(before[opens], np.diff(opens, append=len(own)))
        number = np.cumsum(done) - 1
        out = table.take(pa.array(order)).append_column("sequence_id", pa.array(
            first_id + number[own])).append_column("offset", pa.array(offset))
        return out, table.take(pa.array(np.flatnonzero(~done[sequence]))), first_id + int(done.sum())

    def pack(batches):
        number = TaskContext.get().partitionId() << 36
        window, rest = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            window.append(batch)
            if (sum(b.num_rows for b in window) < WINDOW_ROWS
                    and sum(b.nbytes for b in window) < WINDOW_BYTES):
                continue
            table = pa.Table.from_batches(window)
            out, rest, number = packed(table if rest is None else pa.concat_tables([rest, table]),
                                       number, False)
            window = []
            yield from out.combine_chunks().to_batches(max_chunksize=1000)
        tables = [pa.Table.from_batches(window)] if window else []
        tables += [rest] if rest is not None and rest.num_rows else []
        if tables:
            out, _, _ = packed(pa.concat_tables(tables), number, True)
            yield from out.combine_chunks().to_batches(max_chunksize=1000)

    return df.mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Cut documents and pack the pieces: 2048 tokens, 64 segments, 2048 loss-bearing tokens.

    The first id of a document has nothing before it to be predicted from, so it bears no loss.
    """
    pieces = cut_documents(docs, tokenizer_path)
    pieces = pieces.withColumns({
        "segments": F.lit(1), "loss_tokens": F.col("length") - (F.col("start") == 0).cast("int")})
    return pack_vectors(pieces, {"length": SEQUENCE_TOKENS, "segments": SEQUENCE_SEGMENTS,
                                 "loss_tokens": SEQUENCE_TOKENS})


def run_pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents; one row per piece with the checksum of its ids."""
    docs = read_table(spark, base, "documents")
    packed = pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
