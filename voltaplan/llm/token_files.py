"""Compact files of token ids: written in document order, read back block by block.

A file set is a folder with two Parquet datasets. ``frequencies`` holds the one coding table,
``blocks`` one row per block: its place in the order, the documents in it, how many ids
come before it in its part, and the coded ids. Spark commits both, so a lost executor only
repeats its own part.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.llm import range_coding
from voltaplan.llm.common import read_table
from voltaplan.llm.tokenizing import encode_with_end, tokenizer_file
from voltaplan.session import new_run_dir

END_ID = 0
# Ids of a block; a longer document is a block of its own.
BLOCK_IDS = 1 << 20

BLOCK_SCHEMA = ("part int, block int, before long, n_ids long, doc_ids array<long>, "
                "lengths array<long>, coded binary")


def _narrow(ids: np.ndarray) -> bytes:
    """Ids in two bytes each where they fit, else in four; the first byte tells."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.uint32)


def encode_blocks(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """The blocks of all documents with their plain ids in place of the coded ones."""
    def encode(batches):
        part, block, before = TaskContext.get().partitionId(), 0, 0
        names, sizes, bodies, held = [], [], [], 0

        def flush():
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "before": before, "n_ids": held,
                "doc_ids": names, "lengths": sizes, "plain": _narrow(np.concatenate(bodies))}],
                schema=pa.schema([("part", pa.int32()), ("block", pa.int32()),
                                  ("before", pa.int64()), ("n_ids", pa.int64()),
                                  ("doc_ids", pa.list_(pa.int64())),
                                  ("lengths", pa.list_(pa.int64())), ("plain", pa.binary())]))

        for batch in batches:
            ids, lengths = encode_with_end(tokenizer_path, True, batch.column(1), end_id)
            ends = np.cumsum(lengths)
            for name, size, end in zip(batch.column(0).to_pylist(), lengths.tolist(), ends.tolist()):
                if held and held + size > BLOCK_IDS:
                    yield flush()
                    block, before = block + 1, before + held
                    names, sizes, bodies, held = [], [], [], 0
                names.append(name)
                sizes.append(size)
                bodies.append(ids[end - size:end])
                held += size
        if held:
            yield flush()

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(encode, BLOCK_SCHEMA.replace("coded", "plain")))


def count_ids(blocks: DataFrame, end_id: int = END_ID) -> np.ndarray:
    """How often each token id occurs in all blocks; the result has at most one row per id."""
    def count(batches):
        total = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            for data in batch.column(0):
                own = np.bincount(_wide(data.as_py()), minlength=len(total))
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = blocks.select("plain").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(rows["id"].to_numpy(), rows["n"].to_numpy(), end_id + 1).astype(np.int64)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str,
                      end_id: int = END_ID) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending ``doc_id``.

    A null text is empty and a null ``doc_id`` comes first; rows that repeat a ``doc_id``
    follow each other in the order of their texts. Other columns are left out. The plain ids are
    kept in the working folder, so each text is encoded once, before the coding table is known.
    """
    spark = docs.sparkSession
    kept = f"{new_run_dir(spark, 'token-ids')}/blocks"
    encode_blocks(docs, tokenizer_path, end_id).write.parquet(kept)
    blocks = spark.read.parquet(kept)
    frequency = range_coding.scale_counts(count_ids(blocks, end_id))
    spark.range(1).select(F.lit(frequency.astype("<i8").tobytes()).alias("frequency")) \
        .write.parquet(f"{folder}/frequencies")

    def code(batches):
        coding = range_coding.table(frequency)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                coded = range_coding.encode(_wide(row.column("plain")[0].as_py()), coding)
                yield row.drop_columns(["plain"]).append_column("coded", pa.array([coded], pa.binary()))

    blocks.mapInArrow(code, BLOCK_SCHEMA).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a file set: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian 32-bit ids. The driver only sees the coding table and one
    total per part.
    """
    stored = spark.read.parquet(f"{folder}/frequencies").first()["frequency"]
    frequency = np.frombuffer(bytes(stored), "<i8")
    blocks = spark.read.parquet(f"{folder}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for row in totals:
        starts[row["part"]] = total
        total += row["n"]

    def decode(batches):
        coding = range_coding.table(frequency)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                ids = range_coding.decode(row["coded"].as_py(), coding)
                body = memoryview(ids.astype("<u4").tobytes())
                lengths = row["lengths"].values.to_numpy()
                start = np.cumsum(lengths) - lengths
                first = starts[row["part"].as_py()] + row["before"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(start + first), pa.array(lengths),
                     pa.array([bytes(body[4 * a:4 * b]) for a, b in zip(start, start + lengths)],
                              pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("part", "before", "doc_ids", "lengths", "coded").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and report what the files hold per document."""
    docs = read_table(spark, base, "documents")
    folder = new_run_dir(spark, "token-files")
    write_token_files(docs, folder, os.fspath(tokenizer_file("byte_bpe_50k.json")))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
