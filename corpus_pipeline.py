"""From raw documents to packed training sequences.

Four stages, each written as Parquet and read again by the next: toxic texts go, texts of
poor quality go, one text of each family of near copies stays, and what is left is encoded
and packed. A lost executor or a stopped run repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaplan.llm import jaccard_join, line_quality, toxicity, vector_packing
from voltaplan.llm.common import prepare_text, read_table
from voltaplan.llm.tokenizing import tokenizer_file
from voltaplan.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the weakly supervised classifier does not call toxic."""
    prepare_text(spark)
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, base, "labels")))


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents long and varied enough that do not consist of lines shared across their source."""
    prepare_text(spark)
    return line_quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    prepare_text(spark)
    return jaccard_join.keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All pieces of the documents with their token ids, placed in sequences of 2048 tokens."""
    prepare_text(spark)
    return vector_packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("quality", keep_quality),
          ("near copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over the documents in the folder ``base``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, base, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/stage-{place}")
        docs = spark.read.parquet(f"{folder}/stage-{place}")
    return docs
