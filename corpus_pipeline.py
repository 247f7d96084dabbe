"""Turn a corpus into training sequences: keep good text, once, without benchmark items, and pack it.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table, which is written before the
next stage reads it. The folder ``tables_dir`` also holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, line_dedup, packing, quality, simhash
from tidemark.llm.batches import keep_rows, text_of
from tidemark.llm.queries import default_tokenizer, trusted_ratios
from tidemark.session import materialize, run_folder
from tidemark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules, scored against the trusted ones among them."""
    ratios = trusted_ratios(docs, read_table(spark, tables_dir, "labels"))
    return keep_rows(docs, quality.quality_checks(text_of(docs, "text"), ratios)["kept"])


def without_alike_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with the lines that are found nowhere before it; one without any such line goes."""
    left = line_dedup.remove_lines(docs, run_folder(spark, "lines"))
    own = {"text": F.col("text"), "n_chars": F.length("text")}
    return left.where("n_removed < n_lines OR n_lines = 0").select(
        *[own[c].cast(t).alias(c) if c in own else F.col("row")[c].alias(c) for c, t in docs.dtypes])


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs, run_folder(spark, "simhash"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, in pieces of full sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [("quality rules", good_documents), ("line dedup", without_alike_lines),
          ("near duplicates", one_of_each_group), ("decontamination", without_benchmark), ("packing", sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/{k}")
    return docs
