"""The operators applied to whole tables of a corpus folder, each reduced to one digest row a text."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (chat_format, decontaminate, html_text, line_dedup, packing, quality, repeated_text, sharding,
                          simhash, term_audit, url_filter, warc, whitening)
from tidemark.llm.batches import short_batches
from tidemark.session import materialize, run_folder
from tidemark.sources.tables import read_table

#: Record ids of archived pages start with this.
PAGE = "urn:tidemark:page:"


def trusted_ratios(docs: DataFrame, labels: DataFrame):
    """Quality ratios whose target is the documents labelled good."""
    return quality.log_ratios(docs, labels.where("quality = 1").select("doc_id"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base checks, likelihood score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    checks = quality.quality_checks(F.col("text"), trusted_ratios(docs, read_table(spark, tables_dir, "labels")))
    return docs.select("doc_id", checks.alias("c")).select(
        "doc_id", "c.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.n_repeat_words", "c.base_failed",
        "c.kept", "c.score")


def chat_digests(rows: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and its text under the loss mask."""
    turns = chat_format.parse(F.col("formatted"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chat_format.format_chats(rows)
            .select("id", "formatted", turns.alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss"))
            .select(F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(told, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = read_table(spark, tables_dir, "pages")
    short_batches(pages)
    parts = pages.select("page_id", url_filter.host_of(F.col("url")).alias("host"),
                         url_filter.path_of(F.col("url")).alias("path"))
    judged = url_filter.judge_url(F.col("host"), F.col("path"))
    return parts.select("page_id", "host", "path", judged.alias("j")).select("page_id", "host", "path", "j.*")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), run_folder(spark, "simhash"))
    return found.select(F.col("id").alias("doc_id"), simhash.as_hex(F.col("fp")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def default_tokenizer() -> str:
    """The vocabulary file in the folder named by ``TOKENIZER_DIR``, which every executor must have."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what is left."""
    cut = repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"), run_folder(spark, "repeats"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and log what could not be read beside them."""
    folder = run_folder(spark, "archives")
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), folder, PAGE, "2026-07-01T00:00:00Z")
    records = materialize(warc.read_archives(archives).drop("payload"), f"{folder}/records")
    warc.gaps(records, archives).write.parquet(f"{folder}/gaps")

    def page(uri: str):
        return F.substring_index(uri, ":", -1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"),
                          "record_type", page("refers_to").alias("refers_to"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(read_table(spark, tables_dir, "pages"), run_folder(spark, "html"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")


def remove_alike_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that stay, and how many of them went."""
    left = line_dedup.remove_lines(read_table(spark, tables_dir, "documents"), run_folder(spark, "lines"))
    return left.select("row.doc_id", "n_lines", "n_removed", "text")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the edits between the two."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.find_leaks(docs, items).toDF("doc_id", "item_id", "edits", "n_words")


def whiten_embeddings(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """Every sound embedding on the first components of the table, one row for each component."""
    x = whitening.fixed_point(F.col("embedding"), steps=1024, shift=100_000)
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), x.alias("vector"))
    return whitened_rows(vectors, components, run_folder(spark, "whitening")).withColumnRenamed("id", "vec_id")


def whitened_rows(vectors: DataFrame, components: int, work: str) -> DataFrame:
    """One row for each vector and component, with how much the component explains and how white the result is.

    ``deviation`` is null where it has more than 64 bits.
    """
    vectors = materialize(vectors, f"{work}/vectors")
    fitted = whitening.fit(vectors)
    if fitted is None:
        return vectors.limit(0).selectExpr(
            "id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    found = materialize(whitening.whiten(vectors, fitted, components), f"{work}/whitened")
    shares = (fitted.eigenvalues[:components] / fitted.trace).tolist()
    error = whitening.identity_error(found, len(shares))
    return found.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(F.array(*[F.lit(s) for s in shares]), F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


#: What ``audit_sources`` returns, in SQL for DuckDB.
SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("source_divergence.sql").read_text()


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's words are from those of the other sources and of its language."""
    return term_audit.source_divergence(read_table(spark, tables_dir, "documents"), run_folder(spark, "term-audit"))


#: The storage tree that documents are dealt to: 40 equal shards.
STORAGE = sharding.even_tree(regions=2, racks=4, shards=5)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, and the shard it would have after one more is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        sharding.shard_of(F.col("doc_id"), sharding.add_region(STORAGE)).alias("grown_shard"))
    dealt = sharding.number_slots(docs, sharding.shard_of(F.col("doc_id"), STORAGE), run_folder(spark, "shards"))
    return dealt.select("row.doc_id", "row.size", "row.text_crc32", F.lit("key").alias("law"), "shard", "slot",
                        "row.grown_shard")
