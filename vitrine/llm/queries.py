"""Queries that apply the text operators to whole tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, exact, language, main_text, mixing, phrases, quality, rules, search, simhash, token_counts, warc
from vitrine.llm.common import remainder, stored, with_row
from vitrine.session import scratch_dir

MODEL_WINDOW = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known language."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = remainder("doc_id", 5)
    prototypes = language.fit_prototypes(docs.where(fold != 0).withColumnRenamed("doc_id", "key"))
    found = docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), language.language_udf(prototypes)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document's text. The lower half of the id range is the history."""
    docs = with_row(_table(spark, data_dir, "documents").select("doc_id", exact.text_digest().alias("digest")))
    found = exact.deduplicate(docs, exact.lower_half(docs))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix of the sources, with small sources lifted."""
    docs = with_row(_table(spark, data_dir, "documents").select("doc_id", "source"))
    return mixing.interleave(docs).select("doc_id", "_place.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document, named by the smallest doc_id in it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", simhash.fingerprint_udf()("text").alias("fp"))
    classes = stored(simhash.near_duplicates(stored(docs, "document-fingerprints")), "document-classes")
    smallest = stored(classes.groupBy("class").agg(F.min("doc_id").alias("component_id")), "class-names")
    named = classes.join(smallest, "class")
    return named.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    fold = remainder("doc_id", 3)
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels").where(fold != 1))
    scored = docs.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), quality.quality_udf(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to compressed WARC archives, then list the records read back from them."""
    root = scratch_dir(spark, "archives")
    manifest = warc.write_archives(warc.plan_records(with_row(_table(spark, data_dir, "pages").select("page_id", "url", "html"))), root)
    records = warc.read_archives(manifest, root, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenize_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of every document's BPE ids and of the text decoded from them.

    ``rank_file`` is a .tiktoken file on the driver; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR.
    """
    return tokenize(_table(spark, data_dir, "documents"), rank_file)


def tokenize(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``tokenize_documents`` for the documents (doc_id, text) of a DataFrame."""
    ranks = Path(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()
    return docs.select("doc_id", bpe.encode_udf(ranks)("text").alias("e")).select("doc_id", "e.*")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and verdict of every document; documents labelled good are the trusted text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    judged = rules.apply_rules(docs, _table(spark, data_dir, "labels").where("quality = 1"))
    return judged.select("doc_id", *rules.COUNTS, "base_failed", "kept", "score")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", main_text.main_text_udf()("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def count_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's window of 2048 tokens.

    ``vocabulary_file`` is a tokenizer.json file on the driver; by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    vocabulary = Path(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text("utf-8")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counted = _table(spark, data_dir, "documents").select("doc_id", size.alias("n_bytes"), token_counts.token_count_udf(vocabulary)("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MODEL_WINDOW)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
