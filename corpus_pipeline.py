"""Turn the documents table into tokenized training data, one stage after another.

Every stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns them; its result is written as Parquet and reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import exact, language, mixing, simhash
from vitrine.llm.common import PLACE, ROW, stored, with_place, with_row
from vitrine.llm.queries import tokenize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is found: those without a letter."""
    prototypes = language.fit_prototypes(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    found = language.language_udf(prototypes)("text")["lang_pred"]
    return docs.where(found != language.UNKNOWN) if prototypes else docs.where(F.col("text").rlike(r"\p{L}"))


def drop_rows(placed: DataFrame, numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without those whose row numbers are in ``dropped``; texts are reread, not stored again."""
    places = stored(numbered.join(dropped, ROW, "left_semi").select(PLACE), "dropped-documents")
    return placed.join(places, PLACE, "left_anti").drop(*PLACE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest doc_id."""
    docs = with_place(docs)
    rows = with_row(docs.select("doc_id", *PLACE, exact.text_digest().alias("digest")))
    found = exact.deduplicate(rows, exact.lower_half(rows))
    return drop_rows(docs, rows, found.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest doc_id."""
    docs = with_place(docs)
    rows = with_row(docs.select("doc_id", *PLACE, simhash.fingerprint_udf()("text").alias("fp")))
    classes = stored(simhash.near_duplicates(rows.select("doc_id", ROW, "fp")), "document-classes")
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", ROW)
    first = classes.groupBy("class").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = classes.join(stored(first, "class-heads"), "class").where(F.col(ROW) != F.col(f"first.{ROW}"))
    return drop_rows(docs, rows, copies)


def order_by_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of the mix, so that reading on meets the sources by their weights."""
    docs = with_place(docs)
    mixed = mixing.interleave(with_row(docs.select("source", *PLACE)))
    places = stored(mixed.select(*PLACE, F.col("_place.slot").alias("_slot")), "mix-places")
    placed = docs.join(places.hint("shuffle_hash"), PLACE)  # the places are hashed, so the texts are not sorted for the join
    return placed.repartitionByRange("_slot", *PLACE).sortWithinPartitions("_slot", *PLACE).drop("_slot", *PLACE)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count and digests of every document's BPE ids."""
    return tokenize(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", order_by_target_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages in order to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
