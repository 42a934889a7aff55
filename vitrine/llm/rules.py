"""Quality rules: base counts of a text, and how much likelier trusted text makes it than raw text.

N-grams (runs of letters and digits or of symbols, and pairs of neighbours) are
hashed to buckets. Bucket frequencies in a trusted sample and in the whole
corpus form two multinomials. A document's score is the log-likelihood ratio of
its n-grams under the two, divided by their number; every document is held
against the same threshold. All of it runs as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 10_000
TRUST = 0.1  # share of corpus frequencies mixed into the target's, so that an unseen n-gram has a finite ratio
THRESHOLD = -0.25
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORDS = r"array_remove(split(coalesce({text}, ''), '[\\x20\\x09-\\x0D]+'), '')"
#: Words in windows of five that occur at least twice. Equal hashes meet after sorting; the windows' places are
#: sorted again, and each covers the words up to the next place, five at most.
REPEATED = """
    transform(array(transform(_words, w -> xxhash64(w))), h ->
      transform(array(if(size(h) < 5, cast(array() as array<bigint>),
        transform(sequence(0, greatest(size(h) - 5, 0)), i -> xxhash64(h[i], h[i + 1], h[i + 2], h[i + 3], h[i + 4])))), seen ->
        if(size(seen) = size(array_distinct(seen)), 0L,
          transform(array(array_sort(transform(seen, (x, i) -> struct(x, i)))), s ->
            transform(array(array_sort(transform(
                filter(s, (e, i) -> e.x <=> get(s, i - 1).x or e.x <=> get(s, i + 1).x), e -> e.i))), p ->
              aggregate(transform(p, (at, i) -> least(5, coalesce(get(p, i + 1) - at, 5))), 0L, (a, b) -> a + b)
            )[0])[0]))[0])[0]
"""


def base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; all 0 for a null or empty text.

    Columns of these names in ``docs`` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = [c for c in docs.columns if c not in COUNTS]
    row = F.struct(*kept).alias("_kept")  # in a struct, the other columns' names cannot clash with the working ones
    counted = docs.select(row, F.expr(WORDS.format(text=f"`{text}`")).alias("_words"), lines.alias("_lines"))
    return counted.select(
        "_kept.*",
        F.size("_words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(REPEATED).alias("n_repeat_words"),
    )


def ngram_buckets(text: str = "text", buckets: int = BUCKETS) -> Column:
    """Buckets of all n-grams of a text: its tokens, then its pairs of neighbouring tokens."""
    return F.expr(
        rf"""transform(array(transform(
               regexp_extract_all(coalesce(`{text}`, ''), '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}\\s]+', 0), t -> xxhash64(t))), h ->
             concat(transform(h, x -> cast(pmod(x, {buckets}) as int)),
                    transform(slice(h, 2, size(h)), (x, i) -> cast(pmod(xxhash64(h[i], x), {buckets}) as int))))[0]"""
    )


def bucket_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """log(target frequency / corpus frequency) of each bucket, to four places.

    Corpus frequencies count every document in ``docs`` (doc_id, text), the
    target's all those whose doc_id is in ``trusted``. With no trusted document
    all ratios are 0.
    """
    ids = trusted.where("doc_id is not null").select("doc_id").distinct().withColumn("target", F.lit(1))
    marked = docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left")  # there may be too many to broadcast
    counts = marked.select("target", F.explode(ngram_buckets(buckets=buckets)).alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("raw"), F.count("target").alias("target")
    )
    everywhere = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    every = Window.partitionBy(F.lit(0))
    seen = everywhere.select("bucket", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("raw", "target"))).withColumns(
        {"all_raw": F.sum("raw").over(every), "all_target": F.sum("target").over(every)}
    )
    corpus_share = (F.col("raw") + 1) / (F.col("all_raw") + buckets)
    ratio = F.log((F.col("target") / F.col("all_target") / corpus_share + TRUST) / (1 + TRUST))
    rows = seen.select("bucket", F.when(F.col("all_target") > 0, F.round(ratio, 4)).otherwise(0.0).alias("ratio"))
    return [row.ratio for row in rows.orderBy("bucket").collect()]


def score(ratios: list[float], text: str = "text") -> Column:
    """Mean log-likelihood ratio of a text's n-grams; 0 for a text without one."""
    table = f"cast(split('{' '.join(map(str, ratios))}', ' ') as array<double>)"  # a constant, folded once
    total = F.transform(
        F.array(ngram_buckets(text, len(ratios))),
        lambda found: F.aggregate(found, F.lit(0.0), lambda a, b: a + F.get(F.expr(table), b)) / F.greatest(F.size(found), F.lit(1)),
    )
    return total[0]


def apply_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Base counts, score and verdict of every document (doc_id, text).

    base_failed: fewer than ten words, or more than a fifth of the words in
    repeated windows. kept: not base_failed, and a score of ``threshold`` or more.
    """
    ratios = bucket_ratios(docs, trusted)
    scored = base_counts(docs.withColumn("score", score(ratios)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))
