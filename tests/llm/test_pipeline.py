"""The corpus pipeline on made-up documents: what each stage keeps."""

import corpus_pipeline
from tests.llm.test_text_operators import documents, odd_rows


def test_stages_keep_one_of_each_text(spark, scratch):
    long = " ".join(f"word{i * i}" for i in range(600))
    rows = [*odd_rows(), (300, long, "en", "s1"), (301, long, "en", "s1"), (302, f"{long} end", "en", "s1")]
    docs = documents(spark, rows, scratch)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = sorted(r.doc_id for r in docs.where("doc_id is not null").collect())
        assert name == "tokens" or docs.columns == before.columns
    assert not {1, 2} & set(kept["language"]) and {4, 5, 8, 200, 302} <= set(kept["language"])
    assert 301 in kept["exact_copies"] and 300 not in kept["exact_copies"] and kept["exact_copies"].count(3) == 1
    assert 301 in kept["near_copies"] and 302 not in kept["near_copies"]
    assert kept["near_copies"] == kept["mix"] == kept["tokens"]


def test_empty_table(spark, scratch):
    documents(spark, [], scratch)
    assert corpus_pipeline.run(spark, scratch).count() == 0
