"""Row numbers of a table on made-up documents."""

from tests.llm.test_text_operators import documents
from vitrine.llm.common import ROW, with_row


def test_row_numbers_stay_when_splits_change(spark, scratch):
    rows = with_row(documents(spark, [(i, f"text {i}", "en", "s") for i in range(300)], scratch))
    before = {r.doc_id: r[ROW] for r in rows.select("doc_id", ROW).collect()}
    one_split = {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    for key, value in one_split.items():
        spark.conf.set(key, value)
    try:
        after = {r.doc_id: r[ROW] for r in rows.select("doc_id", ROW).collect()}
    finally:
        for key in one_split:
            spark.conf.unset(key)
    assert before == after and len(set(after.values())) == 300
