"""Tables extended by functions on Arrow batches."""

from ledgerspark.llm.tables import PART_BYTES, map_batches


def test_large_batches_are_handled_in_parts(spark):
    long_texts = spark.range(0, 3_000, 1, 1).selectExpr("id", "repeat('word ', 1000 + id % 7) as text")
    sizes = map_batches(long_texts, lambda batch: {"bytes": [batch.nbytes] * batch.num_rows}, "bytes long").collect()
    assert [r.id for r in sizes] == list(range(3_000))
    assert all(len(r.text) == 5 * (1000 + r.id % 7) for r in sizes)
    assert max(r.bytes for r in sizes) < 1.1 * PART_BYTES


def test_tables_without_rows(spark):
    assert map_batches(spark.range(0), lambda batch: {"n": [1] * batch.num_rows}, "n long").collect() == []
