"""A large batch of new texts against a small index of known ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from revgov.llm.exact_dedup import add_to_index, build_index, text_digest, text_groups


def test_large_batch_is_looked_up_in_several_tasks(spark):
    texts = lambda low, high, add: text_groups(
        spark.range(low, high).select((F.col("id") + add).alias("doc_id"), text_digest(F.col("id").cast("string")).alias("digest"))
    )
    index = build_index(texts(0, 50, 0))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join small partitions
    try:
        rows = add_to_index(index, texts(20, 60_000, 100_000)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len({bytes(row.digest) for row in rows}) == len(rows) == 60_000
    assert sorted(row.keep_id for row in rows) == [*range(50), *range(100_050, 160_000)]
    assert sum(row.group_size == 2 for row in rows) == 30
    assert len({row.task for row in rows}) > 1
