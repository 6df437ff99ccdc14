"""Replacing stored tables and models while they are read, and SQL as a source."""

import threading

import pytest
from pyspark.sql import functions as F

from parcelytics.sources import query_tables, read_table, replace_table, replacing, stored_table


def numbers(spark, first, last):
    return spark.range(first, last, numPartitions=3)


def test_readers_see_a_whole_version(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    with pytest.raises(FileNotFoundError):
        stored_table(spark, path)
    stored, rows = replace_table(numbers(spark, 0, 10), path)
    assert rows == stored.count() == stored_table(spark, path).count() == 10
    begun = stored_table(spark, path)
    with replacing(spark, path) as folder:
        numbers(spark, 0, 5).write.parquet(folder)
        assert stored_table(spark, path).count() == 10
        numbers(spark, 5, 30).write.mode("append").parquet(folder)
    assert stored_table(spark, path).count() == 30
    assert begun.count() == 10  # who began to read before reads the old rows to the end


def test_a_failed_replacement_changes_nothing(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    replace_table(numbers(spark, 0, 10), path)
    broken = numbers(spark, 0, 10).withColumn("id", F.when(F.col("id") == 9, F.raise_error(F.lit("broken"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="broken"):
        replace_table(broken, path)
    assert stored_table(spark, path).count() == 10
    assert len([*(tmp_path / "numbers" / "_versions").iterdir()]) == 1  # nothing is left of the failed one


def test_a_table_can_be_replaced_from_its_own_rows(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    replace_table(numbers(spark, 0, 10), path)
    assert replace_table(stored_table(spark, path).where("id > 6"), path)[1] == 3


def test_no_moment_without_the_table(spark, tmp_path):
    path, seen, done = f"{tmp_path}/numbers", set(), threading.Event()
    replace_table(numbers(spark, 0, 10), path)

    def read():
        while not done.is_set():
            seen.add(stored_table(spark, path).count())

    reader = threading.Thread(target=read)
    reader.start()
    for size in (20, 30, 40):
        replace_table(numbers(spark, 0, size), path)
    done.set()
    reader.join()
    assert seen <= {10, 20, 30, 40} and seen


def test_any_sql_text_over_the_tables_is_a_source(spark, small):
    spark.range(3).createOrReplaceTempView("sellers")  # a view of the session's own
    text = "SELECT seller_state, count(*) AS n FROM sellers s JOIN order_items i USING (seller_id) GROUP BY 1"
    got = query_tables(spark, small, text)
    want = read_table(spark, small, "sellers").join(read_table(spark, small, "order_items"), "seller_id").groupBy(
        "seller_state").agg(F.count("*").alias("n"))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert spark.table("sellers").count() == 3
    spark.catalog.dropTempView("sellers")
    with pytest.raises(Exception, match="NO_SUCH_COLUMN|UNRESOLVED"):
        query_tables(spark, small, "SELECT no_such_column FROM sellers")
    assert not spark.catalog.tableExists("sellers")
