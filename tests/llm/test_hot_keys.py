"""Rows of one frequent key are worked on by several tasks."""

from pyspark.sql import functions as F

from partnerlake.llm.hot_keys import join_per_key


def test_one_keys_rows_reach_several_tasks(spark):
    rows = spark.range(20_000).select(F.col("id").alias("row"), F.when(F.col("id") % 5 > 0, 7).otherwise(F.col("id")).alias("k"))
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")).withColumn("double", F.col("k") * 2)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_per_key(rows, per_key, ["k"], "n", "row").withColumn("task", F.spark_partition_id())
        assert joined.filter("double <> 2 * k OR double IS NULL").count() == 0
        tasks = [r["count"] for r in joined.filter("k = 7").groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(tasks) == 16_000 and len(tasks) >= 6 and max(tasks) < 4_000
