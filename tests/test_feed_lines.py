"""Lines of feed files get their numbers where they are read."""

from pyspark.sql import functions as F

from billforge.sources.usage import with_line_numbers


def test_lines_of_split_files_are_numbered_without_moving(spark, tmp_path):
    # Made-up files of several blocks each.
    sizes = {"a.csv": 700, "b.csv": 1, "c.csv": 300}
    for name, n in sizes.items():
        (tmp_path / name).write_text("number\n" + "".join(f"{i:07d}\n" for i in range(2, n + 2)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = spark.read.schema("number string").option("header", True).csv(str(tmp_path)).select(
            F.col("number").cast("long").alias("number"), F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_rowid"),
        )
        assert read.select("source_file", "_block").distinct().count() > 6
        rows = with_line_numbers(read).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert len(rows) == sum(sizes.values())
    assert all(r.line_no == r.number for r in rows)
    assert all(r.task == r._rowid >> 33 for r in rows)
