"""Published tables: lookups read few row groups, and names only ever point to finished versions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnkit.plans import publish, sinks


def share_read(folder, column, value):
    """The share of row groups whose smallest and largest value leave room for ``value``."""
    read = total = 0
    for file in Path(folder).glob("*.parquet"):
        found = pq.ParquetFile(file)
        place = found.schema_arrow.names.index(column)
        for i in range(found.metadata.num_row_groups):
            limits = found.metadata.row_group(i).column(place).statistics
            total += 1
            read += limits.has_min_max and limits.min <= value <= limits.max
    assert total >= 100
    return read / total


def test_both_lookups_skip_most_row_groups(spark, tmp_path):
    n = 60_000
    rows = spark.range(n).select(
        F.concat(F.lit("USR_"), F.lpad((F.col("id") * 7919 % n).cast("string"), 7, "0")).alias("user_id"),
        (F.col("id") * 104729 % n).alias("rank"),
        F.element_at(F.array(*map(F.lit, "abcdef")), (F.col("id") % 6 + 1).cast("int")).alias("action"),
    )
    for columns in (("user_id", "rank"), ("rank", "action")):
        path = f"{tmp_path}/{columns[0]}"
        stored = publish.write_for_lookups(rows, path, columns, num_partitions=150, bits=5)
        assert stored.count() == n
        folder = sinks.newest_version(spark, path)
        looked_up = {"user_id": "USR_0031234", "rank": 41_234, "action": "c"}
        # A sixth of the rows hold the action; a value of its own would touch one part in twelve if both columns shared evenly.
        for column in columns:
            assert share_read(folder, column, looked_up[column]) < (0.35 if column == "action" else 0.2), (columns, column)


def test_names_move_only_to_finished_versions(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    with pytest.raises(FileNotFoundError):
        publish.point_name(spark, "published_numbers", path)
    publish.write_for_lookups(spark.range(10), path, ["id"], 2)
    publish.point_name(spark, "published_numbers", path)
    assert spark.table("published_numbers").count() == 10
    with pytest.raises(Exception, match="stopped on purpose"):
        publish.write_for_lookups(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped on purpose"))).cast("long").alias("id")), path, ["id"], 2)
    publish.point_name(spark, "published_numbers", path)
    assert spark.table("published_numbers").count() == 10
    publish.write_for_lookups(spark.range(3).where("id > 7"), path, ["id"], 2)
    publish.point_name(spark, "published_numbers", path)
    assert spark.table("published_numbers").count() == 0
    spark.sql("DROP VIEW published_numbers")
