"""Table creation, typed loads of unreadable values, and the clustered lookup layout."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.plans import sinks
from churnkit.plans.warehouse import RetentionWarehouse
from churnkit.sources.inputs import load_users
from churnkit.sources.tables import append_rows, ensure_tables


def test_ensure_tables_creates_only_what_is_absent(spark, tmp_path):
    location = str(tmp_path / "inputs")
    first = {r["table_name"]: (r["existed"], r["row_count"]) for r in ensure_tables(spark, location).collect()}
    assert first == {name: (False, 0) for name in schemas.INPUTS}
    # Made-up user rows for the test.
    rows = [("USR_1", None, "A", None, "Pro", None, None, None, None, 1, None)] * 2
    append_rows(spark.createDataFrame(rows, schemas.USERS), location, "users_clean")
    second = {r["table_name"]: (r["existed"], r["row_count"]) for r in ensure_tables(spark, location).collect()}
    assert second == {"users_clean": (True, 2), "orders_clean": (True, 0), "events_clean": (True, 0)}
    assert spark.read.parquet(os.path.join(location, "orders_clean")).schema == schemas.ORDERS


def test_unreadable_csv_values_become_null(spark, tmp_path):
    path = tmp_path / "users.csv"
    # Made-up rows with values that do not parse as their declared types.
    path.write_text(
        "user_id,email,name,country,plan,channel,age,created_at,last_login_at,is_active,lifetime_value\n"
        "USR_1,a@x.test,A,UK,Pro,web,abc,2023-02-30 10:00:00,2023-01-01T10:00:00.123456,1,12.345\n"
        "USR_2,,B,,Free,web,41,2023-01-01 00:00:00,,yes,not-money\n",
        encoding="utf-8",
    )
    rows = {r["user_id"]: r for r in load_users(spark, str(path), fmt="csv").collect()}
    assert rows["USR_1"]["age"] is None and rows["USR_1"]["created_at"] is None
    assert str(rows["USR_1"]["lifetime_value"]) == "12.35"
    assert rows["USR_1"]["last_login_at"].microsecond == 123456
    assert rows["USR_2"]["age"] == 41 and rows["USR_2"]["is_active"] is None
    assert rows["USR_2"]["lifetime_value"] is None


def test_clustered_layout_prunes_and_sorts(spark, sf_small, tmp_path):
    risk = RetentionWarehouse.open(spark, sf_small).risk
    stored = sinks.clustered_write(risk, str(tmp_path / "risk"), num_partitions=4)
    assert stored.count() == risk.count()
    version = glob.glob(str(tmp_path / "risk" / "version-*"))[0]
    assert glob.glob(os.path.join(version, "segment=*", "recommended_action=*"))
    text = stored.where(F.col("segment") == "Churned")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PartitionFilters: [isnotnull(segment" in text
    for f in glob.glob(os.path.join(version, "segment=*", "recommended_action=*", "*.parquet")):
        ranks = pq.read_table(f, columns=["global_priority_rank"]).column(0).to_pylist()
        assert ranks == sorted(ranks)
