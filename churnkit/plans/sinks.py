"""Storage of the warehouse: clean layer, derived tables, lookup layout, views, exports.

Every write is a full refresh that never appends and never deletes: a table
is stored as versions that are recorded when complete, and readers take the
newest one, so a new version replaces the earlier content completely, a run
stopped at any point and started again ends in the same state, and nothing a
caller pointed at is ever removed. Derived layers are written and read back
before the next layer is computed: each layer is computed once, and the next
one starts from stored Parquet instead of a long lineage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schemas
from churnkit.operators import keys
from churnkit.operators.risk import REVENUE_AT_RISK_COLUMNS
from churnkit.session import CHECKPOINT_CONF, checkpoint_dir
from churnkit.sources.inputs import POSITION, load_table
from churnkit.storage import record, records

CRLF = "\r\n"


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run's outputs, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/churnkit-{label}/{uuid.uuid4().hex}"


WAREHOUSE_CONF = "spark.churnkit.warehouse"


def warehouse_location(spark: SparkSession) -> str:
    """The folder of the stored tables, the same for every application.

    ``spark.churnkit.warehouse`` names it; otherwise it lies in the shared folder
    that ``spark.checkpoint.dir`` names.
    """
    shared = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return spark.conf.get(WAREHOUSE_CONF, None) or f"{shared.rstrip('/')}/churnkit-warehouse"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Store ``df`` as the current version of the Parquet table at ``path``; return the stored rows.

    The version counts once it is recorded, after the write.
    """
    path = path.rstrip("/")
    spark = df.sparkSession
    target = f"{path}/version-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    record(spark, path, [("version", 1 + max((r["number"] for r in records(spark, path)), default=0), target)])
    return spark.read.parquet(target)


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of the table at ``path``."""
    versions = records(spark, path.rstrip("/"))
    if not versions:
        raise FileNotFoundError(f"no table was stored at {path}")
    return max(versions, key=lambda r: (r["number"], r["path"]))["path"]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    return spark.read.parquet(newest_version(spark, path))


# Clean layer -------------------------------------------------------------------


#: Rejected rows keep their microseconds and nulls.
ROW_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def build_clean_layer(raw: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write the key-enforced inputs and one quarantine table of rejected rows.

    The quarantine keeps each rejected row as JSON next to its table, reason
    and key, since the three inputs have different columns.
    """
    stored: dict[str, DataFrame] = {}
    quarantine = None
    for name, (schema, key) in schemas.INPUTS.items():
        kept = keys.first_copies(raw[name], key, schema.fieldNames(), keys.IDENTICAL_COPIES[name])
        stored[name] = write_table(kept.select(*schema.fieldNames()), os.path.join(target, name))
        rejected = keys.rejected_rows(raw[name], key, name).select(
            "table_name",
            "reason",
            F.col(key).alias("key_value"),
            F.to_json(F.struct(*schema.fieldNames()), ROW_JSON).alias("row_json"),
        )
        quarantine = rejected if quarantine is None else quarantine.unionByName(rejected)
    stored["quarantine"] = write_table(quarantine, os.path.join(target, "quarantine"))
    return stored


def clean_layer_outcomes(stored: dict[str, DataFrame]) -> DataFrame:
    """Rows kept per input and rows quarantined per reason, from the stored layer."""
    kept = None
    for name in schemas.INPUTS:
        part = stored[name].agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(keys.KEPT).alias("outcome"), "row_count"
        )
        kept = part if kept is None else kept.unionByName(part)
    rejected = (
        stored["quarantine"]
        .groupBy("table_name", F.col("reason").alias("outcome"))
        .agg(F.count("*").alias("row_count"))
    )
    return kept.unionByName(rejected).where(F.col("row_count") > 0)


# Lookup layout -----------------------------------------------------------------


def clustered_write(risk: DataFrame, path: str, num_partitions: int | None = None) -> DataFrame:
    """Store revenue_at_risk laid out for its lookups and return the stored table.

    Directories per segment and recommended action make filters on either read
    only matching files; rows sorted by global rank inside each file keep Parquet
    min/max statistics tight for rank ranges; a bloom filter on user_id lets a
    single-user lookup skip row groups.
    """
    spark = risk.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    laid_out = risk.repartitionByRange(n, "segment", "recommended_action", "global_priority_rank").sortWithinPartitions(
        "segment", "recommended_action", "global_priority_rank"
    )
    stored = write_table(
        laid_out,
        path,
        partition_by=["segment", "recommended_action"],
        options={
            "parquet.bloom.filter.enabled#user_id": "true",
            "parquet.block.size": str(16 * 1024 * 1024),
        },
    )
    return stored.select(*REVENUE_AT_RISK_COLUMNS)


# Views -------------------------------------------------------------------------


def register_views(spark: SparkSession, reports: dict[str, DataFrame]) -> DataFrame:
    """Publish each report as a temporary view (replacing any earlier one) and count its rows."""
    for name, df in reports.items():
        df.createOrReplaceTempView(name)
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}") for name in reports
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# CSV exports -------------------------------------------------------------------

CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write ``df`` as one header CSV file with CRLF line ends, rows in ``order``.

    Meant for bounded report extracts (a top-k list, a per-segment summary):
    the rows are gathered into a single partition to produce one file.
    """
    header = ",".join(df.columns)
    body = df.select(
        *[F.col(c) for c in order],
        F.to_csv(F.struct(*[F.col(c) for c in df.columns]), CSV_WRITE_OPTIONS).alias("value"),
    )
    lines = (
        df.sparkSession.createDataFrame([(0, header)], "k int, value string")
        .unionByName(body.select(F.lit(1).alias("k"), *order, "value"), allowMissingColumns=True)
        .repartition(1)
        .sortWithinPartitions("k", *order)
        .select("value")
    )
    lines.write.mode("errorifexists").option("lineSep", CRLF).text(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with declared types (values that do not parse become NULL)."""
    return load_table(spark, path, schema, fmt="csv").drop(POSITION)
