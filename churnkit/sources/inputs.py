"""Typed scans of the warehouse inputs.

Every input is read against its declared schema. A stored value that cannot be
read as its declared type becomes NULL instead of failing the job, and nothing
is trimmed, re-cased or defaulted: cleaning is the job of the key-enforcement
step and the audits, not of the loader.

Optionally a loader tags each row with its stored position, a sortable struct
that follows the order rows have in storage (file path, then the row's place in
the file). Key enforcement uses it to keep the first stored copy of a key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schemas

POSITION = "_stored_pos"


def _conform(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``raw`` onto ``schema``: same names and types, unreadable values as NULL."""
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    extra = [F.col(POSITION)] if POSITION in present else []
    return raw.select(*cols, *extra)


def _parquet_position() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.lit(0).cast("long").alias("block"),
        F.col("_metadata.row_index").alias("row"),
    )


def _text_position() -> Column:
    # Within one split a task reads rows in file order, so the generated id
    # increases with the row's place; splits of a file are ordered by offset.
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


# An unquoted empty field is NULL and a quoted one ("") an empty string: the
# NUL sentinel as null marker keeps Spark from folding both into NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def load_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    with_position: bool = False,
) -> DataFrame:
    """Read ``path`` as ``fmt`` ('parquet' or 'csv') and conform it to ``schema``."""
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        if with_position:
            raw = raw.withColumn(POSITION, _parquet_position())
    elif fmt == "csv":
        # Every column is read as text first, then converted with try_cast so an
        # unreadable value becomes NULL rather than an error.
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        raw = spark.read.options(**CSV_READ_OPTIONS).schema(text_schema).csv(path)
        if with_position:
            raw = raw.withColumn(POSITION, _text_position())
    else:
        raise ValueError(f"unsupported input format: {fmt!r}")
    return _conform(raw, schema)


def input_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Location of ``table`` inside an input folder (one file or folder per table)."""
    return os.path.join(folder, f"{table}.{fmt}")


def load_users(spark: SparkSession, path: str, fmt: str = "parquet", with_position: bool = False) -> DataFrame:
    """Users with the declared eleven-column schema, one row per stored row."""
    return load_table(spark, path, schemas.USERS, fmt, with_position)


def load_orders(spark: SparkSession, path: str, fmt: str = "parquet", with_position: bool = False) -> DataFrame:
    """Orders with the declared eleven-column schema, one row per stored row."""
    return load_table(spark, path, schemas.ORDERS, fmt, with_position)


def load_events(spark: SparkSession, path: str, fmt: str = "parquet", with_position: bool = False) -> DataFrame:
    """Product events with the declared eight-column schema, one row per stored row."""
    return load_table(spark, path, schemas.EVENTS, fmt, with_position)


def load_query_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Database query log with the declared five-column schema, one row per stored row."""
    return load_table(spark, path, schemas.QUERY_LOG, fmt)


def load_raw_inputs(
    spark: SparkSession, folder: str, fmt: str = "parquet", with_position: bool = True
) -> dict[str, DataFrame]:
    """The three warehouse inputs of ``folder`` keyed by table name, position-tagged."""
    return {
        name: load_table(spark, input_path(folder, name, fmt), schema, fmt, with_position)
        for name, (schema, _key) in schemas.INPUTS.items()
    }
