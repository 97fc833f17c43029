"""Creation of the input tables at a storage location.

``ensure_tables`` creates each input as an empty Parquet table with its
declared schema when nothing is stored there yet, and never drops, truncates or
alters a table that exists.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schemas


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ensure_tables(spark: SparkSession, location: str) -> DataFrame:
    """Create the absent input tables under ``location``; report each table's state after the call."""
    rows = []
    for name, (schema, _key) in schemas.INPUTS.items():
        path = os.path.join(location, name)
        existing = _stored(spark, path)
        if existing is None:
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        rows.append((name, existing is not None, path))
    counts = None
    for name, existed, path in rows:
        part = spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(existed).alias("existed"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def append_rows(df: DataFrame, location: str, name: str) -> None:
    """Append rows to an input table created by ``ensure_tables``."""
    schema = schemas.INPUTS[name][0]
    df.select(*schema.fieldNames()).write.mode("append").parquet(os.path.join(location, name))
