"""CSV hand-over of the warehouse inputs, as an upstream loader delivers them.

Inputs are written as header CSV files and read back with the declared
schemas. The options keep text exactly (quotes doubled, leading and trailing
spaces kept, embedded line breaks allowed), timestamps to the microsecond and
decimals to the cent, so the round trip is lossless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schemas
from churnkit.sources.inputs import CSV_READ_OPTIONS, POSITION, load_table

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_inputs_csv(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as header CSV under ``folder``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(folder, f"{name}.csv")
        df.drop(POSITION).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
        paths[name] = path
    return paths


def read_inputs_csv(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read CSV inputs back with their declared schemas."""
    out = {}
    for name, path in paths.items():
        out[name] = load_table(spark, path, schemas.ALL_TABLES[name], fmt="csv")
    assert CSV_READ_OPTIONS["header"] == "true"
    return out


def _blank_as_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def round_trip_report(original: dict[str, DataFrame], read_back: dict[str, DataFrame]) -> DataFrame:
    """Rows written, rows read, and stored rows (as a multiset) without an equal read-back row.

    An empty string and NULL count as equal.
    """
    parts = []
    for name, df in original.items():
        stored = _blank_as_null(df.drop(POSITION))
        back = _blank_as_null(read_back[name].drop(POSITION))
        unmatched = stored.exceptAll(back)
        parts.append(
            stored.agg(F.count("*").alias("rows_written"))
            .crossJoin(back.agg(F.count("*").alias("rows_read")))
            .crossJoin(unmatched.agg(F.count("*").alias("rows_unmatched")))
            .select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "rows_unmatched")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
