"""Parts of a stored table that appear complete or not at all.

Every write goes to a folder of its own, and a record of it is appended to the
table ``records`` beside it only when the write has ended. Readers go by the
records, so what a stopped job left behind is never read, and nothing that was
stored earlier is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

RECORD = "kind string, number long, path string"
#: Streams skip files whose time lies further than this behind the newest; a hundred years keeps late deliveries.
ANY_AGE = "36500d"


def record(spark: SparkSession, folder: str, entries: list[tuple[str, int, str]]) -> None:
    """Append (kind, number, path) entries in one file, so all of them count from the same moment."""
    spark.createDataFrame(entries, RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/records")


def records(spark: SparkSession, folder: str) -> list[Row]:
    """All entries recorded in ``folder``, a few for each write; none if nothing was ever stored there."""
    try:
        return spark.read.schema(RECORD).parquet(f"{folder}/records").collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def write_part(df: DataFrame, folder: str, kind: str, number: int) -> str:
    """Store ``df`` below ``folder``, record it under ``kind`` and ``number``, and return its path."""
    path = f"{folder}/{kind}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    record(df.sparkSession, folder, [(kind, number, path)])
    return path
