"""Remove lines that many documents share.

How many documents hold a line is kept in levelled sorted runs: each batch of
documents adds a run of line digests with counts, sorted by digest, and when a
level has gathered enough runs they are merged into one run of the next level.
A batch is cleaned by a merge join of its lines with the runs. Everything is
Spark's own functions; texts never meet the runs, only 16-byte digests do.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.words import ascii_lower
from churnkit.session import checkpoint_dir
from churnkit.storage import record, records

#: Stripped from both ends of a line before lines are compared.
MARGIN = " \t\n\x0b\f\r"


def line_digests(text: Column) -> Column:
    """The digest of every line's key, in order: trimmed, A-Z lower-cased; null for blank lines."""
    keys = F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n")
    digest = lambda line: F.when(F.trim(line, F.lit(MARGIN)) != "", F.unhex(F.md5(F.trim(line, F.lit(MARGIN)))))
    return F.transform(keys, digest)


class LineRuns:
    """Counts of documents per line, in sorted runs under ``folder``.

    Each version of the runs is recorded after they are written, so a job that
    dies leaves the last version intact. Without ``folder`` a new one in the
    cluster's shared checkpoint folder is taken; with the folder of an earlier
    job, its runs go on.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fan_out: int = 4):
        self.spark, self.fan_out = spark, fan_out
        self.folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/line-runs/{uuid.uuid4().hex}"
        known = records(spark, self.folder)
        self.version = max((r["number"] for r in known), default=0)
        self.runs = [(int(r["kind"]), r["path"]) for r in known if r["number"] == self.version]  # level and path

    def add(self, documents: DataFrame) -> None:
        """Count the lines of new documents and merge full levels."""
        lines = documents.select(F.explode(F.array_distinct(line_digests(F.col("text")))).alias("line"))
        counted = lines.where("line is not null").groupBy("line").agg(F.count("*").alias("documents"))
        self.runs.append((0, self.write(counted)))
        level = 0
        while len(full := [path for at, path in self.runs if at == level]) >= self.fan_out:
            self.runs = [r for r in self.runs if r[0] != level] + [(level + 1, self.write(self.merged(full)))]
            level += 1
        self.version += 1
        record(self.spark, self.folder, [(str(at), self.version, path) for at, path in self.runs])

    def write(self, counts: DataFrame) -> str:
        path = f"{self.folder}/run-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("line").write.parquet(path)
        return path

    def merged(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.union, [self.spark.read.parquet(path) for path in paths])
        return runs.groupBy("line").agg(F.sum("documents").alias("documents"))

    def common(self, min_documents: int) -> DataFrame:
        """Digests of the lines that at least so many documents hold."""
        return self.merged([path for _, path in self.runs]).where(F.col("documents") >= min_documents).select("line")


def without_common_lines(documents: DataFrame, runs: LineRuns, min_documents: int = 10) -> DataFrame:
    """``documents`` with ``text`` cleaned, plus ``n_lines`` and ``n_dropped``.

    Lines that at least ``min_documents`` documents of ``runs`` hold lose all
    their occurrences; blank lines stay. Null and empty texts are one empty
    line. Every row counts as a document, repeated rows too, and an empty table
    gives no rows. Other columns pass through, but for earlier ones named
    ``n_lines`` or ``n_dropped``, which are replaced.
    """
    counts = ("n_lines", "n_dropped")
    text = F.coalesce("text", F.lit(""))
    # Rows that share an id can have different texts, so lines are dropped by id and text.
    key = [F.col("doc_id").alias("id"), F.xxhash64(text).alias("hash")]
    places = documents.select(*key, F.posexplode(line_digests(F.col("text"))).alias("place", "line")).where("line is not null")
    shared = places.join(runs.common(min_documents).hint("merge"), "line", "left_semi")
    drops = shared.groupBy(F.col("id").alias("of_id"), F.col("hash").alias("of_hash")).agg(F.collect_set("place").alias("drop"))

    others = [c for c in documents.columns if c not in ("text", *counts)]
    rows = documents.select(F.struct(*others).alias("row"), *key, F.split(text, "\n").alias("lines"))
    joined = rows.join(drops, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_hash")), "left")
    # Numbers are looked up by hash, so the time grows with the lines, however many of them go.
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    kept = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(F.transform(stay, lambda i: F.col("lines")[i]))
    cleaned = {"text": F.array_join(kept, "\n"), "n_lines": F.size("lines").cast("long")}
    cleaned["n_dropped"] = F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long")
    columns = [c for c in documents.columns if c not in counts] + list(counts)
    return joined.select(*[cleaned.get(c, F.col("row")[c]).alias(c) for c in columns])
