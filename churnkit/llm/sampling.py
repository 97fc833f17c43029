"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def sample_per_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so a rerun takes the same ones. Only
    the two columns are read to count the labels, and nothing is shuffled but
    those counts. Rows with a null label are left out.
    """
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(F.col(label).isNotNull() & (place < share[F.col(label)]))
