"""Appending to a stored table so that no row is ever stored twice, however often the same rows arrive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import bounded_broadcast

# Batches of up to this many rows are looked up in the table without shuffling what it holds.
LOOKUP_MAX_ROWS = 1_000_000


def append_missing(rows: DataFrame, path: str, key: list[str], part: str, fmt: str = "orc") -> None:
    """Append the rows of ``rows`` whose ``key`` the table at ``path`` does not hold yet, one per key.

    The table is partitioned by ``part``, which must follow from the key: only the partitions that ``rows`` touch are
    searched, and of these only the key columns. The keys lie in the same files as the rows, so after a crash the table is
    never ahead of its index or behind it: appending the same rows again adds exactly those that are still missing. One
    writer at a time may append. ``rows`` is read several times, so it should be cached or stored.
    """
    spark = rows.sparkSession
    counts = dict(rows.groupBy(part).count().collect())
    if not counts:
        return
    touched = F.col(part).isin([p for p in counts if p is not None])
    touched = touched | F.col(part).isNull() if None in counts else touched
    try:
        held = spark.read.format(fmt).schema(rows.schema).load(path).filter(touched).select(*key)
        held = held.join(bounded_broadcast(rows.select(*key), LOOKUP_MAX_ROWS, sum(counts.values())), key, "left_semi")
        rows = rows.join(held, key, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.dropDuplicates(key).hint("rebalance", part).write.format(fmt).mode("append").partitionBy(part).save(path)
