"""Row keys, stored intermediate tables and skew-proof joins that the text operators share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.workspace import new_dir

# Names of the two columns that identify a stored row: a hash of its file and its place there.
FILE, ROW = "__file", "__row"
ROW_KEY = [FILE, ROW]

# A group is heavy when it holds more than one in so many rows, so there are fewer heavy groups than this.
HEAVY_SHARE = 1024


# Rows handed to Python at once. Texts can be long, so batches are smaller than Spark's default of 10,000.
TEXT_BATCH_ROWS = 500
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(spark: SparkSession) -> None:
    """Bound the memory that texts take in Python workers, unless the session sets a smaller batch itself."""
    if int(spark.conf.get(_BATCH_CONF)) > TEXT_BATCH_ROWS:
        spark.conf.set(_BATCH_CONF, TEXT_BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which also cuts its lineage."""
    path = new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself if its rows come straight from files, else a copy written to the work folder."""
    try:
        _file_rows(docs)
        return docs
    except AnalysisException:
        return stored(docs, "rows")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key per row that stays the same however often and wherever the row is read.

    The key is the row's place in its Parquet file, so it needs neither unique nor non-null ids. To match keys of two
    calls, pass both the same result of :func:`in_files`.
    """
    return _file_rows(in_files(docs))


def _file_rows(docs: DataFrame) -> DataFrame:
    place = docs.metadataColumn("_metadata")
    keyed = docs.select("*", F.xxhash64(place["file_path"]).alias(FILE), place["row_index"].alias(ROW))
    keyed.schema
    return keyed


def with_stored_place(docs: DataFrame, name: str = "position") -> DataFrame:
    """``docs`` with each row's place, from 0, in the order in which the rows were written.

    Spark numbers the files of a write in the order of its partitions, but reads them back in any order. A small table
    with the rows before each file is broadcast.
    """
    docs = in_files(docs)
    place = docs.metadataColumn("_metadata")
    files = docs.select(place["file_name"].alias(FILE)).groupBy(FILE).agg(F.count("*").alias("__n"))
    number = F.regexp_extract(FILE, r"^part-(\d+)", 1).try_cast("bigint")
    earlier = Window.orderBy(number, FILE).rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(FILE, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    return docs.select("*", place["file_name"].alias(FILE), place["row_index"].alias(ROW)).join(
        F.broadcast(starts), FILE).withColumn(name, F.col("__start") + F.col(ROW)).drop(*ROW_KEY, "__start")


def attach_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str, share: int = HEAVY_SHARE) -> DataFrame:
    """Left-join ``groups`` (one row per ``key``, with its number of rows in ``size``) to ``rows``.

    The join must not send a group that holds a large share of all rows to one task. Fewer than
    ``share`` groups can hold more than ``1 / share`` of the rows, so these few are
    broadcast; the rows of all others meet their group in an ordinary join.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.col(size) * share > total
    few = F.broadcast(groups.filter(heavy))
    keys = [key] if isinstance(key, str) else key
    rest = rows.join(few.select(*keys), key, "left_anti").join(groups.filter(~heavy), key, "left")
    return rows.join(few, key).unionByName(rest)


# Bitmaps of 4 KB, for 32,768 rows of a file each, that are broadcast at most: 64 MB for about 500 million rows.
MAX_BITMAPS = 16_384


def parted_by_marks(keyed: DataFrame, marks: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """The rows of ``keyed`` without a row in ``marks``, and those with one. Both tables have a row key.

    One bit per row tells them apart where it is read, so a join with ``marks`` has to move marked rows only. For more rows than
    ``MAX_BITMAPS`` cover the first part is None and the second holds all rows.
    """
    number = F.col(ROW) + 1  # bitmaps number their bits from 1
    bitmaps = stored(marks.groupBy(FILE, F.bitmap_bucket_number(number).alias("__part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("__bits")), "marked-rows")
    if bitmaps.count() > MAX_BITMAPS:
        return None, keyed
    bit = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("__bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    rows = keyed.withColumn("__part", F.bitmap_bucket_number(number)).join(F.broadcast(bitmaps), [FILE, "__part"], "left")
    return rows.filter(~marked).select(*keyed.columns), rows.filter(marked).select(*keyed.columns)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are in ``dropped``, with the columns of ``docs``.

    The keys are stored first, so that Spark knows their size and broadcasts them only when small.
    """
    keys = stored(dropped.select(*ROW_KEY), "dropped")
    return with_row_key(docs).join(keys, ROW_KEY, "left_anti").drop(*ROW_KEY)
