"""Hooks for user code: a per-record flat map and a per-key reduce.

- :func:`flat_map_pairs` runs a Python function that turns one record into any number of
  ``(key, value)`` pairs, as an Arrow-batched Python UDTF joined laterally to the input.
- :func:`pipe_through_program` streams records through an external program's stdin and reads
  tab-separated rows from its stdout (Spark SQL script transformation), for mapper programs
  written for line-oriented streaming jobs. The command must be runnable on every executor.
- :func:`reduce_groups` hands every value of one key to a Python reducer as a stream of pandas
  batches (grouped ``applyInPandas`` in its iterator form), so a large group never has to fit
  in memory at once. A reducer that may be applied to partial results (a sum, a max) can be
  declared ``combinable``: each task then pre-reduces its own rows per key before the shuffle,
  like a MapReduce combiner, so a hot key arrives at its reducer as one value per task.
- :func:`reduce_sorted` hands a reducer the values of each key one by one in a chosen order, for
  code that compares neighbours or stops early, as programs that read sorted lines do.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Result rows that an ordered reducer hands back to Spark at once.
RESULT_ROWS = 10_000


@contextmanager
def _shipped(fn: Callable) -> Iterator[None]:
    """Send the code of this module and of the module that holds ``fn`` along with a plan made inside the block, so
    Python workers need neither installed (they still need pandas and pyarrow). Other plans are not affected."""
    known = cloudpickle.list_registry_pickle_by_value()
    modules = [sys.modules[name] for name in {__name__, getattr(fn, "__module__", None)} - known - {None, "__main__", "builtins"}]
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
    try:
        yield
    finally:
        for module in modules:
            cloudpickle.unregister_pickle_by_value(module)


def flat_map_pairs(
    df: DataFrame,
    column: str,
    fn: Callable[[Any], Iterable[tuple[Any, Any]]],
    key_type: str = "string",
    value_type: str = "bigint",
) -> DataFrame:
    """Apply ``fn`` to every value of ``column``; one output row ``(key, value)`` per emitted pair."""

    class _Pairs:
        def eval(self, record: Any):
            for k, v in fn(record):
                yield k, v

    pairs_udtf = udtf(_Pairs, returnType=f"key {key_type}, value {value_type}", useArrow=True)
    with _shipped(fn):
        return df.select(column).lateralJoin(pairs_udtf(F.col(column).outer())).select("key", "value")


def pipe_through_program(df: DataFrame, column: str, command: str,
                         out_schema: str = "key string, value bigint") -> DataFrame:
    """Run ``command`` once per task, writing ``column`` one value per line to its stdin and reading
    ``out_schema`` rows, tab-separated, from its stdout. NULL values are not sent."""
    from tripmart.workspace import unique_name

    spark = df.sparkSession
    view = unique_name("program_input")
    df.where(F.col(column).isNotNull()).select(column).createOrReplaceTempView(view)
    quoted = command.replace("\\", "\\\\").replace("'", "\\'")
    tab = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t'"
    return spark.sql(
        f"SELECT TRANSFORM({column}) {tab} USING '{quoted}' AS ({out_schema}) {tab} FROM {view}"
    )


def reduce_groups(
    df: DataFrame,
    key: str,
    value: str,
    fn: Callable[[Any, Iterator[pd.Series]], Any],
    result_type: str = "bigint",
    combinable: bool = False,
    combine_buffer_keys: int = 100_000,
) -> DataFrame:
    """Reduce all values of each key with ``fn(key, batches) -> result``; output ``(key, total)``.

    ``batches`` yields pandas Series of the key's values, possibly several per key. With
    ``combinable``, each task first reduces the keys it holds (a combiner, flushed whenever
    ``combine_buffer_keys`` keys are buffered), so only partial results are shuffled and a key
    holding a third of all rows reaches its reducer as one value per task.
    """
    out_schema = f"{key} string, total {result_type}"

    def reduce_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series_iter = _values(batches, "__v")
        try:
            k, first = next(series_iter)
        except StopIteration:
            return

        def values() -> Iterator[pd.Series]:
            yield first
            for _, s in series_iter:
                yield s

        yield pd.DataFrame({key: [k], "total": [fn(k, values())]})

    data = df.select(F.col(key), F.col(value).alias("__v"))
    with _shipped(fn):
        if combinable:
            data = data.mapInPandas(_combiner(fn, key, combine_buffer_keys), f"{key} string, __v {result_type}")
        return data.groupBy(key).applyInPandas(reduce_key, out_schema)


def reduce_sorted(df: DataFrame, key: str, value: str, order: list[str | Column],
                  fn: Callable[[Any, Iterator[Any]], Iterable[tuple]], out_schema: str) -> DataFrame:
    """Call ``fn(key, values)`` for each key, with its values in ``order``; the rows it yields have ``out_schema``.

    Rows are shuffled by key, and each task sorts its rows once by key and ``order``. The values of a key are then a stretch
    of that one pass, read on demand, so a key may have more of them than fit in memory, and ``fn`` may yield rows early or
    stop. NULL is a key like any other. All values of a key meet in one task: make keys fine enough, such as a zone and a day.
    """
    schema = to_arrow_schema(StructType.fromDDL(out_schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*(column.to_pylist() for column in batch.columns)))
        rows = (row for k, group in groupby(pairs, key=itemgetter(0)) for row in fn(k, map(itemgetter(1), group)))
        while some := list(islice(rows, RESULT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)

    ordered = df.repartition(F.col(key)).sortWithinPartitions(key, *order)
    with _shipped(fn):
        return ordered.select(key, value).mapInArrow(run, out_schema)


def _combiner(fn, key: str, max_keys: int):
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            for k, group in pdf.groupby(key, sort=False, dropna=False)["__v"]:
                k = None if pd.isna(k) else k
                partial = fn(k, iter([group]))
                acc[k] = partial if k not in acc else fn(k, iter([pd.Series([acc[k], partial])]))
            if len(acc) >= max_keys:
                yield pd.DataFrame({key: list(acc), "__v": list(acc.values())})
                acc = {}
        if acc:
            yield pd.DataFrame({key: list(acc), "__v": list(acc.values())})

    return combine


def _values(batches: Iterator[pd.DataFrame], vcol: str):
    for pdf in batches:
        if len(pdf) == 0:
            continue
        yield pdf.iloc[0, 0], pdf[vcol]
