"""User-defined aggregates.

Two shapes:

* ``register_average_udaf`` registers an Arrow grouped-aggregate UDF under a SQL name.
  Spark gives Python aggregates no partial phase: every value of a group travels to one
  task. For large groups, count equal values first and pass the counts as second argument.
* ``MergeableAggregator`` runs an aggregate with a user buffer, ``reduce``, ``merge`` and
  ``finish`` the way Spark runs built-ins: each task reduces its own rows into one buffer
  per group (``mapInArrow``), the small per-task buffers are shuffled by group, and one
  ``merge`` + ``finish`` per group produces the result. A hot group costs one buffer per
  task, never all of its rows in one place, and the result does not depend on how the
  input is partitioned as long as ``merge`` is associative and commutative.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def average_udaf():
    """An Arrow aggregate: mean of the non-null inputs, NaN when there are none.

    An optional second argument says how many times each input counts.

    It is an Arrow UDF rather than a Pandas one because the Pandas path turns a NaN
    result into null on the way back to the JVM.
    """

    @F.arrow_udf(T.DoubleType())
    def average(values: pa.Array, times: pa.Array = None) -> float:
        present = pc.cast(pc.drop_null(values), pa.float64())
        if len(present) == 0:
            return pa.scalar(float("nan"), pa.float64())
        if times is None:
            return pa.scalar(pc.sum(present).as_py() / len(present), pa.float64())
        times = pc.cast(times.filter(values.is_valid()), pa.float64())
        return pa.scalar(pc.sum(pc.multiply(present, times)).as_py() / pc.sum(times).as_py(), pa.float64())

    return average


def register_average_udaf(spark: SparkSession, name: str = "my_average"):
    """Register the average aggregate so SQL can call ``name(col)`` or ``name(col, times)``."""
    return spark.udf.register(name, average_udaf())


@dataclass
class MergeableAggregator:
    """An aggregate defined by a buffer and three functions.

    ``zero()`` returns an empty buffer; ``reduce(buffer, records)`` folds a pandas frame
    of one group's records into the buffer; ``merge(a, b)`` combines two buffers;
    ``finish(buffer)`` gives the result value. Buffers must be picklable.
    """

    zero: Callable[[], Any]
    reduce: Callable[[Any, pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: T.DataType

    def aggregate(self, df: DataFrame, keys: list[str], result: str) -> DataFrame:
        """``keys`` plus one ``result`` column per group of ``df``.

        Both phases exchange Arrow data with the JVM, so a NaN result stays NaN.
        """
        key_fields = [df.schema[k] for k in keys]
        partial_schema = T.StructType(key_fields + [T.StructField("_buffer", T.BinaryType())])
        result_schema = T.StructType(key_fields + [T.StructField(result, self.result_type)])
        zero, reduce_, merge, finish = self.zero, self.reduce, self.merge, self.finish

        def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffers: dict[tuple, Any] = {}
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                pdf = batch.to_pandas(types_mapper=_WHOLE_NUMBERS.get)
                for key, group in pdf.groupby(keys, dropna=False, sort=False):
                    key = key if isinstance(key, tuple) else (key,)
                    key = tuple(None if pd.isna(v) else v for v in key)
                    buffers[key] = reduce_(buffers.get(key, zero()), group)
            if buffers:
                columns = [pa.array([k[i] for k in buffers], type=pa.field(f.name, _arrow_type(f.dataType)).type)
                           for i, f in enumerate(key_fields)]
                columns.append(pa.array([pickle.dumps(b) for b in buffers.values()], type=pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=keys + ["_buffer"])

        def combine(table: pa.Table) -> pa.Table:
            buffer = zero()
            for raw in table.column("_buffer").to_pylist():
                buffer = merge(buffer, pickle.loads(raw))
            columns = [table.column(k).slice(0, 1) for k in keys]
            columns.append(pa.array([finish(buffer)], type=_arrow_type(self.result_type)))
            return pa.Table.from_arrays(columns, names=keys + [result])

        buffers = df.mapInArrow(partials, partial_schema)
        return buffers.groupBy(*keys).applyInArrow(combine, result_schema)


# Columns of whole numbers with nulls stay whole numbers, so that long keys are not rounded.
_WHOLE_NUMBERS = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}

_ARROW_TYPES = {
    T.ByteType: pa.int8(), T.ShortType: pa.int16(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
    T.FloatType: pa.float32(), T.DoubleType: pa.float64(), T.StringType: pa.string(),
    T.BooleanType: pa.bool_(), T.BinaryType: pa.binary(), T.DateType: pa.date32(),
}


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    for spark_type, arrow_type in _ARROW_TYPES.items():
        if isinstance(dtype, spark_type):
            return arrow_type
    raise TypeError(f"unsupported key or result type: {dtype}")


def sum_count_average(column: str) -> MergeableAggregator:
    """Average with a ``(sum, count)`` buffer; NaN for a group without values."""

    def reduce_(buffer, records: pd.DataFrame):
        values = records[column].dropna()
        return (buffer[0] + int(values.sum()), buffer[1] + int(values.count()))

    return MergeableAggregator(
        zero=lambda: (0, 0),
        reduce=reduce_,
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        finish=lambda b: float(b[0]) / b[1] if b[1] else float("nan"),
        result_type=T.DoubleType(),
    )
