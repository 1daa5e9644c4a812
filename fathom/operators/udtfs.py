"""User-defined table functions: a user-written Python function that turns each input
row into zero or more output rows.

Built-in ``explode`` over a Column expression is always faster and is the first
choice. A UDTF is for row logic that expressions cannot state. It runs Arrow-batched
(rows move between the JVM and Python in columnar batches), is callable from SQL
through ``LATERAL``, and runs in parallel on every input partition; no row is gathered
in one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import udtf


def flat_map(df: DataFrame, fn: Callable[..., Iterable[tuple]], inputs: list[str], schema: str,
             name: str | None = None) -> DataFrame:
    """Rows ``fn(*input values)`` yields for every row of ``df``, with columns ``schema``.

    ``fn`` is registered as a SQL table function and applied to ``df`` through a lateral
    join; its name is returned in ``name`` when given, else a fresh one is used.
    """

    class RowFunction:
        def eval(self, *args):
            yield from fn(*args)

    table_fn = udtf(RowFunction, returnType=schema, useArrow=True)
    spark = df.sparkSession
    fn_name = name or f"row_fn_{uuid.uuid4().hex[:10]}"
    view = f"rows_{uuid.uuid4().hex[:10]}"
    spark.udtf.register(fn_name, table_fn)
    df.createOrReplaceTempView(view)
    args = ", ".join(f"v.`{c}`" for c in inputs)
    return spark.sql(f"SELECT t.* FROM {view} AS v, LATERAL {fn_name}({args}) AS t")


def map_rows(df: DataFrame, fn: Callable, inputs: list[str], return_type: str, name: str) -> DataFrame:
    """Add column ``name`` = ``fn(*input values)`` computed by a user-written function.

    The function sees Python values (``None`` for SQL null) one row at a time, but rows
    cross between the JVM and Python in Arrow batches, which is what makes a Python
    function usable on large tables; expressions built from ``pyspark.sql.functions``
    remain the fast path whenever they can state the logic.
    """
    from pyspark.sql.functions import col, udf

    apply = udf(fn, return_type, useArrow=True)
    return df.withColumn(name, apply(*[col(c) for c in inputs]))
