"""Consecutive row numbers over a global sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-sorted across partitions and checkpointed, each
partition's row count is collected (one scalar per partition), and a row's
number is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import checkpoint_root

_PART = "_part"
_POS = "_pos"


def with_sorted_index(df: DataFrame, order_cols, name: str = "row_index") -> DataFrame:
    """Adds ``name`` = 0, 1, 2 ... following ``order_cols`` (which should be a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    numbered = ordered.select(
        "*",
        F.spark_partition_id().alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS),
    )
    counts = sorted((r[0], r[1]) for r in numbered.groupBy(_PART).count().collect())
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)],
        T.StructType([T.StructField(_PART, T.IntegerType()), T.StructField("_offset", T.LongType())]),
    )
    return (numbered.join(F.broadcast(offsets), on=_PART, how="inner")
            .withColumn(name, F.col("_offset") + F.col(_POS))
            .drop(_PART, _POS, "_offset"))


# Largest distinct-value set ranked inside one task; larger sets use the distributed index.
SINGLE_TASK_MAX_VALUES = 1_000_000


def dense_codes_sized(df: DataFrame, column: str, code: str = "code",
                      single_task_max: int = SINGLE_TASK_MAX_VALUES) -> tuple[DataFrame, int]:
    """(codes, n): each distinct value of ``column`` with its zero-based rank in binary (code-point) order.

    The distinct set is counted first. A set of at most ``single_task_max``
    values is ranked by one ordered window (bounded work); a larger one gets
    the distributed sorted index, which materialises its input itself.
    """
    values = df.select(column).distinct()
    n = values.count()
    if n <= single_task_max:
        ranked = values.select(column, (F.dense_rank().over(Window.orderBy(F.col(column).asc_nulls_first())) - 1)
                               .cast("int").alias(code))
        return ranked, n
    indexed = with_sorted_index(values, [F.col(column).asc_nulls_first()], code)
    return indexed.select(column, F.col(code).cast("int").alias(code)), n


def dense_codes(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    return dense_codes_sized(df, column, code)[0]
