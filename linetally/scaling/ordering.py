"""Rankings and running aggregates that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.sources.scratch import materialize, saved

# Ordered groups (a file's lines, a partition's records) are split into blocks of 2**12 consecutive
# positions, which are in turn grouped into runs of 2**16 blocks.
BLOCK_BITS = (12, 16)


def validate_top_size(size: int) -> None:
    """Raise ``ValueError`` unless ``size`` is a positive integer."""
    if not isinstance(size, int) or size < 1:
        raise ValueError(f"the top size must be a positive whole number, not {size!r}")


def top_n_per_group(
    df: DataFrame,
    size: int,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``size`` rows of each group, with their 1-based rank in ``place``.

    Each partition keeps only its local top rows before the shuffle. Spark does this automatically
    for small limits (``WindowGroupLimit`` in the plan); larger limits use an explicit prefilter.
    """
    validate_top_size(size)
    limit_setting = "spark.sql.optimizer.windowGroupLimitThreshold"
    if not groups:
        df = df.orderBy(*order_by).limit(size)
    elif size > int(df.sparkSession.conf.get(limit_setting)):
        df = prefilter_top_n(df, size, order_by, groups)
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= size)


def prefilter_top_n(
    df: DataFrame,
    size: int,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Keep rows with a dense rank of at most ``size`` within their partition and group.

    The result contains every group's top ``size`` distinct rows regardless of partitioning, so
    only these candidates need to be shuffled and deduplicated.
    """
    rank = F.dense_rank().over(Window.partitionBy("_task", *groups).orderBy(*order_by))
    return (
        df.withColumn("_task", F.spark_partition_id())
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= size)
        .drop("_task", "_rank")
    )


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers in the current row order, without shuffling the rows.

    Rows are numbered within each partition, then offset by the row count of preceding partitions.
    They are materialized first because a retried task might produce them in a different order.
    """
    indexed = saved(
        df.withColumns(
            {
                "_task": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    offsets = (
        indexed.groupBy("_task")
        .agg(F.count("*").alias("rows"), F.max(output_col).alias("last_id"))
        .selectExpr("_task", "sum(rows) OVER (ORDER BY _task) - last_id AS _shift")
    )
    # Safe to broadcast: there is one offset per partition, regardless of row count.
    return (
        indexed.join(F.broadcast(offsets), "_task")
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop("_task", "_shift")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based ``place``, plus the ``running_total`` and ``grand_total`` of ``value_col``.

    Rows are range-partitioned, summed in parallel, then offset by the totals of preceding ranges.
    Range bounds come from sampling, so the partitioned data is materialized before it is reused.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.sum(value_col).alias("total"))
        .selectExpr(
            "_range",
            "sum(rows) OVER (ORDER BY _range) - rows AS _rows_before",
            "sum(total) OVER (ORDER BY _range) - total AS _total_before",
            "sum(total) OVER () AS grand_total",
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.repartitionById(num_partitions, "_range").select(
        *df.columns,
        (F.count("*").over(window) + F.col("_rows_before")).alias("place"),
        (F.sum(value_col).over(window) + F.col("_total_before")).alias("running_total"),
        "grand_total",
    )


def with_preceding_max(
    df: DataFrame,
    groups: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` over the group's preceding rows, or null.

    Each window covers one block of positions, preceded by a seed row holding the maximum of all
    earlier blocks. Seeds are computed recursively from the block maxima, with one level per entry
    in ``block_bits``. Positions must be non-null and unique within a group.
    """

    def preceding_max(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.asc_nulls_first(position_col)
        )
        return F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if not block_bits:
        return df.withColumn(output_col, preceding_max(*groups))

    block_col = f"{position_col}_block"
    df = df.withColumn(block_col, F.shiftright(position_col, block_bits[0]))
    maxima = df.groupBy(*groups, block_col).agg(F.max(value_col).alias(value_col))
    seeds = with_preceding_max(
        maxima, groups, block_col, value_col, output_col, block_bits[1:]
    ).select(*groups, block_col, F.col(output_col).alias(value_col))
    return (
        df.unionByName(seeds, allowMissingColumns=True)
        .withColumn(output_col, preceding_max(*groups, block_col))
        .filter(F.col(position_col).isNotNull())
        .drop(block_col)
    )
