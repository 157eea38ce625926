"""Skew-resistant many-to-one joins for tables of any size.

Word frequencies are highly skewed, and one file may hold much of a corpus. A plain shuffle join
sends all rows for a hot key to one task, and a plain broadcast fails once the table exceeds memory.
These joins broadcast a table if its measured size is within the limit, and otherwise salt hot keys
to distribute their rows across tasks. Join keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from linetally.settings import shuffle_partitions
from linetally.sources.scratch import materialize

# Maximum measured size, in bytes, of a table that this module will broadcast.
BROADCAST_SETTING = "spark.linetally.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row overhead in a join's hash table, excluding the values.
_BYTES_PER_ROW = 64

# A key is hot if it has more than one chunk of rows. Using many salts per chunk evens out the
# random imbalance from hashing them to partitions.
_CHUNKS_PER_TASK = 4
_SALTS_PER_CHUNK = 32

# Fraction of the broadcast limit used for the most frequent keys of a table that exceeds the limit.
_FREQUENT_KEYS_BROADCAST_FRACTION = 1 / 4


def fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` fits the broadcast limit. Runs a job, as Spark's estimate is unreliable."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum(
        map(_estimate_field_bytes, df.schema), F.lit(_BYTES_PER_ROW).cast("bigint")
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key; ``how`` is left, inner or anti.

    If the lookup table is too large to broadcast, ``df`` is first scanned for hot keys to salt.
    """
    keys = list(keys)
    if how == "anti":
        lookup = lookup.select(*keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    key_counts = materialize(df.groupBy(*keys).agg(F.count("*").alias("_uses")))
    return _salted_join(
        df, lookup, keys, how, _find_hot_keys(key_counts, keys, "_uses")
    )


def join_totals(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    count_col: str,
    steep: bool = False,
) -> DataFrame:
    """Join ``df`` to its per-key totals, where ``count_col`` holds each key's row count.

    ``df`` is read once. ``totals`` is read several times, so checkpoint it.

    Set ``steep`` for highly skewed keys, such as words. If the totals are too large to broadcast,
    those for the most frequent keys are still broadcast, so their rows avoid the shuffle. This
    reads ``df`` twice, so materialize it first.
    """
    keys = list(keys)
    if fits_broadcast(totals):
        return df.join(F.broadcast(totals), keys)
    if steep:
        is_frequent = _is_frequent_key(totals, count_col)
        frequent = F.broadcast(totals.filter(is_frequent))
        rare = totals.filter(~is_frequent)
        rare_joined = join_totals(
            df.join(frequent, keys, "anti"), rare, keys, count_col
        )
        return df.join(frequent, keys).unionByName(rare_joined)
    return _salted_join(
        df, totals, keys, "inner", _find_hot_keys(totals, keys, count_col)
    )


def salt_bucket(df: DataFrame, *salt_cols: Column | str) -> Column:
    """Hash ``salt_cols`` into as many salt buckets as there are shuffle partitions."""
    return F.pmod(F.xxhash64(*salt_cols), F.lit(shuffle_partitions(df.sparkSession)))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one task.

    Specify each aggregate as ``name=(F.sum, column)``; ``F.min`` and ``F.max`` also work. Groups
    are salted by ``salt_cols``, and only one partial aggregate per bucket is merged for each
    group. ``df`` is read twice.
    """
    salted = df.withColumn("_slice", salt_bucket(df, *salt_cols))
    window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, "_slice")
        .agg(*(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()))
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
        )
    )
    return salted.join(group_totals, [*keys, "_slice"]).drop("_slice")


def _is_frequent_key(totals: DataFrame, count_col: str) -> Column:
    """Build a predicate for the most frequent keys that fit their share of the broadcast limit."""
    limit = int(
        totals.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = _BYTES_PER_ROW + sum(map(_estimate_field_bytes, totals.schema))
    (max_excluded_count,) = (
        totals.groupBy(count_col)
        .agg(F.sum(row_bytes).alias("_bytes"))
        .withColumn("_bytes", F.sum("_bytes").over(Window.orderBy(F.desc(count_col))))
        .filter(F.col("_bytes") > _FREQUENT_KEYS_BROADCAST_FRACTION * limit)
        .agg(F.max(count_col))
        .first()
    )
    return F.col(count_col) > max_excluded_count


def _find_hot_keys(totals: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Find keys with more than one chunk of rows (at most four keys per shuffle partition)."""
    num_chunks = _CHUNKS_PER_TASK * shuffle_partitions(totals.sparkSession)
    chunk_size = (totals.agg(F.sum(count_col)).first()[0] or 0) // num_chunks + 1
    return (
        totals.filter(F.col(count_col) > chunk_size)
        .groupBy(_key_hash(keys).alias("_hot_key"))
        .agg(F.ceil(_SALTS_PER_CHUNK * (F.max(count_col) / chunk_size)).alias("_salts"))
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Perform one shuffle join, salting hot keys and replicating their lookup rows per salt."""

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        tagged = side.join(
            F.broadcast(hot_keys), _key_hash(keys) == F.col("_hot_key"), "left"
        )
        return tagged.withColumn("_salt", salt).drop("_hot_key", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads out duplicate rows and is stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    replicas = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))).hint(
        "merge"
    )
    return (
        with_salt(df, F.pmod(row_hash, num_salts))
        .join(replicas, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _key_hash(keys: list[str]) -> Column:
    # Cast to string so that equal numbers of different widths get the same hash.
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size as eight bytes, plus the content size for variable-length types."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        content = F.col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return F.lit(8)
    else:
        content = F.to_json(field.name)
    return 8 + F.coalesce(F.octet_length(content), F.lit(0))
