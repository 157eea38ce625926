"""Mix sources according to target weights, with exact word budgets.

Each document gets a hash-based sort key. Each source is range-partitioned and sorted by that key,
then cut off where its cumulative word count reaches its budget. A source smaller than its budget
is first repeated for as many full epochs as fit. Sorting is distributed across tasks, and even the
list of sources is never collected in one place.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.tables import cast_id, text_or_empty
from linetally.scaling.joins import lookup_join
from linetally.sources.scratch import saved

# A word is a run of characters other than ASCII whitespace.
_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Sort order within a source. ``row_id`` only breaks ties between interchangeable rows.
_SORT_COLUMNS = ("key", "doc_id", "size", "row_id")


@dataclass(frozen=True)
class MixConfig:
    """Target ``share`` times the total word count, with at most ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError("share must be at least 0, and max_epochs at least 1")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, null last."""
    sources = (
        documents.select("source")
        .distinct()
        .select("*", _source_key(), F.lit(1).alias("one"))
    )
    ranked = _with_prefix_sums(sources, [], ["origin"], place="one")
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source", weights[F.col("place") % len(weight_cycle)].alias("weight")
    )


def allocate_word_budget(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the words allocated to each ``(doc_id, text, source)`` row, including repeats.

    ``weights`` has ``source`` and ``weight``. Budget that a source cannot fill within ``max_epochs``
    is redistributed to the others by weight. Returns ``doc_id``, ``size``, ``source_size``,
    ``target`` (per source), ``taken`` and ``source``. Within a source, ``taken`` sums to the
    rounded target.

    Null is treated as a regular source. A source without a positive weight contributes nothing, and
    one listed twice uses the larger weight. Null or empty text has size 0, and long texts are
    counted in full. Duplicate rows and rows with null ids count as separate documents. Empty input
    returns no rows. The result is deterministic for given rows and seed, regardless of row order or
    partitioning.
    """
    allocated = _with_source_allocation(documents, weights, config)
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the documents, with all columns, repeated according to :func:`allocate_word_budget`.

    Copies keep their ``doc_id``. The one copy per source that exhausts the budget is truncated after
    its last allocated word, and its ``n_chars`` is updated if that column exists. Documents without
    words are dropped. Texts are compared with their source's cutoff without being shuffled.
    """
    # Among rows with the last key reached in the final epoch, the first has the most budget left.
    remaining = (F.col("rest") - F.col("before")).alias("left")
    cutoffs = saved(
        _with_source_allocation(documents, weights, config)
        .groupBy("origin", "epochs")
        .agg(F.max(F.when(remaining >= 0, F.struct("key", remaining))).alias("cut"))
        .selectExpr("origin", "epochs", "cut.key AS cut_key", "cut.left AS rest")
    )
    keyed = documents.filter(text_or_empty().rlike(_WORD)).select(
        F.struct("*").alias("row"), cast_id(), _source_key(), _key(config)
    )
    keyed = lookup_join(keyed, cutoffs, ["origin"])

    num_copies = F.col("epochs") + (F.col("key") < F.col("cut_key")).cast("int")
    non_cutoff_copies = keyed.filter("key != cut_key").select(
        F.array_repeat("row", num_copies).alias("copies")
    )
    at_cutoff = saved(
        keyed.filter("key = cut_key").withColumns(_size_and_row_id_columns("row.text"))
    )
    at_cutoff = _with_allocated_words(
        _with_prefix_sums(at_cutoff, ["origin"], _SORT_COLUMNS, before="size")
    )
    full_copies = F.array_repeat("row", F.expr("int(taken div size)"))
    partial_copy = _truncate_row_text(
        F.expr("int(taken % size)"), "n_chars" in documents.columns
    )
    cutoff_copies = at_cutoff.select(
        F.array_compact(F.array_append(full_copies, partial_copy))
    )
    return non_cutoff_copies.union(cutoff_copies).select(F.inline("copies"))


def _with_source_allocation(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return allocations with the source's ``epochs`` and ``rest`` and word offset ``before``."""
    texts = documents.select(cast_id(), "source", _source_key(), _key(config), "text")
    doc_sizes = saved(texts.withColumns(_size_and_row_id_columns("text")).drop("text"))
    budgets = _compute_source_targets(doc_sizes, weights, config).selectExpr(
        "*",
        "int(bigint(round(target)) div greatest(source_size, 1)) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
    budgeted = lookup_join(doc_sizes, saved(budgets), ["origin"])
    return _with_allocated_words(
        _with_prefix_sums(budgeted, ["origin"], _SORT_COLUMNS, before="size")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return ``origin``, ``source_size`` and the ``target`` word count for each source.

    Sources are exhausted in order of their size-to-weight ratio. Assuming the first k are exhausted
    gives a words-per-weight rate for the rest, and the correct rate is the maximum over all k.
    """
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = saved(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.filter("weight > 0"), "origin", "left")
        .withColumn("most", F.col("source_size") * config.max_epochs)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cumulative = _with_prefix_sums(
        sources.filter("weight > 0").withColumn(
            "lasts", F.col("most") / F.col("weight")
        ),
        [],
        ["lasts", "origin"],
        words_before="most",
        weight_before="weight",
    )
    remaining_words = float(config.share * (total_words or 0)) - F.col("words_before")
    remaining_weight = F.greatest(
        (total_weight or 0.0) - F.col("weight_before"), "weight"
    )
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(
        F.zeroifnull("weight") * words_per_weight, F.col("most").cast("double")
    )
    return sources.select("origin", "source_size", target.alias("target"))


def _with_prefix_sums(
    df: DataFrame, groups: Sequence[str], sort_keys: Sequence[str], **sums: str
) -> DataFrame:
    """For each ``name=column``, add the column's sum over the preceding rows in the same group.

    Rows are range-partitioned and summed within each partition, then offset by the group's totals
    from earlier partitions. Range bounds are sampled, so the partitioned data is materialized.
    """
    partitioned = df.repartitionByRange(*groups, *sort_keys).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = saved(partitioned)
    range_keys = [*groups, "range"]

    def sum_preceding(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(column).alias(name) for name, column in sums.items()))
        .withColumns({name: sum_preceding(name, groups, ["range"]) for name in sums})
    )
    totals = {
        name: F.col(name) + sum_preceding(column, range_keys, sort_keys)
        for name, column in sums.items()
    }
    return partitioned.join(offsets, range_keys).withColumns(totals).drop("range")


def _with_allocated_words(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "epochs * size + least(size, greatest(rest - before, 0)) AS taken"
    )


def _truncate_row_text(num_words: Column, has_n_chars: bool) -> Column:
    """Return the ``row`` struct with its text truncated to ``num_words``, or null if that is 0."""
    text = F.array_join(F.slice(F.split("row.text", _WORD_END), 1, num_words), "")
    row = F.col("row").withField("text", text)
    return F.when(
        num_words > 0, row.withField("n_chars", F.length(text)) if has_n_chars else row
    )


def _size_and_row_id_columns(text_column: str) -> dict[str, Column]:
    word_count = F.regexp_count(text_or_empty(text_column), F.lit(_WORD)).cast("bigint")
    return {"size": word_count, "row_id": F.monotonically_increasing_id()}


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("named "), "source"), F.lit("unnamed")).alias(
        "origin"
    )


def _key(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), cast_id(), text_or_empty()).alias("key")
