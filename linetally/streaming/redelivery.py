"""Running word counts that count each record once, even with duplicate or late delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators.counting import count_words, to_phrases
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.sources.scratch import cached
from linetally.sources.store import COUNT_SCHEMA
from linetally.sources.topics import decode_records
from linetally.streaming.micro_batches import StreamOptions, for_each_batch

_BLOCK_KEY = ["msg_partition", "block"]
_MOST_RANGES = 64


class DeduplicatedWordCounts:
    """Maintain ``(word, count)`` in ``counts`` over the deduplicated records of one topic.

    A duplicate can arrive at any time, so a watermark cannot expire the deduplication state.
    Instead of one state entry per record, ``seen`` stores one bit: a 64-bit mask per 64 offsets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.counts = KeyedTable(spark, f"{path}/word_counts", COUNT_SCHEMA, ["word"])
        schema = "msg_partition int, block bigint, mask bigint"
        self.seen = KeyedTable(
            spark, f"{path}/seen_offsets", schema, _BLOCK_KEY, {"mask": F.bit_or}
        )

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        lines = decode_records(records).selectExpr(
            "msg_partition",
            "shiftright(msg_offset, 6) AS block",
            "shiftleft(1L, int(msg_offset & 63)) AS bit",
            "line",
        )
        return for_each_batch(lines, options, self._add_unseen)

    def _add_unseen(self, lines: DataFrame, write_id: WriteId) -> None:
        batch_masks = lines.groupBy(*_BLOCK_KEY).agg(F.bit_or("bit").alias("mask"))
        with cached(lines), cached(batch_masks):
            new_lines = (
                lines.distinct()
                .join(self.masks_of(batch_masks), _BLOCK_KEY, "left")
                .filter("(zeroifnull(mask) & bit) = 0")
            )
            # Mark offsets as seen last, so a retried batch treats the same records as new.
            self.counts.accumulate(count_words(to_phrases(new_lines)), write_id)
            self.seen.accumulate(batch_masks, write_id)

    def masks_of(self, blocks: DataFrame) -> DataFrame:
        """Read and merge only the given blocks' masks, pruning the scan with a few range filters."""
        ranges = (
            blocks.groupBy("msg_partition")
            .agg(F.min("block").alias("low"), F.max("block").alias("high"))
            .withColumn(
                "range", F.ntile(_MOST_RANGES).over(Window.orderBy("msg_partition"))
            )
            .groupBy("range")
            .agg(
                F.min("msg_partition"),
                F.max("msg_partition"),
                F.min("low"),
                F.max("high"),
            )
        )
        conditions = [
            f"msg_partition BETWEEN {first} AND {last} AND block BETWEEN {low} AND {high}"
            for _, first, last, low, high in ranges.collect()
        ]
        return self.seen.read_keys(blocks).filter(" OR ".join(conditions) or "false")
