"""Batch queries over the archive of topic records."""

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.audits import audit_offsets
from linetally.operators.counting import to_phrases
from linetally.operators.vocabulary import find_trending_words
from linetally.plans import sql
from linetally.plans.inputs import load_topic_records
from linetally.sources.tables import load
from linetally.sources.topics import parse_records, decode_records

PARSE_TOPIC_RECORDS_SQL = f"""
    SELECT sender, line, topic, msg_partition, msg_offset,
        floor(epoch_us(msg_ts) * 0.001)::BIGINT AS ts_millis, ts_type
    FROM {sql.RECORD_LINES} WHERE msg_value IS NOT NULL
"""


def parse_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a non-null value, decoding the key and value as strings."""
    return parse_records(load(spark, data_dir, "topic_records"))


TOPIC_OFFSET_AUDIT_SQL = """
    WITH records AS (
        SELECT topic, msg_partition, msg_offset, msg_value IS NULL AS is_valueless,
            epoch_us(msg_ts) AS micros, count(*) AS deliveries
        FROM topic_records GROUP BY ALL
    ), delayed AS (
        SELECT *, max(micros) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - micros
            AS delay
        FROM records
    )
    SELECT topic, msg_partition, count(*) AS records, sum(deliveries - 1)::BIGINT AS repeated_rows,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
        count(*) FILTER (is_valueless) AS null_values, count(*) FILTER (delay > 0) AS late_records,
        coalesce(max(delay), 0) // 1000 AS max_late_ms
    FROM delayed GROUP BY ALL
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing, null-valued and out-of-order records per topic partition."""
    return audit_offsets(load(spark, data_dir, "topic_records"))


TRENDING_WORDS_SQL = f"""
    WITH daily AS (
        SELECT msg_date, word, count(*) AS count
        FROM {sql.select_nonempty_words(sql.TIMED_LINES)} GROUP BY ALL
    ), rises AS (
        SELECT today.*, coalesce(earlier.count, 0) AS previous_count,
            (today.count + 1) / (previous_count + 1) AS rise
        FROM daily today
        LEFT JOIN daily earlier
            ON earlier.word = today.word AND earlier.msg_date + 1 = today.msg_date
        WHERE today.msg_date - 1 IN (SELECT msg_date FROM daily)
    )
    SELECT msg_date, {sql.place("msg_date", "rise DESC, word")}, word, count, previous_count, rise
    FROM rises QUALIFY place <= 5
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five words in the topic by day-over-day growth in frequency."""
    return find_trending_words(
        to_phrases(decode_records(load_topic_records(spark, data_dir)))
    )
