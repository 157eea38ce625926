"""End-to-end runs of the batch jobs, each returning the job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.jobs.batch import BatchArguments, run_and_report, run_batch
from linetally.jobs.dictionary import DictionaryEncodedCounts, WordDictionary
from linetally.jobs.publisher import publish_files
from linetally.jobs.redelivery import CurrentVersionCounts
from linetally.operators.counting import count_words, to_phrases, to_words
from linetally.plans import sql
from linetally.plans.inputs import (
    corpus_phrases,
    create_empty_store,
    stage_deliveries,
    stage_inbox,
)
from linetally.sources.inbox import deliveries, extract_file_id, inbox_lines
from linetally.sources.scratch import new_scratch_path
from linetally.sources.tables import load, load_text
from linetally.sources.text_files import TextFiles
from linetally.sources.topics import FolderBroker

READ_FILE_LINES_SQL = f"SELECT file_id, line_no, line FROM {sql.INBOX_LINES}"


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox files as numbered lines, regardless of line ending style."""
    lines = TextFiles(spark, stage_inbox(spark, data_dir)).numbered_lines()
    return lines.select(extract_file_id("path").alias("file_id"), "line_no", "line")


def _counters_sql(condition: str) -> str:
    lines = f"(SELECT line FROM {sql.INBOX_LINES} WHERE {condition})"
    return f"""
        SELECT 'stats' AS section, 'files_processed' AS item, count(*) AS amount
        FROM {sql.VISIBLE_FILES} WHERE {condition}
        UNION ALL SELECT 'stats', 'processed_lines', count(*) FROM {sql.select_phrases(lines)}
        UNION ALL SELECT 'stats', 'word_count', count(*) FROM {sql.select_words(lines)}
    """


BATCH_TEXT_JOB_SQL = f"""
    SELECT * FROM {sql.select_store_tables(sql.INBOX_LINES)} UNION ALL {_counters_sql("true")}
"""


def batch_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on all inbox files; return its three tables and its counters."""
    store = create_empty_store(spark)
    counters = run_batch(
        spark, BatchArguments(stage_inbox(spark, data_dir), pattern="*"), store
    )
    return store.contents().union(counters.as_rows(spark))


_IS_TXT = "ends_with(file_name, '.txt')"
BATCH_JOB_REPORT_SQL = f"""
    SELECT * FROM {sql.select_top_lists(f"(SELECT line FROM {sql.INBOX_LINES} WHERE {_IS_TXT})")}
    UNION ALL BY NAME ({_counters_sql(_IS_TXT)})
"""


def batch_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job with its default arguments; return the top lists and the counters."""
    arguments = BatchArguments(stage_inbox(spark, data_dir))
    return run_and_report(spark, arguments, create_empty_store(spark))


BATCH_RUNS_PER_FOLDER_SQL = f"""
    SELECT word, {sql.utf16_length("word")} AS size, max(folder) AS folder,
        max_by(count, folder) AS count
    FROM {sql.select_word_counts(sql.INBOX_LINES, "folder,")} GROUP BY word
"""


def batch_runs_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on each delivery in order; word counts are last-write-wins."""
    store = create_empty_store(spark)
    paths = stage_deliveries(spark, data_dir)
    for path in paths.values():
        run_batch(spark, BatchArguments(path, pattern="*"), store)
    # Each run writes once, so a count's version identifies the delivery it came from.
    folder = F.element_at(
        F.lit(list(paths)).cast("array<string>"), F.col("version").cast("int")
    )
    return (
        store.word_sizes.read()
        .join(store.word_counts.read_with_versions(), "word")
        .select("word", "size", folder.alias("folder"), "count")
    )


PUBLISH_FILES_AS_RECORDS_SQL = f"""
    SELECT file_id, count(line) AS records, coalesce(sum(strlen(line)), 0)::BIGINT AS value_bytes
    FROM {sql.VISIBLE_FILES} LEFT JOIN {sql.INBOX_LINES} USING (file_id) GROUP BY file_id
"""


def publish_files_as_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each inbox line as a record to a topic; return record and byte counts per file."""
    files = TextFiles(spark, stage_inbox(spark, data_dir))
    publish_stats = publish_files(
        files, FolderBroker(spark, new_scratch_path(spark, "topics"))
    )
    return publish_stats.select(
        extract_file_id("path").alias("file_id"), "records", "value_bytes"
    )


_LATEST_VERSION_LINES = f"""(
    SELECT line FROM {sql.INBOX_LINES} WHERE file_id IN (
        SELECT last(file_id ORDER BY modified_at, file_id) FROM inbox_files GROUP BY file_name
    )
)"""
RECOUNT_REDELIVERED_FILES_SQL = (
    f"SELECT word, count FROM {sql.select_word_counts(_LATEST_VERSION_LINES)}"
)


def recount_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words incrementally by delivery, retracting the counts of superseded files."""
    inbox = load_text(spark, data_dir, "inbox_files")
    job = CurrentVersionCounts(spark, new_scratch_path(spark, "recount"))
    for folder in deliveries(inbox):
        job.apply(inbox, folder)
    return job.counts.read()


def dictionary_coded_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus's word counts with dictionary encoding; return the decoded counts."""
    encoded_counts = DictionaryEncodedCounts(spark, new_scratch_path(spark, "coded"))
    encoded_counts.upsert(count_words(corpus_phrases(spark, data_dir)))
    return encoded_counts.decoded()


def word_dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a dictionary from the stored words and extend it with each delivery in order."""
    inbox = load_text(spark, data_dir, "inbox_files")
    dictionary = WordDictionary(spark, new_scratch_path(spark, "dictionary"))
    dictionary.extend(load(spark, data_dir, "stored_word_counts"))
    for folder in deliveries(inbox):
        lines = inbox_lines(inbox.filter(F.col("folder") == folder))
        dictionary.extend(to_words(to_phrases(lines)), added_in=folder)
    return dictionary.entries()
