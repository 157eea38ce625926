"""Query, audit and repair the three tables persisted by previous runs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.jobs.answers import read_answer, write_answer
from linetally.jobs.repair import lost_counts, repair_store
from linetally.operators.audits import audit_tables
from linetally.operators.counting import add_to_history, count_words, to_phrases
from linetally.operators.top_lists import DEFAULT_TOP_SIZE, top_items
from linetally.operators.vocabulary import compare_with_history, look_up_words
from linetally.plans import sql
from linetally.plans.inputs import (
    corpus_phrases,
    load_topic_records,
    create_store_with_history,
    load_word_list,
)
from linetally.scaling.concurrency import run_concurrently
from linetally.sources.scratch import new_scratch_path
from linetally.sources.store import section
from linetally.sources.tables import load
from linetally.sources.topics import decode_records

TOP_LONGEST_PHRASES_SQL = """
    SELECT row_number() OVER (ORDER BY size DESC NULLS LAST, phrase)::INTEGER AS place, phrase, size
    FROM stored_phrase_sizes QUALIFY place <= 5
"""


def top_longest_phrases(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_TOP_SIZE
) -> DataFrame:
    """Return the ``size`` longest stored phrases."""
    return top_items(
        load(spark, data_dir, "stored_phrase_sizes"), "phrase", "size", size
    )


TOP_LONGEST_WORDS_SQL = """
    SELECT row_number() OVER (ORDER BY size DESC NULLS LAST, word)::INTEGER AS place, word, size
    FROM stored_word_sizes QUALIFY place <= 5
"""


def top_longest_words(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_TOP_SIZE
) -> DataFrame:
    """Return the ``size`` longest stored words."""
    return top_items(load(spark, data_dir, "stored_word_sizes"), "word", "size", size)


TOP_COMMON_WORDS_SQL = """
    SELECT row_number() OVER (ORDER BY count DESC NULLS LAST, word)::INTEGER AS place, word,
        count::BIGINT AS count
    FROM stored_word_counts QUALIFY place <= 5
"""


def top_common_words(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_TOP_SIZE
) -> DataFrame:
    """Return the ``size`` most common stored words."""
    return top_items(load(spark, data_dir, "stored_word_counts"), "word", "count", size)


MERGE_COUNTS_SQL = f"""
    SELECT word, batch.count AS batch_count, history.count::BIGINT AS previous_count,
        batch.count + coalesce(history.count, 0) AS count
    FROM {sql.select_word_counts(sql.TOPIC_LINES)} batch LEFT JOIN stored_word_counts history USING (word)
"""


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to upsert when adding the whole topic to the stored counts as one batch."""
    counts = count_words(
        to_phrases(decode_records(load_topic_records(spark, data_dir)))
    )
    return add_to_history(counts, load(spark, data_dir, "stored_word_counts"))


WATCH_WORD_LOOKUP_SQL = f"""
    SELECT w.word, c.word IS NOT NULL OR s.word IS NOT NULL AS found, c.count::BIGINT AS count,
        s.size, CASE WHEN c.count IS NOT NULL THEN c.rank END AS count_rank
    FROM {sql.select_word_list("watch")} w
    LEFT JOIN (
        SELECT *, rank() OVER (ORDER BY count DESC NULLS LAST) AS rank FROM stored_word_counts
    ) c ON c.word = w.word
    LEFT JOIN stored_word_sizes s ON s.word = w.word
"""


def watch_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored count, size and frequency rank of each word on the watch list."""
    return look_up_words(
        load_word_list(spark, data_dir, "watch"),
        load(spark, data_dir, "stored_word_counts"),
        load(spark, data_dir, "stored_word_sizes"),
    )


VOCABULARY_DIFF_SQL = f"""
    WITH corpus AS {sql.select_word_counts("corpus_lines")}
    SELECT word, 'new' AS status, count FROM corpus ANTI JOIN stored_word_counts USING (word)
    UNION ALL
    SELECT word, 'stale', count FROM stored_word_counts ANTI JOIN corpus USING (word)
"""


def vocabulary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words found only in the corpus (``new``) or only in the stored counts (``stale``)."""
    counts = count_words(corpus_phrases(spark, data_dir))
    return compare_with_history(counts, load(spark, data_dir, "stored_word_counts"))


STORED_TABLES_AUDIT_SQL = f"""
    SELECT 'bad_count' AS problem, word AS item, count::BIGINT AS stored_value
    FROM stored_word_counts WHERE count IS NULL OR count < 1
    UNION ALL
    SELECT 'count_without_size', word, count
    FROM stored_word_counts ANTI JOIN stored_word_sizes USING (word)
    UNION ALL
    SELECT 'size_without_count', word, size
    FROM stored_word_sizes ANTI JOIN stored_word_counts USING (word)
    UNION ALL
    SELECT 'wrong_word_size', word, size
    FROM stored_word_sizes WHERE size IS DISTINCT FROM {sql.utf16_length("word")}
    UNION ALL
    SELECT 'wrong_phrase_size', phrase, size
    FROM stored_phrase_sizes WHERE size IS DISTINCT FROM {sql.utf16_length("phrase")}
"""


def stored_tables_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data integrity issues left in the stored tables by failed or faulty runs."""
    return audit_tables(
        load(spark, data_dir, "stored_phrase_sizes"),
        load(spark, data_dir, "stored_word_sizes"),
        load(spark, data_dir, "stored_word_counts"),
    )


STORED_TABLES_REPAIR_SQL = f"""
    WITH words AS (
        SELECT word, count FROM stored_word_sizes FULL JOIN stored_word_counts USING (word)
    )
    SELECT 'phrase_size' AS section, phrase AS item, {sql.utf16_length("phrase")}::BIGINT AS amount
    FROM stored_phrase_sizes
    UNION ALL SELECT 'word_size', word, {sql.utf16_length("word")} FROM words
    UNION ALL SELECT if(count >= 1, 'word_count', 'lost_count'), word, count FROM words
"""


def stored_tables_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the stored tables; return them and the words with unrecoverable counts."""
    store = create_store_with_history(spark, data_dir)
    repair_store(store)
    return store.contents().union(section("lost_count", lost_counts(store)))


STORE_SQL_ANSWERS_SQL = """
    SELECT section,
        row_number() OVER (PARTITION BY section ORDER BY amount DESC NULLS LAST, item) AS place,
        item, amount
    FROM (
        SELECT 'longest_phrases' AS section, phrase AS item, size::BIGINT AS amount
        FROM stored_phrase_sizes
        UNION ALL SELECT 'longest_words', word, size FROM stored_word_sizes
        UNION ALL SELECT 'common_words', word, count FROM stored_word_counts
        UNION ALL SELECT 'word_volume', word, size::BIGINT * count
        FROM stored_word_sizes JOIN stored_word_counts USING (word)
    )
"""

_STORE_QUERIES = {
    "longest_phrases": "SELECT Phrase, Size FROM PhraseSize ORDER BY Size DESC, Phrase",
    "longest_words": "SELECT Word, Size FROM WordSize ORDER BY Size DESC, Word",
    "common_words": "SELECT Word, Count FROM WordCount ORDER BY Count DESC, Word",
    "word_volume": """
        SELECT Word, Size * Count AS Volume FROM WordSize JOIN WordCount USING (Word)
        ORDER BY Volume DESC, Word
    """,
}


def store_sql_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four full rankings of the stored history in SQL, write them and read them back."""
    store = create_store_with_history(spark, data_dir)
    output_dir = new_scratch_path(spark, "answers")

    def run_query(name: str) -> DataFrame:
        write_answer(store, _STORE_QUERIES[name], f"{output_dir}/{name}")
        ranking = read_answer(spark, f"{output_dir}/{name}").toDF(
            "place", "item", "amount"
        )
        amount = F.col("amount").cast("bigint")
        return ranking.select(F.lit(name).alias("section"), "place", "item", amount)

    results = run_concurrently(
        spark, *(partial(run_query, name) for name in _STORE_QUERIES)
    )
    return reduce(DataFrame.union, results)
