"""Queries that apply the jobs' transformations and counters to the corpus."""

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import audits, counters, counting
from linetally.plans import sql
from linetally.plans.inputs import corpus_phrases
from linetally.sources.tables import load, load_text

FILTER_LINES_SQL = (
    f"SELECT file_id, line_no, phrase FROM {sql.select_phrases('corpus_lines')}"
)


def filter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out empty and markup lines and trim the remaining corpus lines into phrases."""
    return counting.to_phrases(load(spark, data_dir, "corpus_lines"))


SPLIT_WORDS_SQL = (
    f"SELECT file_id, line_no, word_no, word FROM {sql.select_words('corpus_lines')}"
)


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into lowercase words with their file, line and position in the line."""
    return counting.to_numbered_words(corpus_phrases(spark, data_dir))


PHRASE_SIZES_SQL = f"""
    SELECT DISTINCT phrase, {sql.utf16_length("phrase")} AS size FROM {sql.select_phrases("corpus_lines")}
"""


def phrase_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct phrases in the corpus with their lengths."""
    return counting.compute_phrase_sizes(filter_lines(spark, data_dir))


WORD_SIZES_SQL = f"SELECT word, {sql.utf16_length('word')} AS size FROM {sql.select_word_counts('corpus_lines')}"


def word_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct words in the corpus with their lengths."""
    return counting.compute_word_sizes(word_counts(spark, data_dir))


WORD_COUNTS_SQL = f"SELECT word, count FROM {sql.select_word_counts('corpus_lines')}"


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return counting.count_words(corpus_phrases(spark, data_dir))


TEXT_STATS_SQL = f"""
    SELECT
        (SELECT count(*) FROM (
            SELECT file_id FROM corpus_files UNION SELECT file_id FROM corpus_lines
        )) AS files_processed,
        (SELECT count(*) FROM {sql.select_phrases("corpus_lines")}) AS processed_lines,
        (SELECT count(*) FROM {sql.select_words("corpus_lines")}) AS word_count
"""


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run counters for the corpus: files, processed lines and words."""
    return counters.corpus_counters(
        load_text(spark, data_dir, "corpus_lines"),
        load(spark, data_dir, "corpus_files"),
    )


FILE_STATS_SQL = f"""
    WITH lines AS (
        SELECT file_id, count(*) AS raw, count(*) FILTER ({sql.LINE_FILTER}) AS kept
        FROM corpus_lines GROUP BY file_id
    ), words AS (
        SELECT file_id, count(*) AS words, count(DISTINCT word) AS different,
            first(word ORDER BY {sql.utf16_length("word")} DESC, word) AS longest_word
        FROM {sql.select_words("corpus_lines")} GROUP BY file_id
    )
    SELECT file_id, file_name, coalesce(raw, 0) AS raw_lines, coalesce(kept, 0) AS processed_lines,
        coalesce(words, 0) AS word_count, coalesce(different, 0) AS distinct_words, longest_word
    FROM lines LEFT JOIN words USING (file_id) FULL JOIN corpus_files USING (file_id)
"""


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters, vocabulary size and longest word for each file."""
    return counters.counters_per_file(
        load_text(spark, data_dir, "corpus_lines"),
        load(spark, data_dir, "corpus_files"),
    )


GENRE_YEAR_STATS_SQL = f"""
    WITH things AS (
        SELECT file_id, 'file' AS kind, NULL AS word FROM corpus_files
        UNION ALL SELECT file_id, 'phrase', NULL FROM {sql.select_phrases("corpus_lines")}
        UNION ALL SELECT file_id, 'word', word FROM {sql.select_words("corpus_lines")}
    ), files AS (
        SELECT file_id, genre, year(make_timestamp(epoch_us(added_at)))::INTEGER AS added_year
        FROM corpus_files
    )
    SELECT
        CASE grouping(genre, added_year) WHEN 0 THEN 'genre_year' WHEN 1 THEN 'genre' ELSE 'all' END
            AS level,
        genre, added_year, count(*) FILTER (kind = 'file') AS files_processed,
        count(*) FILTER (kind = 'phrase') AS processed_lines, count(word) AS word_count,
        count(DISTINCT word) AS distinct_words
    FROM things JOIN files USING (file_id) GROUP BY ROLLUP (genre, added_year)
"""


def genre_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counters and vocabulary size by genre and year, with subtotals and a grand total."""
    return counters.counters_per_genre_and_year(
        load_text(spark, data_dir, "corpus_lines"),
        load(spark, data_dir, "corpus_files"),
    )


SPEAKER_STATS_SQL = rf"""
    WITH marked AS (
        SELECT file_id, line_no, {sql.WORDS_IN_LINE} AS words,
            nullif(regexp_extract(line, '^<([^<>/]+)>\t<[0-9]+%>\z', 1), '') AS opens,
            opens IS NOT NULL OR starts_with(line, '</') AS is_tag
        FROM corpus_lines
    ), numbered AS (
        SELECT *, count(*) FILTER (is_tag) OVER (PARTITION BY file_id ORDER BY line_no) AS speech
        FROM marked
    ), speeches AS (
        SELECT file_id, max(opens) AS speaker, count(words) AS phrases,
            coalesce(sum(words), 0) AS words
        FROM numbered GROUP BY file_id, speech
    )
    SELECT file_id, speaker, count(*) AS speeches, sum(phrases)::BIGINT AS processed_lines,
        sum(words)::BIGINT AS word_count, max(words)::BIGINT AS longest_speech
    FROM speeches WHERE speaker IS NOT NULL GROUP BY ALL
"""


def speaker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count speeches, lines and words per script and speaker, based on the speaker tags."""
    return counters.counters_per_speaker(load_text(spark, data_dir, "corpus_lines"))


LINE_FILTER_AUDIT_SQL = f"""
    SELECT
        CASE
            WHEN line IS NULL THEN 'null'
            WHEN line = '' THEN 'empty'
            WHEN starts_with(line, '<') THEN 'markup'
            WHEN {sql.TRIMMED_LINE} = '' THEN 'blank'
            WHEN starts_with({sql.TRIMMED_LINE}, '<') THEN 'indented_markup'
            ELSE 'text'
        END AS verdict,
        coalesce({sql.LINE_FILTER}, false) AS kept,
        count(*) AS line_count, count(DISTINCT file_id) AS file_count
    FROM corpus_lines GROUP BY ALL
"""


def line_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why lines were dropped and which suspect line categories passed the filter."""
    return audits.audit_line_filter(load(spark, data_dir, "corpus_lines"))
