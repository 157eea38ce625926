"""Top-N word and phrase rankings by file, genre and language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import split_lines
from linetally.operators.catalogue import get_labelled_files, with_file_columns
from linetally.operators.counting import count_words, to_phrases
from linetally.operators.keywords import (
    extract_keywords_per_file,
    find_overrepresented_words,
)
from linetally.operators.top_lists import top_items, top_lists
from linetally.plans import sql
from linetally.plans.inputs import corpus_phrases, genre_phrases, load_word_list
from linetally.scaling.portions import aggregate_per_file
from linetally.sources.tables import load, load_text

TOP_WORDS_PER_FILE_SQL = f"""
    SELECT file_id, {sql.place("file_id", "count DESC, word")}, word, count
    FROM {sql.select_word_counts("corpus_lines", "file_id,")} QUALIFY place <= 5
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in each file."""

    def get_top_words(phrases: DataFrame) -> DataFrame:
        return top_items(
            count_words(phrases, "file_id"), "word", "count", groups=["file_id"]
        )

    return aggregate_per_file(corpus_phrases(spark, data_dir), "phrase", get_top_words)


_DOCUMENT_LINES = r"""(
    SELECT lang, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents
)"""
TOP_LISTS_PER_LANGUAGE_SQL = (
    f"SELECT * FROM {sql.select_top_lists(_DOCUMENT_LINES, 'lang,')}"
)


def top_lists_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-5 lists for each language in the documents table."""
    lines = load_text(spark, data_dir, "documents").select(
        "lang", F.explode(split_lines("text")).alias("line")
    )
    return top_lists(to_phrases(lines), groups=["lang"])


TOP_WORDS_WITHOUT_STOP_WORDS_SQL = f"""
    SELECT genre, {sql.place("genre", "count(*) DESC, word")}, word, count(*) AS count
    FROM {sql.select_nonempty_words(sql.GENRE_LINES)} ANTI JOIN {sql.select_word_list("stop")} USING (word)
    GROUP BY genre, word QUALIFY place <= 5
"""


def top_words_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in each genre, excluding stop words."""
    counts = count_words(genre_phrases(spark, data_dir), "genre", keep_empty=False)
    filtered_counts = counts.join(
        load_word_list(spark, data_dir, "stop"), "word", "anti"
    )
    return top_items(filtered_counts, "word", "count", groups=["genre"])


FILE_KEYWORDS_SQL = f"""
    WITH counts AS (
        SELECT file_id, word, count(*) AS count
        FROM {sql.select_nonempty_words("corpus_lines")} GROUP BY ALL
    ), scored AS (
        SELECT *, count * ln(
            (SELECT count(DISTINCT file_id) FROM counts) / count(*) OVER (PARTITION BY word)
        ) AS score
        FROM counts
    )
    SELECT file_id, {sql.place("file_id", "round(score, 6) DESC, word")}, word, count, score
    FROM scored QUALIFY place <= 5
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words with the highest TF-IDF score in each file."""
    return extract_keywords_per_file(corpus_phrases(spark, data_dir))


GENRE_KEYWORDS_SQL = f"""
    WITH counts AS (
        SELECT genre, word, count(*) AS a
        FROM {sql.select_nonempty_words(sql.GENRE_LINES)} WHERE genre IS NOT NULL GROUP BY ALL
    ), margins AS (
        SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY genre) AS own,
            sum(a) OVER () - sum(a) OVER (PARTITION BY genre) AS rest
        FROM counts
    ), scored AS (
        SELECT *, (a + b) / (own + rest) AS p,
            2 * (a * ln(a / (own * p)) + CASE b WHEN 0 THEN 0 ELSE b * ln(b / (rest * p)) END)
                AS score
        FROM margins WHERE a * rest > b * own
    )
    SELECT genre, {sql.place("genre", "round(score, 6) DESC, word")}, word, a AS count,
        b::BIGINT AS other_count, score
    FROM scored QUALIFY place <= 5
"""


def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most overrepresented words in each genre, relative to the other genres."""
    genres = get_labelled_files(load(spark, data_dir, "corpus_files"))
    phrases = with_file_columns(corpus_phrases(spark, data_dir), genres, how="inner")
    return find_overrepresented_words(phrases, "genre")
