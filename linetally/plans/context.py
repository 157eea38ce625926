"""Queries on the positions and co-occurrence of words and phrases in the corpus."""

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs.word_index import WordIndex
from linetally.operators.concordance import build_concordance
from linetally.operators.neighbours import count_bigrams, rank_by_centrality
from linetally.operators.repeats import find_duplicate_phrases
from linetally.plans import sql
from linetally.plans.inputs import corpus_phrases, load_word_list
from linetally.sources.scratch import new_scratch_path

REPEATED_PHRASES_SQL = f"""
    SELECT phrase, {sql.utf16_length("phrase")} AS size, count(*) AS occurrences,
        count(DISTINCT file_id) AS file_count, min(file_id) AS first_file_id,
        first(line_no ORDER BY file_id, line_no) AS first_line_no
    FROM {sql.select_phrases("corpus_lines")} WHERE phrase <> '' GROUP BY phrase HAVING count(*) > 1
"""


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate phrases with the location of their first occurrence."""
    return find_duplicate_phrases(corpus_phrases(spark, data_dir))


WORD_FILE_INDEX_SQL = f"""
    SELECT word, file_id, count(*) AS count, list_sort(list(DISTINCT line_no)) AS line_nos
    FROM {sql.select_nonempty_words("corpus_lines")} GROUP BY ALL
"""


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index from words to files and lines, and return its entries."""
    return WordIndex.build(
        corpus_phrases(spark, data_dir), new_scratch_path(spark, "index")
    ).entries()


WATCH_WORD_CONCORDANCE_SQL = f"""
    SELECT file_id, line_no, word_no, word,
        coalesce(string_agg(word, ' ') OVER (reading ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
            AS words_before,
        coalesce(string_agg(word, ' ') OVER (reading ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
            AS words_after
    FROM {sql.select_nonempty_words("corpus_lines")}
    WINDOW reading AS (PARTITION BY file_id ORDER BY line_no, word_no)
    QUALIFY word IN {sql.select_word_list("watch")}
"""


def watch_word_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a watchlist word, with the five words before and after it."""
    return build_concordance(
        corpus_phrases(spark, data_dir), load_word_list(spark, data_dir, "watch")
    )


_PAIRS = f"""(
    SELECT word AS first_word,
        lead(word) OVER (PARTITION BY file_id, line_no ORDER BY word_no) AS second_word
    FROM {sql.select_nonempty_words("corpus_lines")} QUALIFY second_word IS NOT NULL
)"""

WORD_PAIR_COUNTS_SQL = f"""
    SELECT *, count * sum(count) OVER ()
        / (sum(count) OVER (PARTITION BY first_word) * sum(count) OVER (PARTITION BY second_word))
        AS lift
    FROM (SELECT first_word, second_word, count(*) AS count FROM {_PAIRS} GROUP BY ALL)
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and lift of each bigram."""
    return count_bigrams(corpus_phrases(spark, data_dir))


WORD_GRAPH_RANK_SQL = f"""
    WITH RECURSIVE edges AS (
        SELECT word, neighbour, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
        FROM (
            SELECT unnest([first_word, second_word]) AS word,
                unnest([second_word, first_word]) AS neighbour
            FROM {_PAIRS} WHERE first_word <> second_word
        )
        GROUP BY word, neighbour
    ), nodes AS (
        SELECT word, count(*) AS neighbours, count(*) OVER () AS n FROM edges GROUP BY word
    ), scores AS (
        SELECT 0 AS iteration, word, n, 1 / n AS score FROM nodes
        UNION ALL
        SELECT iteration + 1, neighbour, n, 0.15 / n + 0.85 * sum(score * share)
        FROM scores JOIN edges USING (word) WHERE iteration < 20 GROUP BY iteration, neighbour, n
    )
    SELECT word, neighbours, score FROM scores JOIN nodes USING (word) WHERE iteration = 20
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by PageRank on the word adjacency graph rather than by raw frequency."""
    return rank_by_centrality(corpus_phrases(spark, data_dir))
