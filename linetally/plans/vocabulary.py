"""Exact and approximate vocabulary statistics for the corpus."""

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import sketches, vocabulary
from linetally.operators.catalogue import with_genre
from linetally.operators.counting import count_words, to_words
from linetally.operators.spelling import group_variants
from linetally.plans import sql
from linetally.plans.inputs import corpus_phrases, genre_phrases
from linetally.sources.tables import load

WORD_SIZE_HISTOGRAM_SQL = f"""
    SELECT {sql.utf16_length("word")} AS size, count(*) AS distinct_words,
        count(*) FILTER (count = 1) AS single_words, sum(count)::BIGINT AS occurrences,
        sum(count) / sum(sum(count)) OVER () AS share
    FROM {sql.select_word_counts("corpus_lines")} GROUP BY size
"""


def word_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of word lengths."""
    return vocabulary.size_histogram(count_words(corpus_phrases(spark, data_dir)))


WORD_RANK_COVERAGE_SQL = f"""
    SELECT word, count, row_number() OVER ranked AS place,
        sum(count) OVER ranked / sum(count) OVER () AS coverage
    FROM {sql.select_word_counts("corpus_lines")} WINDOW ranked AS (ORDER BY count DESC, word)
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of occurrences at each rank."""
    return vocabulary.rank_coverage(count_words(corpus_phrases(spark, data_dir)))


RANK_FREQUENCY_FIT_SQL = f"""
    WITH points AS (
        SELECT genre, ln(count(*)) AS y,
            ln(row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC)) AS x
        FROM {sql.select_nonempty_words(sql.GENRE_LINES)} GROUP BY genre, word
    )
    SELECT genre, count(*) AS distinct_words, -regr_slope(y, x) AS exponent,
        exp(regr_intercept(y, x)) AS top_count, regr_r2(y, x) AS r_squared
    FROM points GROUP BY genre HAVING min(y) < max(y)
"""


def rank_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to each genre's word rank-frequency distribution."""
    counts = count_words(genre_phrases(spark, data_dir), "genre", keep_empty=False)
    return vocabulary.fit_rank_frequency(counts, "genre")


VOCABULARY_GROWTH_SQL = f"""
    WITH dated AS (
        SELECT word, date_trunc('month', make_timestamp(epoch_us(added_at)))::DATE AS month_start
        FROM {sql.select_nonempty_words("corpus_lines")} JOIN corpus_files USING (file_id)
        WHERE added_at IS NOT NULL
    ), debuts AS (
        SELECT min(month_start) AS debut FROM dated GROUP BY word
    )
    SELECT month_start, count(*) AS word_count, count(DISTINCT word) AS distinct_words,
        (SELECT count(*) FROM debuts WHERE debut = month_start) AS new_words,
        (SELECT count(*) FROM debuts WHERE debut <= month_start) AS vocabulary
    FROM dated GROUP BY month_start
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly growth of the vocabulary (and thus the word tables) as files are added."""
    return vocabulary.growth_by_month(
        corpus_phrases(spark, data_dir), load(spark, data_dir, "corpus_files")
    )


SPELLING_VARIANT_GROUPS_SQL = f"""
    WITH RECURSIVE counts AS (
        SELECT word, count(*) AS count
        FROM {sql.select_nonempty_words("corpus_lines")} WHERE length(word) >= 7 GROUP BY word
    ), forms AS (
        SELECT word, left(word, i) || ' ' || substr(word, i + 2) AS form
        FROM (SELECT word, unnest(range(length(word))) AS i FROM counts)
    ), links AS (
        SELECT a.word, b.word AS other FROM forms a JOIN forms b USING (form) WHERE a.word <> b.word
    ), reachable AS (
        SELECT word, other FROM links
        UNION
        SELECT r.word, links.other FROM reachable r JOIN links ON links.word = r.other
    )
    SELECT own.word, own.count, first(m.word ORDER BY m.count DESC, m.word) AS head_word,
        count(*) AS group_words, sum(m.count)::BIGINT AS group_count
    FROM reachable r JOIN counts own ON own.word = r.word JOIN counts m ON m.word = r.other
    GROUP BY own.word, own.count
"""


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group long words linked by chains of one-character substitutions and sum their counts."""
    return group_variants(
        count_words(corpus_phrases(spark, data_dir), keep_empty=False)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct phrases and words a run would store, per genre and overall."""
    return sketches.estimate_vocabulary(genre_phrases(spark, data_dir), "genre")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, using a fixed-size sketch."""
    sketch = sketches.build_frequency_sketch(to_words(corpus_phrases(spark, data_dir)))
    return sketches.find_frequent_words(sketch)


APPROX_PHRASE_SIZE_QUANTILES_SQL = f"""
    WITH sorted AS (
        SELECT genre, list_sort(list({sql.utf16_length("phrase")})) AS sizes, count(*) AS n
        FROM {sql.select_phrases(sql.GENRE_LINES)} GROUP BY genre
    )
    SELECT genre, pct, sizes[(pct * n + 99) // 100] AS size, n AS processed_lines
    FROM (SELECT *, unnest([25, 50, 75, 90, 99]) AS pct FROM sorted)
"""


def approx_phrase_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phrase length quantiles for each genre."""
    size_counts = sketches.count_sizes(corpus_phrases(spark, data_dir), "file_id")
    files = load(spark, data_dir, "corpus_files")
    return sketches.size_quantiles(with_genre(size_counts, files), "genre")
