"""Keyword-in-context (KWIC) concordance for a watchlist of words.

Context spans lines within a file, but a file may be too large for one task. The text is therefore
partitioned into passages of a few hundred lines, which resolves the context of all but the few
words at passage boundaries. A boundary word's missing neighbours are also boundary words, so only
those need sorting: first within large segments of the file, then across the whole file for the few
words at segment boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import split_phrase
from linetally.scaling.joins import lookup_join
from linetally.sources.scratch import saved

# A passage spans 2**8 line numbers and a segment 2**22.
_PASSAGE_BITS = 8
_SEGMENT_BITS = 22


def build_concordance(
    phrases: DataFrame, watchlist: DataFrame, width: int = 5
) -> DataFrame:
    """Return every occurrence of a ``watchlist`` word, with up to ``width`` words on each side.

    ``watchlist`` must have no duplicates. Output rows are
    ``(file_id, line_no, word_no, word, words_before, words_after)``. Empty words are excluded from
    both the output and the numbering.
    """
    if width < 1:
        raise ValueError(f"the context must be at least one word wide, not {width}")
    flagged = watchlist.select("word", F.lit(True).alias("is_watched"))
    words = saved(
        lookup_join(
            _explode_with_passage_context(phrases, width), flagged, ["word"]
        ).filter("is_watched OR at_edge")
    )

    segment = F.shiftright("line_no", _SEGMENT_BITS)
    is_complete = _has_full_context("words_before", width) & _has_full_context(
        "words_after", width
    )
    boundary_words = _fill_context(words.filter("at_edge"), segment, width)
    boundary_words = _fill_context(boundary_words, F.when(is_complete, segment), width)
    return (
        words.filter("NOT at_edge")
        .unionByName(boundary_words)
        .filter("is_watched")
        .select("file_id", "line_no", "word_no", "word", "words_before", "words_after")
    )


def _explode_with_passage_context(phrases: DataFrame, width: int) -> DataFrame:
    """Explode phrases into words, each with its within-passage context and an ``at_edge`` flag."""

    def tokenize(line: Column) -> Column:
        return split_phrase(line["phrase"], keep_empty=False)

    def get_word_positions(line: Column, words: Column) -> Column:
        return F.transform(
            words, lambda _, i: F.struct(line["line_no"], (i + 1).alias("word_no"))
        )

    passages = (
        phrases.withColumn("passage", F.shiftright("line_no", _PASSAGE_BITS))
        # Lines are unordered, so partial aggregation before the shuffle would not help.
        .repartition("file_id", "passage")
        .groupBy("file_id", "passage")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "phrase"))).alias("lines"))
        .withColumn("split", F.transform("lines", tokenize))
        .select(
            "file_id",
            F.flatten("split").alias("words"),
            F.flatten(F.zip_with("lines", "split", get_word_positions)).alias("places"),
        )
    )

    def extract_context(start: Column, length: Column | int) -> Column:
        return F.lower(F.array_join(F.slice("words", start + 1, length), " "))

    index = F.col("index")
    position = F.col("places")[index]
    num_preceding = F.least(index, F.lit(width))
    return passages.select("*", F.posexplode("words").alias("index", "word")).select(
        "file_id",
        position["line_no"].alias("line_no"),
        position["word_no"].alias("word_no"),
        F.lower("word").alias("word"),
        extract_context(index - num_preceding, num_preceding).alias("words_before"),
        extract_context(index + 1, width).alias("words_after"),
        ((index < width) | (index >= F.array_size("words") - width)).alias("at_edge"),
    )


def _fill_context(words: DataFrame, partition_key: Column, width: int) -> DataFrame:
    """Rebuild incomplete contexts from adjacent words with the same file and ``partition_key``."""
    window = Window.partitionBy("file_id", partition_key).orderBy("line_no", "word_no")

    def fill_column(context_col: str, offsets: range) -> Column:
        neighbours = [F.lead("word", offset).over(window) for offset in offsets]
        return F.when(
            _has_full_context(context_col, width), F.col(context_col)
        ).otherwise(F.concat_ws(" ", *neighbours))

    return words.withColumns(
        {
            "words_before": fill_column("words_before", range(-width, 0)),
            "words_after": fill_column("words_after", range(1, width + 1)),
        }
    )


def _has_full_context(context_col: str, width: int) -> Column:
    return F.substring_index(context_col, " ", width - 1) != F.col(context_col)
