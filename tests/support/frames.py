"""Helpers for creating small DataFrames, collecting results and inspecting query plans."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linetally import Store
from linetally.operators.counting import to_phrases
from linetally.sources.tables import SCHEMAS


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so the rows stay in the JVM and jobs need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def create_words_df(spark: SparkSession, words: Iterable[str]) -> DataFrame:
    return create_df(spark, zip(words), "word string")


def create_phrases_df(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of phrases from ``(file_id, line_no, line)`` rows."""
    return to_phrases(create_df(spark, lines, SCHEMAS["corpus_lines"]))


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=nulls_first)


def nulls_first(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def collect_as_dict(df: DataFrame) -> dict:
    """Collect a two-column DataFrame as a dict, asserting that its keys are unique."""
    pairs = df.collect()
    assert len(dict(pairs)) == len(pairs), "a key is repeated"
    return dict(pairs)


def collect_store_tables(store: Store) -> tuple[dict, dict, dict]:
    tables = (store.phrase_sizes, store.word_sizes, store.word_counts)
    return tuple(collect_as_dict(table.read()) for table in tables)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_with_stats(df: DataFrame) -> str:
    """Return the formatted plan with per-stage runtime statistics. Collect ``df`` first."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
