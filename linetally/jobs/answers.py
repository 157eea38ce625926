"""Ad hoc SQL queries against a store, with order-preserving export of results of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.scaling.joins import lookup_join
from linetally.sources.scratch import materialize
from linetally.sources.store import Store

# Spark part file names contain the task's partition ID and a per-task file sequence number.
_PART_FILE_PATTERN = r"^part-(\d+)-.*c(\d+)\."


def ask(store: Store, statement: str) -> DataFrame:
    """Run a SQL query against the current ``PhraseSize``, ``WordSize`` and ``WordCount`` tables.

    An invalid query raises ``AnalysisException``. So does any DDL or DML statement, because the
    SQL is wrapped in parentheses, where only a query is valid.
    """
    store.create_views()
    query = statement.rstrip("; \t\r\n")
    return store.word_counts.spark.sql(f"({query}\n)")


def write_answer(store: Store, statement: str, output: str) -> None:
    """Write the full query result to a new Parquet directory, preserving row order across files.

    Each task writes its own partition. Duplicate column names get an underscore suffix.
    """
    result = ask(store, statement)
    result.toDF(*_make_names_unique(result.columns)).write.parquet(output)


def read_answer(
    spark: SparkSession, path: str, row_number_col: str = "place"
) -> DataFrame:
    """Read a saved query result and prepend a 1-based ``row_number_col``, without re-sorting."""
    result = spark.read.parquet(path)
    task_id, file_seq = (
        F.regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group)
        for group in (1, 2)
    )
    indexed = result.withColumns(
        {
            "_task": task_id.cast("int"),
            "_turn": file_seq.cast("int"),
            "_row": F.col("_metadata.row_index"),
        }
    )
    file_offsets = (
        indexed.groupBy("_task", "_turn")
        .agg(F.count("*").alias("rows"))
        .selectExpr(
            "_task",
            "_turn",
            "sum(rows) OVER (ORDER BY _task, _turn) - rows + 1 AS _first",
        )
    )
    return lookup_join(
        indexed, materialize(file_offsets), ["_task", "_turn"]
    ).selectExpr(
        f"_first + _row AS `{row_number_col}`", "* EXCEPT (_task, _turn, _row, _first)"
    )


def _make_names_unique(names: Sequence[str]) -> list[str]:
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
