"""Enrich rows with file metadata from the catalogue."""

from pyspark.sql import DataFrame

from linetally.scaling.joins import lookup_join


def with_file_columns(
    lines: DataFrame, files: DataFrame, how: str = "left"
) -> DataFrame:
    """Join all ``files`` columns onto lines or phrases. Large files stay spread over partitions."""
    return lookup_join(lines, files, ["file_id"], how)


def with_genre(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add the file's ``genre`` to lines or phrases; null for unlabelled or uncatalogued files."""
    return with_file_columns(lines, get_labelled_files(files))


def get_labelled_files(files: DataFrame) -> DataFrame:
    """Return ``(file_id, genre)`` for the files that have a genre."""
    return files.select("file_id", "genre").filter("genre IS NOT NULL")
