"""Test that query results are recoverable after executor loss."""

import pytest

from linetally.llm import queries
from tests.support.frames import sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.near_duplicates,
        queries.packed_pieces,
        queries.nearest_vectors,
        queries.warc_round_trip,
        queries.exact_duplicates,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_tables, query):
    result = query(spark, sample_tables)
    expected = sorted_rows(result)
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnHost(
        spark.conf.get("spark.driver.host")
    )
    assert sorted_rows(result) == expected != []
