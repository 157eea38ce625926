"""Schema and summary report for detected text spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets are zero-based code points, and ``end`` is exclusive. A ``base`` span comes from one of
# the detector's fixed patterns, so it is unaffected by changes to the model or additional rules.
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize each ``(doc_id, spans)`` row.

    Returns the base span count per kind, a digest of the base spans, and all spans as a string.
    """

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", lambda span: span.base)
    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
