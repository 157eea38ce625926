"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. A grid join generates candidate pairs, which are
then verified by exact Hamming distance.

Grids are defined by the boundaries between consecutive popcounts, which are assigned round-robin to
a few groups, called colours. Points at distance ``d`` are separated by exactly ``d`` boundaries.
There is one grid for each way to exclude ``d`` colours, so nearby points share a cell in at least
one grid and adjacent cells never need to be probed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linetally.llm.sieve import deduplicate_groups
from linetally.llm.tables import cast_id, text_or_empty
from linetally.scaling.components import connected_components
from linetally.scaling.joins import salt_bucket, with_group_totals
from linetally.sources.scratch import saved

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class HammingSearchConfig:
    """Settings for the Hamming distance search. Only ``max_distance`` affects the result.

    ``segment_bits`` must divide 64; narrower segments give a tighter bound. More ``spare_colours``
    produce more grids with smaller cells. Cells with more than ``cell_limit`` fingerprints use an
    exact bit-flip search instead of pairwise comparison.
    """

    max_distance: int = 2
    segment_bits: int = 2
    spare_colours: int = 3
    cell_limit: int = 32

    def __post_init__(self):
        if self.segment_bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("segment_bits must be 1, 2, 4, 8, 16 or 32")
        if self.max_distance < 0 or self.spare_colours < 1:
            raise ValueError(
                "max_distance must be at least 0, and spare_colours at least 1"
            )

    def point(self, fingerprint: Column) -> Column:
        """Encode each segment's popcount in unary, setting one bit per boundary below it."""
        one, coordinates = F.lit(1).cast("bigint"), []
        for shift in range(0, _BITS, self.segment_bits):
            segment = F.shiftright(fingerprint, shift).bitwiseAND(
                (1 << self.segment_bits) - 1
            )
            unary = F.call_function("shiftleft", one, F.bit_count(segment)) - 1
            coordinates.append(F.shiftleft(unary, shift))
        return reduce(Column.bitwiseOR, coordinates)

    def grids(self) -> list[int]:
        """Return a bitmask of boundaries for each grid. A point's cell is ``point & mask``."""
        num_colours = self.max_distance + self.spare_colours
        boundaries = np.arange(_BITS)
        return [
            int(
                (
                    1
                    << boundaries[~np.isin(boundaries % num_colours, excluded_colours)]
                ).sum()
            )
            for excluded_colours in combinations(range(num_colours), self.max_distance)
        ]


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a 64-bit ``fingerprint`` per ``(doc_id, text)`` row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes. Text with fewer than ``shingle_words`` words
    forms a single shingle, and text with no words has a fingerprint of zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, "int64")
            )

    texts = documents.select(
        cast_id(),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    config: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Assign each ``(doc_id, text)`` row to a connected component of similar fingerprints.

    Returns the columns of :func:`compute_fingerprints`, ``component_id`` (the smallest id in the
    component), ``group_size`` (in rows) and ``kept``, which flags the document with that id.

    Null text is treated as empty, and all texts without words form one group. Text is never
    truncated. Null ids sort last, and ties on id are broken by text hash. Rows with the same id and
    text are all returned with identical results. Empty input returns no rows.
    """
    fingerprints = compute_fingerprints(documents, shingle_words)
    fingerprints = saved(
        fingerprints.withColumn(
            "slice", salt_bucket(fingerprints, F.monotonically_increasing_id())
        )
    )
    edges = link_similar_fingerprints(
        fingerprints.select("fingerprint").distinct(), config
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    # Duplicates share a fingerprint, so aggregate and join by salt bucket to avoid skew.
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    bucket_stats = (
        fingerprints.groupBy("fingerprint", "slice")
        .agg(F.min(sort_key).alias("senior"), F.count("*").alias("rows"))
        .join(components, "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = with_group_totals(
        saved(bucket_stats),
        ["component"],
        ["fingerprint", "slice"],
        first=(F.min, "senior"),
        group_size=(F.sum, "rows"),
    )
    return fingerprints.join(groups, ["fingerprint", "slice"]).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        sort_key.eqNullSafe(F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    config: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Return one full row per group: the one :func:`find_near_duplicates` flags as ``kept``."""
    members = find_near_duplicates(documents, shingle_words, config).filter(
        "group_size > 1"
    )
    return deduplicate_groups(documents, saved(members), F.xxhash64)


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    config: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Return enough ``(node, other)`` edges to connect all fingerprints within ``max_distance``."""
    grid_masks = F.array(*(F.lit(mask).cast("bigint") for mask in config.grids()))
    cells = (
        saved(
            distinct_fingerprints.select(
                "fingerprint", config.point(F.col("fingerprint")).alias("point")
            )
        )
        .select("*", F.posexplode(grid_masks).alias("grid", "walls"))
        .selectExpr("fingerprint", "point", "grid", "point & walls AS cell")
    )
    cells_with_counts = with_group_totals(
        cells, ["grid", "cell"], ["fingerprint"], crowd=(F.sum, F.lit(1))
    )
    candidate_cells = saved(cells_with_counts.filter("crowd > 1"))

    small_cells = candidate_cells.filter(F.col("crowd") <= config.cell_limit)
    manhattan = F.expr("bit_count(here ^ there)")
    hamming = F.expr("bit_count(node ^ other)")
    pairwise_edges = (
        small_cells.selectExpr("grid", "cell", "fingerprint AS node", "point AS here")
        .join(
            small_cells.selectExpr(
                "grid", "cell", "fingerprint AS other", "point AS there"
            ),
            ["grid", "cell"],
        )
        .filter((F.col("node") > F.col("other")) & (manhattan <= config.max_distance))
        .filter(hamming <= config.max_distance)
        .select("node", "other")
    )
    skewed_fingerprints = (
        candidate_cells.filter(F.col("crowd") > config.cell_limit)
        .select("fingerprint")
        .distinct()
    )
    return pairwise_edges.union(
        _link_skewed_cells(skewed_fingerprints, config.max_distance)
    ).distinct()


def _link_skewed_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link similar fingerprints from skewed cells in linear time.

    Uses a meet-in-the-middle search: two fingerprints are within ``max_distance`` if and only if
    flipping up to half the allowed bits in each can make them equal. Fingerprints that share a
    variant are linked to one representative instead of pairwise.
    """

    def generate_variants(max_flips: int) -> DataFrame:
        variants = fingerprints.selectExpr(
            "fingerprint AS node", "fingerprint AS place", "-1 AS bit"
        )
        for _ in range(max_flips):
            # Flip bits in ascending order. Index _BITS is a sentinel for no flip.
            next_bit_expr = (
                f"explode(sequence(least(bit + 1, {_BITS}), {_BITS})) AS bit"
            )
            flip_expr = f"IF(bit < {_BITS}, place ^ shiftleft(1L, bit), place) AS place"
            variants = variants.selectExpr("node", "place", next_bit_expr)
            variants = variants.selectExpr("node", flip_expr, "bit")
        return variants

    representatives = (
        generate_variants(max_distance // 2)
        .groupBy("place")
        .agg(F.min("node").alias("other"))
    )
    probes = generate_variants(max_distance - max_distance // 2)
    return (
        probes.join(representatives, "place")
        .filter("node != other")
        .select("node", "other")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
