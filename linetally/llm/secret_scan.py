"""Detect credentials with a trigram inverted index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. The posting lists of those trigrams are
intersected, and the regex runs on the resulting candidate documents. A rule with no required
trigram falls back to a full scan. Document text is never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.sieve import with_approximate_flags
from linetally.llm.spans import SPANS_TYPE
from linetally.llm.tables import cast_id, text_or_empty
from linetally.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query

# Number of items per block when processing long texts and long match arrays.
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports ``pattern`` matches with at least ``min_length`` characters in ``group``.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    base: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20, base=True),
    SecretRule("hex", r"[0-9a-f]{24,}", base=True),
)

# The base rules, plus the published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +[\w.~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Return a ``(trigram, doc_id)`` posting for every byte trigram of each lowercased text.

    A scan that reads this directly filters to the trigrams it needs before any shuffle. To reuse
    the index across scans, write its ``distinct()`` rows sorted by trigram.
    """
    block_starts = f"sequence(0, length(raw), {_BLOCK_SIZE})"
    blocks = f"transform({block_starts}, at -> substr(raw, at + 1, {_BLOCK_SIZE + 2}))"
    return (
        documents.select(
            cast_id(), F.lower(text_or_empty()).cast("binary").alias("raw")
        )
        .selectExpr("doc_id", f"explode({blocks}) AS block")
        .filter("length(block) >= 3")
        .selectExpr("doc_id", "block", "explode(sequence(1, length(block) - 2)) AS at")
        .selectExpr("string(substr(block, at, 3)) AS trigram", "doc_id")
    )


def find_candidates(index: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """Return ``doc_id`` and one flag per query for documents that match at least one query."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    word_indices = range((len(query_trigrams) + 63) // 64)

    def has_trigram(trigram: str) -> Column:
        word_index, bit_index = divmod(query_trigrams.index(trigram), 64)
        return F.expr(f"getbit(seen_{word_index}, {bit_index}) = 1")

    bitmap_aggs = (
        f"bit_or(IF(at div 64 = {n}, shiftleft(1L, at % 64), 0)) AS seen_{n}"
        for n in word_indices
    )
    position = F.array_position(F.lit(query_trigrams), F.col("trigram")).cast("int") - 1
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .select("doc_id", position.alias("at"))
        .groupBy("doc_id")
        .agg(*map(F.expr, bitmap_aggs))
        .select(
            "doc_id",
            *(query.holds(has_trigram).alias(name) for name, query in queries.items()),
        )
        .filter(F.array_contains(F.array(*queries), True))
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, sorted by start then rule, for each ``(doc_id, text)`` row.

    Each rule finds its leftmost non-overlapping matches, then drops those that are too short. Spans
    of different rules may overlap. ``index`` is a stored result of :func:`build_trigram_index`.

    Null or empty text has no spans, and long text is not truncated. Rows with a duplicate or null
    id share their postings, but are verified and reported individually. Empty input returns no
    rows.
    """
    queries = {
        f"may_{rule_index}": build_trigram_query(rule.pattern)
        for rule_index, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    full_scan_flags = (
        F.lit(True).alias(name) for name in queries if name not in indexed_queries
    )
    texts = documents.select(cast_id(), text_or_empty().alias("text"), *full_scan_flags)
    if indexed_queries:
        candidates = find_candidates(
            build_trigram_index(documents) if index is None else index, indexed_queries
        )
        key = F.xxhash64("doc_id")
        texts = with_approximate_flags(
            texts, key, candidates.select(key.alias("key"), *indexed_queries)
        )

    spans_by_rule = (
        F.when(
            F.col(name) & F.col("text").rlike(rule.pattern),
            _find_rule_spans(rule, rule_index),
        )
        for rule_index, (name, rule) in enumerate(zip(queries, rules))
    )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
    spans = F.transform(
        sorted_spans, lambda span: F.struct(span.kind, span.start, span.end, span.base)
    )
    return texts.select("doc_id", spans.cast(SPANS_TYPE).alias("spans"))


def _find_rule_spans(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's spans in ``text``.

    Spark does not expose the offsets of all matches, so they are summed from match and gap lengths.
    """

    def get_match_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), group), F.length
        )

    def to_span(match: Column) -> Column:
        return F.struct(
            (match.end - match.length).alias("start"),
            F.lit(rule_index).alias("rule"),
            match.end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.base).alias("base"),
        )

    gaps = F.split("text", rule.pattern)
    offset_deltas = F.zip_with(
        gaps, get_match_lengths(0), lambda gap, length: F.length(gap) + length
    )
    matches = F.arrays_zip(
        _evaluate_once(offset_deltas, _cumulative_sums).alias("end"),
        get_match_lengths(0).alias("length"),
        get_match_lengths(rule.group).alias("checked"),
    )
    return F.transform(
        F.filter(matches, lambda match: match.checked >= rule.min_length), to_span
    )


def _cumulative_sums(values: Column) -> Column:
    """Compute inclusive prefix sums, in blocks to avoid the naive n**2 cost on long arrays."""

    def sum_slice(items: Column, start: Column, count: Column | int) -> Column:
        return F.aggregate(
            F.slice(items, start + 1, count), F.lit(0), lambda acc, x: acc + x
        )

    def compute_block_offsets(totals: Column) -> Column:
        return F.transform(totals, lambda _, block: sum_slice(totals, F.lit(0), block))

    def compute_prefix_sums(block_offsets: Column) -> Column:
        def sum_prefix(_: Column, index: Column) -> Column:
            block = (index / _BLOCK_SIZE).cast("int")
            return block_offsets[block] + sum_slice(
                values, block * _BLOCK_SIZE, index % _BLOCK_SIZE + 1
            )

        return F.transform(values, sum_prefix)

    block_starts = F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK_SIZE))
    block_totals = F.transform(
        block_starts, lambda start: sum_slice(values, start, _BLOCK_SIZE)
    )
    return _evaluate_once(
        _evaluate_once(block_totals, compute_block_offsets), compute_prefix_sums
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; in a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]
