"""Allow or block pages by URL, using explicit rules with a word-based classifier as the fallback.

The host and path are segmented into words and scored with multinomial naive Bayes. The unigram
model and the classifier are DataFrames aggregated over all rows. Each distinct ``wording`` (the
letter runs of a host and path) is scored only once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.segmentation import extract_letter_runs, segment_names
from linetally.llm.tables import cast_id, text_or_empty
from linetally.scaling.joins import lookup_join
from linetally.sources.scratch import saved

# Keywords that indicate gambling, adult, pharmacy spam, advertising and piracy sites.
BLOCKLIST_WORDS = tuple("""
    bets betting casino jackpot lottery poker roulette slots
    adult escort porn xxx
    cialis pills viagra
    ads adserver clickbait spam
    keygen warez
    """.split())


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    unigrams: DataFrame,
    rules: Sequence[UrlRule] = (),
    examples: DataFrame | None = None,
    blocklist_words: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Classify each ``(page_id, url)`` row, segmenting URLs with the ``(word, count)`` unigrams.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest match, with ties broken by list
    order), ``verdict`` (from the rule, otherwise ``block`` if the log-odds are positive),
    ``host_words`` and ``log_odds``. The classifier is trained on ``examples`` of ``(url, blocked)``.
    If omitted, it is trained on the pages, weakly labelled as blocked when the host contains one
    of the ``blocklist_words``, and so also learns the words that co-occur with them.

    A URL that is null or lacks ``://`` has an empty host and path and is scored by the prior. Long
    URLs are not truncated, and words unseen in training are neutral. Duplicate rows and null ids
    are classified normally; training deduplicates by ``wording``. Empty input returns no rows.
    """
    parsed = saved(pages.select(cast_id("page_id"), *_parse_url_columns()))
    letter_runs = parsed.select("wording")
    if examples is not None:
        examples = examples.filter("blocked IS NOT NULL").select(
            "blocked", *_parse_url_columns()
        )
        letter_runs = letter_runs.union(examples.select("wording"))
    tokens = saved(
        _tokens(letter_runs, _increment_unigram_counts(unigrams, blocklist_words))
    )

    if examples is None:
        is_blocklisted = F.col("in_host") & F.col("token").isin(list(blocklist_words))
        labels = tokens.groupBy("key").agg(F.bool_or(is_blocklisted).alias("blocked"))
    else:
        labels = examples.groupBy(_key()).agg(F.bool_or("blocked").alias("blocked"))
    prior, weights = _fit_naive_bayes(tokens, saved(labels))

    sorted_host_tokens = F.sort_array(
        F.collect_list(F.when(F.col("in_host"), F.struct("place", "token")))
    )
    scores = (
        lookup_join(tokens, weights, ["token"])
        .groupBy("key")
        .agg(
            sorted_host_tokens["token"].alias("host_words"),
            F.sum("weight").alias("evidence"),
        )
    )
    log_odds = prior + F.zeroifnull("evidence")
    rule = _longest_matching_rule(rules)
    return lookup_join(
        parsed.select("page_id", "host", "path", _key()), saved(scores), ["key"]
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(
            rule["verdict"], F.when(log_odds > 0, "block"), F.lit("allow")
        ).alias("verdict"),
        F.coalesce("host_words", F.array()).alias("host_words"),
        log_odds.alias("log_odds"),
    )


def _parse_url_columns() -> list[Column]:
    """Parse ``url`` into ``host``, ``path`` and ``wording``, a struct of the letter runs in each."""
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return [
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        F.struct(
            extract_letter_runs(host).alias("host"),
            extract_letter_runs(path).alias("path"),
        ).alias("wording"),
    ]


def _key() -> Column:
    return F.unhex(F.md5(F.to_json("wording"))).alias("key")


def _increment_unigram_counts(unigrams: DataFrame, words: Sequence[str]) -> DataFrame:
    """Add 1 to the unigram count of each of ``words``, inserting any that are missing."""
    word_col = F.explode(F.lit(list(words)).cast("array<string>"))
    increments = unigrams.sparkSession.range(1).select(word_col, F.lit(1))
    combined = unigrams.select("word", "count").union(increments)
    return saved(combined.groupBy("word").agg(F.sum("count").alias("count")))


def _tokens(letter_runs: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Tokenize each distinct ``wording`` into ``(key, place, in_host, token)`` rows."""
    exploded_runs = saved(
        letter_runs.distinct()
        .select(_key(), F.size("wording.host").alias("of_host"), "wording")
        .select(
            "key", "of_host", F.posexplode(F.concat("wording.host", "wording.path"))
        )
        .selectExpr("key", "pos", "pos < of_host AS in_host", "col AS name")
    )
    return (
        lookup_join(
            exploded_runs, saved(segment_names(exploded_runs, unigrams)), ["name"]
        )
        .select("*", F.posexplode("words").alias("part", "token"))
        .select("key", F.struct("pos", "part").alias("place"), "in_host", "token")
    )


def _fit_naive_bayes(tokens: DataFrame, labels: DataFrame) -> tuple[float, DataFrame]:
    """Return the prior log-odds of being blocked and ``(token, weight)`` log-likelihood ratios.

    Each class is smoothed with one pseudo-count, spread over the pooled token distribution. Unlike
    add-one (Laplace) smoothing, this does not bias rare words towards the minority class.
    """
    class_counts = [
        F.count_if("blocked").alias("bad"),
        F.count_if(~F.col("blocked")).alias("good"),
    ]
    counts = saved(tokens.join(labels, "key").groupBy("token").agg(*class_counts))
    bad_total, good_total = (
        total or 0 for total in counts.agg(F.sum("bad"), F.sum("good")).first()
    )
    smoothing = (F.col("bad") + F.col("good")) / (bad_total + good_total)
    weight = F.log((F.col("bad") + smoothing) / (bad_total + 1)) - F.log(
        (F.col("good") + smoothing) / (good_total + 1)
    )
    num_blocked, num_allowed = labels.agg(*class_counts).first()
    return math.log((num_blocked + 1) / (num_allowed + 1)), counts.select(
        "token", weight.alias("weight")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def to_struct(rule: UrlRule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )

    matches = (
        F.when(rule.fits(F.col("host"), F.col("path")), to_struct(rule))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
