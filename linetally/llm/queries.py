"""Predefined ``(spark, data_dir)`` queries that run the training-data operators on full tables.

Where a query's fixed columns can be expressed in SQL, an adjacent ``*_SQL`` constant holds the
DuckDB equivalent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import warc
from linetally.llm.exact_dedup import find_exact_duplicates
from linetally.llm.mixing import MixConfig, allocate_word_budget, assign_cyclic_weights
from linetally.llm.packing import pack_documents
from linetally.llm.personal_data import find_personal_data, fit_pii_tagger
from linetally.llm.personal_examples import generate_synthetic_examples
from linetally.llm.personal_patterns import BASE_KINDS
from linetally.llm.secret_scan import BASE_RULES, find_secrets
from linetally.llm.segmentation import count_unigrams
from linetally.llm.simhash import HammingSearchConfig, find_near_duplicates
from linetally.llm.spans import build_span_report
from linetally.llm.tables import load, text_or_empty
from linetally.llm.toxicity import ClassifierChain, fit_classifier_chain, score_toxicity
from linetally.llm.url_filter import UrlRule, classify_urls
from linetally.llm.vector_search import find_nearest_neighbours
from linetally.sources.scratch import new_scratch_path, saved

SHINGLE_WORDS = 3
NEAR_DUPLICATE_SEARCH = HammingSearchConfig(max_distance=2)
WEIGHT_CYCLE = (1, 2, 3)
MIX_CONFIG = MixConfig(share=1.0, max_epochs=3)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: addresses, card and phone numbers, and names."""
    documents = load(spark, data_dir, "documents")
    tagger = fit_pii_tagger(saved(generate_synthetic_examples(documents)))
    return build_span_report(find_personal_data(documents, tagger), BASE_KINDS)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and index the records the fault-tolerant reader recovers."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    catalogue = warc.build_catalogue(warc.read_archives(spark, archive_dir))
    warc.write_quarantine_log(catalogue, f"{archive_dir}/_quarantine")
    return warc.build_page_index(catalogue)


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    IF(payload_bytes >= 1000 AND page_id IS DISTINCT FROM response_id, 'revisit', 'response')
        AS record_type,
    IF(record_type = 'revisit', response_id, NULL) AS refers_to
FROM payloads
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a word budget to each document, with source weights cycling through 1, 2, 3."""
    documents = load(spark, data_dir, "documents")
    return allocate_word_budget(
        documents, assign_cyclic_weights(documents, WEIGHT_CYCLE), MIX_CONFIG
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. Hosts are segmented using unigrams from the pages' text."""
    pages = load(spark, data_dir, "pages")
    texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    verdicts = classify_urls(pages, count_unigrams(texts), URL_RULES)
    return verdicts.withColumn("host_words", F.array_join("host_words", " "))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return with_checksums(pack_documents(load(spark, data_dir, "documents"))).drop(
        "ids"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component at Hamming distance up to 2."""
    groups = find_near_duplicates(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, NEAR_DUPLICATE_SEARCH
    )
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy of its text, with a SHA-256 digest for auditing."""
    documents = load(spark, data_dir, "documents")
    return find_exact_duplicates(
        documents, text_sha256=F.sha2(text_or_empty(), 256)
    ).drop("text_hash")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM (SELECT doc_id, text FROM documents)
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and tokens in each document."""
    detections = find_secrets(load(spark, data_dir, "documents"))
    return build_span_report(detections, [rule.kind for rule in BASE_RULES])


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and predicted probabilities."""
    documents = load(spark, data_dir, "documents")
    chain = fit_toxicity_chain(documents, load(spark, data_dir, "labels"))
    return score_toxicity(documents, chain).selectExpr(
        "doc_id", "rejected AS toxic", "p_toxic", "p_junk"
    )


def fit_toxicity_chain(documents: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain on the two labelled categories: junk, then toxic."""
    categories = labels.selectExpr("doc_id", "1 - quality AS junk", "toxic")
    return fit_classifier_chain(documents, categories, ["junk", "toxic"])


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Return packed chunks with a CRC-32 checksum of their token ids."""
    document_columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return chunks.select(*document_columns, "sequence_id", "offset", "row_id", "ids")
