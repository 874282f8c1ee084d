"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a table with production settings.

``data_dir`` contains these Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from dwellmark.llm import personal_data, secret_scan
from dwellmark.llm.domains import DomainClassifier, train_domain_classifier
from dwellmark.llm.html_text import extract_main_text
from dwellmark.llm.mixing import MixTargets, compute_sampling_rates
from dwellmark.llm.packing import SequenceCapacity, pack_chunks, tokenize_and_chunk
from dwellmark.llm.quality import evaluate_quality
from dwellmark.llm.sharding import assign_shards
from dwellmark.llm.sketches import Sketcher
from dwellmark.llm.spans import format_spans
from dwellmark.llm.text_dedup import find_near_duplicates
from dwellmark.llm.tokens import TextEncoder, get_tokenizer_path
from dwellmark.llm.vector_dedup import find_near_duplicate_vectors
from dwellmark.sources.tables import read_table

LANGUAGE_MIX = MixTargets({"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14})
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)
VOCABULARY_FILE = "word_bpe_49k.json"
NUM_SHARDS = 24


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts and a digest of the regex matches, plus all spans."""
    scanned_df = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _summarize_findings(scanned_df, personal_data.BASE_KINDS)


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the regex matches, plus all spans."""
    return _summarize_findings(
        secret_scan.scan_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.BASE_KINDS,
    )


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return pack_chunks(
        build_checksummed_chunks(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_CAPACITY,
    )


def build_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of shards balanced by byte size, in id order.

    ``grown_shard`` is null because adding shards requires recomputing the boundaries.
    """
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    )
    return sharded_df.select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), 0.8, Sketcher(shingle_words=2)
    )


def find_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group, using a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.9)


def report_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics and whether it passes the rules and the isolation forest."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def compute_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that achieve the language weights in ``LANGUAGE_MIX``."""
    docs = read_table(spark, data_dir, "documents")
    return compute_sampling_rates(
        docs,
        train_language_classifier(docs, read_table(spark, data_dir, "labels")),
        LANGUAGE_MIX,
    )


def train_language_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a language classifier on documents labelled good. Other documents' ``lang`` values are not trusted."""
    good_doc_ids = labels.filter(col("quality") == 1).select("doc_id").distinct()
    language_labels = (
        docs.select("doc_id", "lang").distinct().join(good_doc_ids, "doc_id")
    )
    return train_domain_classifier(docs, language_labels, domain_col="lang")


def build_checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents with the production vocabulary, adding an ``ids_crc32`` checksum per chunk."""
    chunks = tokenize_and_chunk(
        docs, TextEncoder(get_tokenizer_path(VOCABULARY_FILE)), SEQUENCE_CAPACITY.tokens
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def _summarize_findings(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span.base)
    other_kind_counts = {
        kind: size(array_remove(base_spans.kind, kind)) for kind in base_kinds
    }
    count_cols = [
        (size(base_spans) - other_kind_counts[kind]).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return docs.select(
        "doc_id", *count_cols, digest, format_spans(col("spans")).alias("spans")
    )
