"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
:mod:`dwellmark.llm.queries`. All stages except the last preserve the input columns, regardless of
their names. Stages never truncate long texts, and return an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dwellmark.llm.mixing import fit_mixture, resample
from dwellmark.llm.packing import pack_chunks
from dwellmark.llm.quality import drop_low_quality, fit_quality_model
from dwellmark.llm.queries import (
    LANGUAGE_MIX,
    SEQUENCE_CAPACITY,
    build_checksummed_chunks,
    train_language_classifier,
)
from dwellmark.llm.secret_scan import redact_secrets
from dwellmark.llm.sketches import Sketcher
from dwellmark.llm.text_dedup import drop_near_duplicates
from dwellmark.sources.scratch import IterationCheckpointer
from dwellmark.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, retaining only one row on ties.

    Null ids sort last. A text with no words forms its own cluster.
    """
    return drop_near_duplicates(docs, 0.8, Sketcher(shingle_words=5))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[REDACTED]`` and recompute ``n_chars``. No rows are dropped; null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target language weights, preserving the total size.

    Language is detected from the text, so ``lang`` may be null. Duplicate rows are sampled identically.
    """
    classifier = train_language_classifier(docs, read_table(spark, sf_dir, "labels"))
    return resample(docs, fit_mixture(docs, classifier, LANGUAGE_MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids``, ``sequence_id`` and ``offset`` within the sequence.

    A null or empty text yields one chunk containing only the end token. A row sampled twice is packed twice.
    """
    return pack_chunks(build_checksummed_chunks(docs), SEQUENCE_CAPACITY)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    with SparkSession.builder.appName("corpus-pipeline").getOrCreate() as session:
        run(session, sys.argv[1]).write.parquet(sys.argv[2])
