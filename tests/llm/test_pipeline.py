from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dwellmark.llm.queries import LANGUAGE_MIX
from dwellmark.sources.scratch import materialize
from dwellmark.sources.tables import read_table
from tests.llm.corpus import (
    document_table,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CLEAN_DOCS = [
    (doc_id, prose(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate(["en"] * 280 + ["de", "fr", "es"] * 40)
]

# Synthetic low-quality documents, duplicates and a fake password.
LOW_QUALITY_DOCS = [
    (500 + i, prose(-i).replace(" ", "$$$ "), "en") for i in range(6)
] + [(510, "too short", "en")]
DUPLICATE_DOCS = [
    (600, CLEAN_DOCS[0][1], "en"),
    (601, f"{CLEAN_DOCS[300][1]} schei.", "de"),
]
DOC_WITH_SECRET = (700, f"{prose('leak', 150, 'fr')} password=not-a-real-one", "fr")


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        document_table(
            [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, DOC_WITH_SECRET]
        ),
        data_dir / "documents.parquet",
    )
    labels = {row[0]: 1 for row in CLEAN_DOCS[::2]} | {
        row[0]: 0 for row in LOW_QUALITY_DOCS[:3]
    }
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": list(labels.values())}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_outputs[name] = materialize(stage(spark, docs, corpus_dir), name)
        assert stage_outputs[name].dtypes == docs.dtypes
        docs = stage_outputs[name]
    return stage_outputs


def ids(rows) -> list[int]:
    return sorted(row[0] for row in rows)


def test_removes_low_quality_documents_then_duplicates(results):
    assert ids(collect_sorted_rows(results["quality_rules"])) == ids(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, DOC_WITH_SECRET]
    )
    assert ids(collect_sorted_rows(results["near_dedup"])) == ids(
        [*CLEAN_DOCS, DOC_WITH_SECRET]
    )


def test_secret_scan_redacts_only_the_secret(results):
    (changed_row,) = set(collect_sorted_rows(results["secret_scan"])) - set(
        collect_sorted_rows(results["near_dedup"])
    )
    redacted_text = DOC_WITH_SECRET[1].replace("password=not-a-real-one", "[REDACTED]")
    assert changed_row == (700, redacted_text, "fr", "web", len(redacted_text))


def test_mixing_meets_target_language_weights(results):
    sampled_counts = Counter(
        lang for (lang,) in collect_sorted_rows(results["mixing"], "lang")
    )
    assert {
        lang: count / len(CLEAN_DOCS) for lang, count in sampled_counts.items()
    } == pytest.approx(LANGUAGE_MIX.weights, abs=0.04)


def test_end_to_end_run_packs_all_retained_documents(spark, corpus_dir, results):
    packed_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "length", "ids", "offset"
    )
    assert ids(packed_rows) == ids(collect_sorted_rows(results["mixing"]))
    assert all(
        len(token_bytes) == 4 * length and offset + length <= 2048
        for _, length, token_bytes, offset in packed_rows
    )


@pytest.mark.parametrize(
    ("name", "surviving"),
    [
        ("quality_rules", {905: 2, 906: 2, 900: 0, 901: 0}),
        ("near_dedup", {905: 1, 906: 2, 900: 1, 901: 1}),
        ("secret_scan", {905: 2, 906: 2, 900: 1, 901: 1}),
        ("mixing", {905: 2, 906: 2, 900: 1, 901: 1}),
        ("packing", {905: 2, 906: 2, 900: 1, 901: 1}),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, surviving
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = stage(spark, docs, corpus_dir)
    assert name == "packing" or result.columns == docs.columns
    counts = Counter(row[0] for row in collect_sorted_rows(result))
    assert {doc_id: counts[doc_id] for doc_id in surviving} == surviving
    assert collect_sorted_rows(stage(spark, documents(spark, []), corpus_dir)) == []
