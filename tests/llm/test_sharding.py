import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dwellmark.llm import queries
from dwellmark.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    list_data_files,
    get_final_plan,
    collect_sorted_rows,
)


def reference_shard_assignments(
    sizes: list[int], num_shards: int
) -> list[tuple[int, int]]:
    """Return the expected (shard, slot) for each row, given the row sizes in order."""
    assignments = []
    row_counts = Counter()
    offset = 0
    total_size = sum(sizes)
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


def test_query_assigns_size_balanced_shards_in_id_order(spark, medium_dir):
    rows = sorted(
        (doc_id, text.encode())
        for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    )
    sizes = [len(text) + 8 for _, text in rows]
    assignments = reference_shard_assignments(sizes, 24)
    result = queries.build_shard_manifest(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    entries = zip(rows, sizes, assignments)
    expected = [
        (doc_id, size, zlib.crc32(text), "bytes", *assignment, None)
        for (doc_id, text), size, assignment in entries
    ]
    assert_rows(result, expected)
    for (shard_size,) in collect_sorted_rows(
        result.groupBy("shard").sum("size"), "sum(size)"
    ):
        assert abs(shard_size - sum(sizes) / 24) <= max(sizes)
    assert not re.search("Python|Pandas|Arrow", get_final_plan(result))


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark, shards):
    rows = make_edge_case_rows()
    result = (
        assign_shards(with_conflicting_columns(documents(spark, rows)), shards)
        .orderBy("shard", "slot")
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert [row.doc_id for row in result] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    assert [row["size"] for row in result] == [
        len((row.text or "").encode()) + 8 for row in result
    ]
    assert [(row.shard, row.slot) for row in result] == reference_shard_assignments(
        [row["size"] for row in result], shards
    )
    assert {(row.place, row.part, row.run) for row in result} == {("mine",) * 3}


def test_identical_rows_are_balanced_across_shards(spark):
    duplicates_df = spark.range(24_000, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", "'same' AS text"
    )
    max_slots_df = assign_shards(duplicates_df, 6).groupBy("shard").agg({"slot": "max"})
    assert_rows(max_slots_df, [(shard, 3999) for shard in range(6)])


def test_writes_all_rows_in_slot_order_regardless_of_input_partitioning(
    spark, tmp_path
):
    docs_df = documents(spark, [(i // 2, prose(i, 5 + i % 40)) for i in range(300)])
    write_shards(assign_shards(docs_df.repartition(7), 4), str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard", "slot"
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_sorted_rows(assign_shards(docs_df, 4), *columns)
    for path in list_data_files(tmp_path):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(documents(spark, []), 3)) == []
