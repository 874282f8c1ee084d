"""Small synthetic corpora and reference implementations for testing the operators."""

import itertools
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """spans size shard slot place part position row salt salts kept node identity statistics keeper n_words
component_id n_shingles rate copy copies membership posteriors n_tokens length piece ids offset sequence_id id label
capture verdict pattern action category host vector signature clique run""".split()

_SYLLABLES = {
    "en": "th er on an ing",
    "de": "sch ung ei ber ö",
    "fr": "eau é oi que ment",
    "es": "ción ñ ado ll os",
}


def prose(seed, words: int = 120, lang: str = "en") -> str:
    """Generate deterministic synthetic sentences from the syllables defined for ``lang``."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = itertools.batched(tokens, rng.randint(8, 14))
    return " ".join(f"{' '.join(sentence).capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, blanks, duplicate rows, duplicate IDs and a text longer than one batch slice."""
    degenerate_rows = [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (None, None),
        (903, "one"),
        (904, "😀 é\xa0x\x1c y"),
    ]
    duplicate_rows = [(905, prose("twice"))] * 2 + [
        (906, prose("one text")),
        (906, prose("another")),
    ]
    return [
        *degenerate_rows,
        *duplicate_rows,
        (None, prose("no id")),
        (-(2**63), prose("long", 400_000)),
    ]


def document_table(rows) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang])`` tuples."""
    full_rows = (
        (doc_id, text, (*rest, None)[0], "web", text and len(text) or 0)
        for doc_id, text, *rest in rows
    )
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(document_table(rows))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_component_ids(ids: list, edges) -> list:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]


def matched_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    """Return the regex matches that pass their rule's validator, sorted by start offset and then rule order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_text(df) -> dict:
    return {
        row.text: [tuple(span) for span in row.spans]
        for row in df.select("text", "spans").collect()
    }
