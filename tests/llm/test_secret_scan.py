"""All keys, tokens and passwords in this file are synthetic test data, not real credentials."""

import base64
import hashlib
import json
import random
import textwrap

import pytest

from dwellmark.llm import queries
from dwellmark.llm.key_formats import is_private_key
from dwellmark.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    documents,
    matched_spans,
    make_edge_case_rows,
    spans_by_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows

RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
RANDOM_BYTES = random.Random(0).randbytes(600)


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_length_prefixed(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(data: bytes, label: str = "PRIVATE KEY") -> str:
    return "\n".join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(b64(data), 64),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header, *parts: bytes) -> str:
    encoded = map(base64.urlsafe_b64encode, (json.dumps(header).encode(), *parts))
    return ".".join(part.decode().rstrip("=") for part in encoded)


P, Q = 2**521 - 1, 2**607 - 1
RSA = encode_der(0x30, integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11))
ED25519 = encode_der(0x30, encode_der(6, bytes([43, 101, 112])))
KEYS = {
    "rsa": RSA,
    "dsa": encode_der(0x30, integers(0, 2 * P + 1, P, 2, 3, 4)),
    "elliptic": encode_der(
        0x30,
        integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, RANDOM_BYTES[:8])),
    ),
    "wrapped": encode_der(
        0x30, integers(0), ED25519, encode_der(4, encode_der(4, RANDOM_BYTES[:32]))
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(
            0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
        ),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(RANDOM_BYTES[:51], b"abcd" * 16),
    "openpgp": b"\x95" + (301).to_bytes(2) + b"\4" + RANDOM_BYTES[:300] + b"\xcd\3ann",
}
PUBLIC_KEY = encode_der(0x30, ED25519, encode_der(3, b"\0" + RANDOM_BYTES[:32]))

CONFIRMED = [
    *(
        ("private_key", encode(key))
        for key in KEYS.values()
        for encode in (armoured, b64, bytes.hex)
    ),
    ("private_key", armoured(RSA).replace("\n", "\\n")),
    ("private_key", armoured(RSA).replace("\n", " ")),
    (
        "private_key",
        armoured(KEYS["openpgp"])
        .replace("-\n", "-\nComment: made up\n\n")
        .replace("\n-", "\n=abcd\n-"),
    ),
    ("private_key", "\r\n".join(textwrap.wrap(b64(RSA), 76))),
    ("private_key", RSA.hex().upper()),
    ("signed_token", make_jwt({"alg": "HS256"}, b"{}", RANDOM_BYTES[:32])),
    (
        "signed_token",
        make_jwt({"alg": "RS256", "typ": "JWT"}, b'{"sub": 1}', RANDOM_BYTES[:256]),
    ),
    (
        "signed_token",
        make_jwt(
            {"alg": "dir", "enc": "A128GCM"},
            b"",
            RANDOM_BYTES[:12],
            RANDOM_BYTES[:40],
            RANDOM_BYTES[:16],
        ),
    ),
    ("encoded", b64(armoured(RSA).encode())),
    ("encoded", b64(b64(b"db_password = made-up-value").encode())),
]
UNCONFIRMED = [
    *(
        encode(data)
        for data in (RANDOM_BYTES, RSA[:-1], RSA + b"\0", PUBLIC_KEY)
        for encode in (armoured, b64, bytes.hex)
    ),
    b64(encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11))),
    b64(b"just an ordinary sentence in base64"),
    make_jwt({"alg": "none"}, b"{}", b""),
    make_jwt({"alg": "HS256"}, b"{}", RANDOM_BYTES[:31]),
    make_jwt({"typ": "no algorithm"}, b"{}", RANDOM_BYTES[:32]),
    make_jwt({"alg": ["HS256"]}, b"{}", RANDOM_BYTES[:32]),
    "a basic understanding of basic training",
]


def test_query_reports_counts_and_hashes_of_regex_matches(spark, medium_dir):
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        spans = matched_spans(text, RULES)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result = queries.report_secrets(spark, medium_dir)
    assert result.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert_rows(result, expected)


def test_base_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"\"' :=\n😀.",
        *"Password api_KEY apikey ſecret token= AKIA A1B2C3D4 deadbeef abc12".split(),
    ]
    rows = [
        (i, "".join(rng.choices(fragments, [*[1] * 14, 5, 5, 2], k=30)))
        for i in range(2000)
    ] + make_edge_case_rows()
    result = scan_secrets(with_conflicting_columns(documents(spark, rows)))
    assert result.count() == len(rows)
    for text, spans in spans_by_text(result).items():
        assert [span[:3] for span in spans if span[3]] == matched_spans(text, RULES)


def test_reports_only_structurally_valid_candidates(spark):
    texts = [
        f"😀 see {secret}\nand more"
        for secret in (*(secret for _, secret in CONFIRMED), *UNCONFIRMED)
    ]
    credentials = b64(b"ann:made-up")
    spans = spans_by_text(
        scan_secrets(
            documents(spark, enumerate([*texts, f"Authorization: Basic {credentials}"]))
        )
    )
    non_base_matches = [
        [
            (kind, text[start:end])
            for kind, start, end, is_base in spans[text]
            if not is_base
        ]
        for text in texts
    ]
    assert non_base_matches == [[case] for case in CONFIRMED] + [[]] * len(UNCONFIRMED)
    assert spans[f"Authorization: Basic {credentials}"] == [
        ("basic_auth", 21, 21 + len(credentials), False)
    ]


def apply_encoding_layers(text: str, layers: int) -> str:
    for _ in range(layers):
        text = base64.encodebytes(text.encode()).decode().strip()
    return text


ENCODED = {
    "umlaut": b64("# Zugang für Tests\npassword=made-up-value".encode()),
    "umlaut in hexadecimal": "# für Tests\npassword=made-up-value".encode()
    .hex()
    .upper(),
    "short": b64(b"password=hunter2"),
    "shortest": b64(b"token=abcdef"),
    "three layers": apply_encoding_layers("password=made-up-value", 3),
    "twenty layers": apply_encoding_layers("password=made-up-value", 20),
}


@pytest.mark.parametrize("blob", ENCODED.values(), ids=ENCODED)
def test_detects_non_ascii_short_and_nested_encoded_secrets(spark, blob):
    texts = [f"see {blob} and more", f"Zugangsdatenablage\n{blob} and more"]
    for text, spans in spans_by_text(
        scan_secrets(documents(spark, enumerate(texts)))
    ).items():
        assert [
            (kind, text[start:end])
            for kind, start, end, is_base in spans
            if not is_base
        ] == [("encoded", blob)]


def test_ignores_benign_text_in_deeply_nested_encoding(spark):
    text = apply_encoding_layers("just an ordinary sentence", 30)
    assert spans_by_text(scan_secrets(documents(spark, [(1, text)]))) == {text: []}


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
def test_truncated_keys_are_rejected_and_corrupted_keys_do_not_raise(key):
    assert not any(is_private_key(key[:length]) for length in range(len(key)))
    for offset in range(len(key)):
        for byte in (0, 0x30, 0x84, 0xFF):
            assert is_private_key(key[:offset] + bytes([byte]) + key[offset + 1 :]) in (
                True,
                False,
            )


def test_detects_secrets_at_end_of_adversarial_input(spark):
    fillers = (
        "x",
        "-----BEGIN A-----",
        "ey",
        "token   ",
        "Z" * 30 + "\n",
        "MIIE",
        "W1tb",
    )
    rows = [
        (i, f"{filler * (600_000 // len(filler))} {b64(RSA)}")
        for i, filler in enumerate(fillers)
    ]
    for text, spans in spans_by_text(scan_secrets(documents(spark, rows))).items():
        assert spans == [("private_key", len(text) - len(b64(RSA)), len(text), False)]


def test_redacts_overlapping_secrets_and_preserves_other_text(spark):
    rows = [
        (1, f"é token={'ab12' * 8} and {armoured(RSA)}."),
        (2, "nothing here"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert redact_secrets(docs_df).columns == docs_df.columns
    assert_rows(
        redact_secrets(docs_df),
        [(1, "é [REDACTED] and [REDACTED]."), *rows[1:]],
        "doc_id",
        "text",
    )
    assert collect_sorted_rows(redact_secrets(documents(spark, []))) == []
