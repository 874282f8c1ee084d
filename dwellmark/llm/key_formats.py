"""Detect private keys and signed tokens by parsing their structure. Random bytes and public keys are rejected."""

import base64
import json
import re

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20

# Encoded OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex(
    "2a864886f70d010c01"
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY = 5
_MAX_NESTING_DEPTH = 16

# Valid signature lengths, in bytes, for JSON Web Signature algorithms with fixed-length signatures.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def is_private_key(data: bytes) -> bool:
    """Return whether the entire input is a private key in DER, OpenSSH or OpenPGP format."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(data.removeprefix(_OPENSSH_MAGIC))
        return _is_der_key(data) if data[0] == _SEQUENCE else _is_pgp_key(data)
    except (ValueError, IndexError):
        return False


def is_signed_token(parts: list[str]) -> bool:
    """Return whether the dot-separated parts form a signed or encrypted JWT. Unsigned tokens are not secrets."""
    try:
        header = json.loads(decode_base64(parts[0]))
    except (ValueError, RecursionError):
        return False
    if not isinstance(header, dict) or not isinstance(
        algorithm := header.get("alg"), str
    ):
        return False
    sizes = [len(decode_base64(part)) for part in parts]
    if len(parts) == 5:
        return (
            "enc" in header
            and sizes[2] in (12, 16)
            and sizes[3] > 0
            and sizes[4] in (16, 24, 32)
        )
    is_rsa_signed = (
        re.fullmatch("[RP]S(256|384|512)", algorithm) is not None
        and sizes[-1] >= 128
        and sizes[-1] % 64 == 0
    )
    return (
        len(parts) == 3
        and sizes[1] > 0
        and (is_rsa_signed or sizes[-1] in _SIGNATURE_BYTES.get(algorithm, ()))
    )


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Recursively parse DER into (tag, content) pairs. The fields must fill their container exactly."""
    fields, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length > 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        if offset + length > len(data) or depth > _MAX_NESTING_DEPTH:
            raise ValueError(
                "a field is longer than what holds it, or nested too deeply"
            )
        content = data[offset : offset + length]
        offset = offset + length
        fields.append(
            (
                tag,
                (
                    _parse_der_fields(content, depth + 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
    return fields


def _is_der_key(data: bytes) -> bool:
    [(_, fields)] = _parse_der_fields(data)
    tags, contents = zip(*fields)
    if set(tags) == {_INTEGER}:
        version, modulus, *components = map(int.from_bytes, contents)
        is_rsa = len(components) == 7 and components[2] * components[3] == modulus
        is_dsa = (
            len(components) == 4 and components[0] > 1 and modulus % components[0] == 1
        )
        return version == 0 and (is_rsa or is_dsa)
    if tags[:2] == (_INTEGER, _OCTETS):  # SEC 1 elliptic-curve key
        return contents[0] == b"\1" and 20 <= len(contents[1]) <= 72
    if tags[:3] == (
        _INTEGER,
        _SEQUENCE,
        _OCTETS,
    ):  # PKCS #8, which wraps a nested DER-encoded key
        return (
            contents[0] in (b"\0", b"\1")
            and contents[1][0][0] == _OBJECT
            and len(_parse_der_fields(contents[2])) == 1
        )
    if tags == (_SEQUENCE, _OCTETS):  # Password-encrypted PKCS #8
        return contents[0][0][0] == _OBJECT and contents[0][0][1].startswith(
            _PASSWORD_SCHEMES
        )
    return False


def _is_openssh_key(data: bytes) -> bool:
    """Check for the OpenSSH layout: cipher, KDF name, KDF options, a key count of 1, public key and private section."""
    fields = []
    for index in range(5):
        if index == 3:
            num_keys = int.from_bytes(data[:4])
            data = data[4:]
        end = 4 + int.from_bytes(data[:4])
        if end > len(data):
            return False
        fields.append(data[4:end])
        data = data[end:]
    cipher, *_, private_section = fields
    passes_integrity_check = cipher != b"none" or (
        private_section[:4] == private_section[4:8] and not data
    )
    return (
        num_keys == 1
        and len(private_section) >= 16
        and len(private_section) % 8 == 0
        and passes_integrity_check
    )


def _is_pgp_key(data: bytes) -> bool:
    """Check that OpenPGP packets span the entire input and that the first is a secret key of a supported version."""
    packets, offset = [], 0
    while offset < len(data):
        header_byte = data[offset]
        length_byte = data[offset + 1]
        if not header_byte & 0x80:
            return False
        if not header_byte & 0x40:
            tag = header_byte >> 2 & 0xF
            length_field_size = 1 << (header_byte & 3)
            length = int.from_bytes(data[offset + 1 : offset + 1 + length_field_size])
        elif length_byte < 192:
            tag = header_byte & 0x3F
            length_field_size = 1
            length = length_byte
        elif length_byte < 224:
            tag = header_byte & 0x3F
            length_field_size = 2
            length = ((length_byte - 192) << 8) + data[offset + 2] + 192
        else:
            tag = header_byte & 0x3F
            length_field_size = 5
            length = int.from_bytes(data[offset + 2 : offset + 6])
        packets.append((tag, data[offset + 1 + length_field_size]))
        offset += 1 + length_field_size + length
    return (
        offset == len(data)
        and len(packets) > 1
        and packets[0] in ((_PGP_SECRET_KEY, 4), (_PGP_SECRET_KEY, 6))
    )
