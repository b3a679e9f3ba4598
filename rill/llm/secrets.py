"""Secrets in texts: suspicious spans by pattern, and keys and tokens confirmed by their structure.

``assign``, ``access`` and ``hex`` spans are reported as the patterns find
them.  ``key`` and ``jwt`` spans are reported only if the decoded bytes parse:
as a DER private key whose nested lengths all agree, as the length-prefixed
fields of an SSH private key, or as a signed token whose header names its
algorithm.  Public keys and certificates have the same encodings and are no
secrets; they are recognised and passed over.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rill.llm.tables import texts

KINDS = ("assign", "access", "hex", "key", "jwt")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Key text may be broken into lines.  A run of them is matched once, however many
# keys it holds.  In base64 a DER sequence begins with M, an SSH key blob with
# AAAA and an SSH private key with b3Blbn.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{22,}+(?:\r?\n[A-Za-z0-9+/_-]++)*+={0,2}")
KEY = re.compile(r"(?:M[A-P]|AAAA|b3Blbn)[A-Za-z0-9+/_-]{20}")
# Each run of token characters, and the end of the two parts that may follow it.
JWT = re.compile(r"[A-Za-z0-9_-]++(?:(?=\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+())|)")
SSH_PRIVATE = b"openssh-key-v1\0"
# Bytes of the shortest key text that the pattern finds; less would confirm keys by chance.
LEAST_KEY = 16
# Fields of the SSH public keys that have other than three.
SSH_FIELDS = {b"ssh-ed25519": 2, b"ssh-ed448": 2, b"sk-ecdsa-sha2-nistp256@openssh.com": 4, b"ssh-dss": 5}
STEP = 1 << 12  # characters of a key that are decoded at first
SPANS = "array<struct<kind:string,start:int,end:int>>"


def from_base64(text: str) -> bytes:
    """Decode either alphabet, with or without padding; nothing if it isn't base64."""
    text = re.sub(r"[\r\n=]", "", text).translate({45: 43, 95: 47})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER element, if their lengths fill ``data`` exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at:at + width], "big")
            at += width
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_der_key(data: bytes) -> bool:
    """One DER sequence of two or more elements, of numbers or of an algorithm and a key."""
    outer = der_elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_elements(outer[0][1])
    if not inner or len(inner) < 2 or inner[0][0] not in (0x02, 0x30):
        return False
    return all(tag != 0x30 or der_elements(content) is not None for tag, content in inner)


def is_private(data: bytes) -> bool:
    """Whether a key that :func:`is_der_key` or :func:`is_ssh_key` accepts is a private one.

    A private key in DER begins with a version number, or is encrypted: an
    algorithm and a string of bytes.
    """
    if data[:1] != b"\x30":
        return data.startswith(SSH_PRIVATE)
    inner = der_elements(der_elements(data)[0][1])
    return inner[0][0] == 0x02 and len(inner[0][1]) == 1 or [tag for tag, _ in inner] == [0x30, 0x04]


def is_ssh_key(data: bytes) -> bool:
    """Length-prefixed fields that begin with a key type or a cipher name and stay inside ``data``."""
    at = len(SSH_PRIVATE) if data.startswith(SSH_PRIVATE) else 0
    fields = []
    while at + 4 <= len(data) and len(fields) < 3:
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    named = data.startswith(SSH_PRIVATE) or bool(fields) and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))
    return named and len(fields) >= 2


def key_size(data: bytes) -> int:
    """How many bytes the DER element or SSH key at the start of ``data`` takes by its own lengths, 0 if unknown."""
    def number(at: int) -> int:
        return int.from_bytes(data[at:at + 4], "big")

    if data[:1] == b"\x30" and len(data) > 1:
        width = data[1] & 0x7F if data[1] & 0x80 else 0
        size = 2 + width + (int.from_bytes(data[2:2 + width], "big") if width else data[1])
        return size if width <= 4 and size <= len(data) else 0
    at, fields = 0, SSH_FIELDS.get(data[4:4 + number(0)], 3)
    if private := data.startswith(SSH_PRIVATE):
        at = len(SSH_PRIVATE)
    elif b"-cert-" in data[4:4 + number(0)]:
        return 0
    while fields and at + 4 <= len(data):
        at, fields = at + 4 + number(at), fields - 1
        if private and not fields:  # the number of public keys, these, and the private part
            at, fields, private = at + 4, number(at) + 1, False
    return at if not fields and at <= len(data) else 0


def key_span(text: str, whole: bool = True) -> tuple[int, bool]:
    """Length of the key that the base64 ``text`` begins with, 0 if there is none, and whether it is private.

    Key text without padding has no end of its own, and a pattern runs on into
    the next line; the key's own lengths say where it ends.  A private SSH key
    that breaks off takes the ``whole`` text.
    """
    signs = re.sub(r"[\r\n=]", "", text)
    data = from_base64(signs[:-1] if len(signs) % 4 == 1 else signs)
    size = key_size(data)
    if size < LEAST_KEY or not is_der_key(data[:size]) and not is_ssh_key(data[:size]):
        return (len(text), True) if whole and data.startswith(SSH_PRIVATE) and is_ssh_key(data) else (0, False)
    left = -(-size * 4 // 3)
    for line in re.finditer(r"[^\r\n=]+", text):
        if left <= len(line[0]):
            end = line.start() + left
            return end + len(re.match("=*", text[end:])[0]), is_private(data[:size])
        left -= len(line[0])
    return 0, False


def private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key in base64.

    A key is decoded in steps of doubled length until it is complete, so keys
    that follow each other directly are not decoded again for each of them.
    """
    for run in BASE64.finditer(text):
        at = run.start()
        while m := KEY.search(text, at, run.end()):
            start, end = m.start(), min(m.start() + STEP, run.end())
            size, private = key_span(text[start:end], end == run.end())
            while not size and end < run.end():
                end = min(2 * end - start, run.end())
                size, private = key_span(text[start:end], end == run.end())
            if not size:
                break
            if private:
                yield start, start + size
            at = start + size


def signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each signed token: a header, a dot, a payload, a dot and a signature."""
    last = 0
    for m in JWT.finditer(text):
        if m[1] is not None and (start := text.find("eyJ", max(m.start(), last), m.end() - 1)) >= 0:
            if is_signed_token(text[start:m.end()]):
                last = m.end(1)
                yield start, last


def is_signed_token(header: str) -> bool:
    """The header is a JSON object that names a signing algorithm."""
    try:
        value = json.loads(from_base64(header))
    except (ValueError, RecursionError):  # too deeply nested to be a header
        return False
    return isinstance(value, dict) and isinstance(value.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    for m in HEX.finditer(text):
        found.append(("hex", *m.span()))
        if m[0].startswith("30") and len(m[0]) % 2 == 0 and is_der_key(data := bytes.fromhex(m[0])) and is_private(data):
            found.append(("key", *m.span()))
    found += [("key", *span) for span in private_keys(text)]
    found += [("jwt", *span) for span in signed_tokens(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets(text: Column | str) -> Column:
    """All secret spans of ``text`` as an array of ``kind``, ``start``, ``end``; null and empty texts have none."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text)]
                            for text in texts(batch)], kind)

    return spans(text)
