"""Secrets in texts: passwords in assignments, access keys, hexadecimal strings, tokens and key files.

Patterns propose spans. Encoded candidates count only if their structure holds: a signed
token needs a header that decodes to JSON with an algorithm, and a base64 or hexadecimal
string is a key if it decodes to a sequence of integers, bit strings and the like whose
nested lengths add up, or to an armoured key's format string.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text import map_texts

#: Kinds of plain patterns, in the order in which spans with one start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
#: Kinds that their decoded structure confirms.
STRUCTURE_KINDS = ("token", "key")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s]+)-----END \1-----")
_HEX_KEY = re.compile(r"[0-9A-Fa-f]{80,}")
#: Base64 of an SSH key's first field.
_SSH_KEY = re.compile(r"AAAA[A-E]3NzaC[A-Za-z0-9+/]{40,}={0,2}")
#: Characters of the shortest line that keys are wrapped at.
_LINE = 16
#: Where base64 of a sequence may start, within other letters only if its length takes two bytes or more; or of OpenSSH's format string.
_BASE64_KEY = re.compile(r"(?:(?:(?<![A-Za-z0-9+])|(?<=\\[nr]))M[A-I]|MII|MIG|MHc|MFk)(?=[A-Za-z0-9+/]{14})|b3BlbnNzaC1rZX")
_BASE64_LINES = re.compile(r"[A-Za-z0-9+/]+(?:\r?\n[A-Za-z0-9+/]+)*")

#: Tags of the fields that key encodings consist of: integer, bit string, octet string, null, object id, sequence, set, and explicit parts 0 and 1.
_KEY_TAGS = frozenset((0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0x31, 0xA0, 0xA1))

_RESULT = "doc_id long, n_assign long, n_access long, n_hex long, n_token long, n_key long, base_sha256 string, spans string"


def find_secrets(documents: DataFrame) -> DataFrame:
    """List the secrets of each document.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    one row for every row: ``doc_id``; the number of spans of each kind (``n_assign`` to
    ``n_key``); ``spans`` as ``kind:start:end``, comma-joined, by start and then kind, counted
    in characters, end exclusive; and ``base_sha256`` of the same list without the kinds that
    decoding confirms. Spans of one kind don't overlap. A null text is empty.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(docs, _scan, _RESULT)


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with ``mask`` in place of every secret in ``text``; other columns stay as they are.

    Overlapping secrets are masked together. A null text stays null.
    """
    text = F.pandas_udf(lambda texts: texts.map(lambda t: t if t is None else _masked(t, mask)), "string")
    return documents.withColumn("text", text(F.col("text").cast("string")))


def _masked(text: str, mask: str) -> str:
    out, done = [], 0
    for start, _, end in sorted(pattern_spans(text) + structure_spans(text)):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = PATTERN_KINDS + STRUCTURE_KINDS
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            plain, confirmed = pattern_spans(text or ""), structure_spans(text or "")
            every = plain + confirmed
            counts = [sum(k == n for _, n, _ in every) for k in range(len(kinds))]
            rows.append((doc_id, *counts, sha256(_listed(plain).encode()).hexdigest(), _listed(every)))
        names = ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans"]
        types = [pa.int64()] * (1 + len(kinds)) + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    kinds = PATTERN_KINDS + STRUCTURE_KINDS
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the plain patterns find."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def structure_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of signed tokens and keys whose decoded form is sound."""
    found = [(m.start(), 3, m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])] if "eyJ" in text else []
    keys = [(m.start(), m.end()) for m in _ARMOUR.finditer(text) if is_key(_decoded(re.sub(r"\s", "", m[2])))] if "-----BEGIN" in text else []
    if max(map(len, text.split()), default=0) >= _LINE:
        keys += [(m.start(), m.end()) for m in _SSH_KEY.finditer(text) if is_key(_decoded(m[0]))]
        keys += _base64_keys(text)
        keys += [(m.start(), m.end()) for p in (_HEX, _HEX_KEY) for m in p.finditer(text) if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0]))]
    end = -1
    for lo, hi in sorted(keys):
        if lo >= end:
            found.append((lo, 4, hi))
            end = hi
    return found


def _base64_keys(text: str) -> list[tuple[int, int]]:
    """Start and end of keys in base64, also over several lines. Their own lengths tell where they end."""
    found, done = [], 0
    for m in _BASE64_KEY.finditer(text):
        start = m.start()
        if start < done:
            continue
        if m[0][0] == "M":
            size = _sequence_size(_decoded(text[start : start + 8]))
        else:
            lines = re.sub(r"\s", "", _BASE64_LINES.match(text, start)[0])
            size = _openssh_size(_decoded(lines[: len(lines) // 4 * 4]))
        n = -(-size * 4 // 3)
        if n > len(text) - start:
            continue
        lines = _BASE64_LINES.match(text, start, start + n + n // 8 + 2)[0]
        places = [k for k, c in enumerate(lines) if c not in "\r\n"][:n]
        if len(places) == n and is_key(_decoded("".join(lines[k] for k in places))):
            done = start + places[-1] + 1
            done += len(re.match("={0,2}", text[done : done + 2])[0])
            found.append((start, done))
    return found


def _sequence_size(head: bytes) -> int:
    """Bytes of a sequence by its first ones."""
    more = head[1] & 0x7F if head[1] >= 0x80 else 0
    return 2 + more + (int.from_bytes(head[2 : 2 + more], "big") if more else head[1])


def _openssh_size(data: bytes) -> int:
    """Bytes of an OpenSSH private key: three fields, the number of public keys, these, and the private part. All there is if it's cut off."""
    at, left = 15, 3
    counted = False
    while left and at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
        if not left and not counted:
            left, counted = int.from_bytes(data[at : at + 4], "big") + 1, True
            at += 4
    return len(data) if left or at > len(data) else at


def _decoded(text: str) -> bytes:
    """Base64 of either alphabet, with or without padding; nothing if it isn't any."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    """Whether the first part is the header of a signed token, and the second decodes."""
    head, body, _ = text.split(".", 2)
    try:
        header = json.loads(_decoded(head))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and bool(_decoded(body))


def is_key(data: bytes) -> bool:
    """Whether bytes are an encoded key: a sequence that they fill, of sound fields, or SSH's fields."""
    if data[:15] == b"openssh-key-v1\0":
        return True
    if data[4:8] in (b"ssh-", b"ecds"):
        at, fields = 0, 0
        while at + 4 <= len(data):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            fields += 1
        return at == len(data) and fields > 1
    return len(data) >= 40 and data[0] == 0x30 and _fields(data, 0, len(data)) == 1


def _fields(data: bytes, at: int, end: int, depth: int = 0) -> int:
    """How many fields fill ``data[at:end]`` exactly; 0 if they don't."""
    count = 0
    while at < end:
        if data[at] not in _KEY_TAGS or at + 2 > end:
            return 0
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > end:
                return 0
            size = int.from_bytes(data[at : at + more], "big")
            at += more
        if at + size > end or tag in (0x30, 0x31, 0xA0, 0xA1) and size and (depth > 8 or not _fields(data, at, at + size, depth + 1)):
            return 0
        at += size
        count += 1
    return count
