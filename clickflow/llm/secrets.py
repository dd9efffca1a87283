"""Secrets in texts: patterns first, then confirmation by structure.

Patterns find assignments of passwords and keys, cloud access keys and long hexadecimal
strings.  Base64 and hexadecimal candidates are also decoded, and are reported only if
their bytes hold what they claim: a private key whose nested lengths agree, or a signed
token whose header names an algorithm.  The lines of a key may be indented, and their
breaks escaped as in JSON; a key file that was encoded as a whole is decoded twice.

Defined results: a null or empty text has no secrets.  Spans count code points and
exclude their end.  Repeated rows give repeated results; other columns are kept as they are.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Looks ahead only, so that a label before a token doesn't take the token's parts.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(?=(([A-Za-z0-9_-]{8,})\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]{16,})(?![A-Za-z0-9_-]))")
ANY_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
LINE_BREAK = r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*"
ENCODED = re.compile(rf"[A-Za-z0-9+/]{{40,}}(?:{LINE_BREAK}[A-Za-z0-9+/]+)*={{0,2}}")
_LINE = re.compile(rf"([A-Za-z0-9+/]+)=*(?:{LINE_BREAK})?")
_SEQUENCE = re.compile(rb"\x30(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01", re.S)  # of a version and more, as private keys begin
_KEY_FILE = re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----.*?-----END [A-Z ]*PRIVATE KEY-----", re.S)
KINDS = ("assign", "access", "hex", "signed_token", "private_key")
_ORDER = {kind: i for i, kind in enumerate(KINDS)}
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _decoded(text: str) -> bytes:
    """Bytes of a base64 string in either alphabet, with or without padding; empty if it is none."""
    text = re.sub(r"\s", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``, or None if its length doesn't fit."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        digits = size & 0x7F
        if not 1 <= digits <= 4 or start + digits > len(data):
            return None
        size, start = int.from_bytes(data[start:start + digits], "big"), start + digits
    return (data[at], start, start + size) if start + size <= len(data) else None


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: a DER sequence of version, then key parts, that fills its length."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    tags, at = [], outer[1]
    while at < outer[2]:
        part = _element(data, at)
        if not part or part[2] > outer[2]:
            return False
        if not tags and data[part[1]:part[2]] not in (b"\0", b"\1"):
            return False
        tags.append(part[0])
        at = part[2]
    # Version and octets (elliptic curve), version, algorithm and octets (any kind), or nine integers (RSA).
    return tags[:2] == [2, 4] or tags[:3] == [2, 0x30, 4] or tags == [2] * 9


def _key_size(data: bytes) -> int | None:
    """How many of the first bytes are a private key or a file with one, or None."""
    if data.startswith(b"openssh-key-v1\0"):
        at, strings = 15, 0
        while strings < 5 and at + 4 <= len(data):  # cipher, key derivation and its options, a count, public and private part
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            at, strings = at + 4 * (strings == 2), strings + 1
        return min(at, len(data))
    if data.startswith(b"-----BEGIN"):
        return next((m.end() for m in _KEY_FILE.finditer(data) if encoded_keys(m[0].decode("latin-1"))), None)
    outer = _element(data, 0)
    return outer[2] if outer and is_private_key(data[:outer[2]]) else None


def encoded_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of every private key in base64.  A key begins and ends with a line, but words on the lines around it may look like more of it."""
    found = []
    for m in ENCODED.finditer(text):
        begin = m.start() + (text[m.start() - 1:m.start()] == "\\")  # the n of an escaped line break is no part of the key
        lines = [(x.start(1), x.end(), x[1]) for x in _LINE.finditer(text, begin, m.end())]
        done = 0
        for i, (start, _, line) in enumerate(lines):
            other = line.startswith(("b3BlbnNzaC1r", "LS0tLS1CRUdJTi"))  # an OpenSSH key or a key file
            if i < done or not other and not (line[0] == "M" and _SEQUENCE.match(_decoded(line[:12]))):
                continue
            joined = "".join(x[2] for x in lines[i:])
            size = _key_size(_decoded(joined[:len(joined) - (len(joined) % 4 == 1)]))
            if size is None:
                continue
            wanted, length = -(-size * 4 // 3), 0
            for k in range(i, len(lines)):
                length += len(lines[k][2])
                if length >= wanted:
                    break
            if length == wanted or other:
                end = m.end() if k == len(lines) - 1 else lines[k][0] + len(lines[k][2])
                found.append((start, end))
                done = k + 1
    return found


def is_token_header(text: str) -> bool:
    """Whether the first part of a dotted token is a JSON object that names its algorithm."""
    try:
        header = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    behind = 0
    for m in SIGNED.finditer(text):
        if m.start() >= behind and is_token_header(m[2]):
            found.append(("signed_token", *m.span(1)))
            behind = m.end(1)
    found += [("private_key", *span) for span in encoded_keys(text)]
    digits = {m.span() for pattern in (HEX, ANY_HEX) for m in pattern.finditer(text)}
    found += [("private_key", a, b) for a, b in digits if (b - a) % 2 == 0 and is_private_key(bytes.fromhex(text[a:b]))]
    return sorted(found, key=lambda x: (x[1], _ORDER[x[0]], x[2]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id and ``spans``, an array of (kind, start, end)."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _ARROW_SPANS)], [id_col, "spans"])

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {kind}, spans {SPAN_TYPE}")


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by a mark; overlapping secrets become one."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, at, kept = [], 0, -1
    for _, start, end in spans:
        if start >= kept:
            parts += [text[at:start], mark]
        kept = at = max(kept, end)
    return "".join(parts) + text[at:]


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced; rows and all other columns stay."""
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = batch.column(at)
            yield batch.set_column(at, batch.schema.field(at), pa.array([redact(t) for t in texts.to_pylist()], texts.type))

    return docs.mapInArrow(run, docs.schema)
