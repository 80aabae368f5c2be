"""Find credentials in text and confirm the encoded ones by their structure.

Patterns find assigned values, access key ids and long hexadecimal runs.
Beyond these, anything that looks like an encoded private key or a signed
token is decoded first, and reported only if the decoded bytes have the
structure of one: nested lengths that fit exactly, the fields a key needs, or
a token header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructType

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "signed_token")
MASK = "[secret]"

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Encoded keys begin with an ASN.1 sequence (0x30) or the name of the OpenSSH format.
# In a string of JSON or source code, they can follow a line end written as a backslash and a letter.
_KEY_BASE64 = re.compile(r"(?:M[A-P]|b3)(?:(?<![A-Za-z0-9+/]..)|(?<=\\[nr]..))(?:(?<!b3)|BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{30,}")
_KEY_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{60,}")
_SIGNED = re.compile(r"e[wy](?:(?<![\w-]..)|(?<=\\[nr]..))[A-Za-z0-9_-]{6,}\.[A-Za-z0-9_-]*\.[A-Za-z0-9_-]*")
_BASE64 = re.compile(r"[A-Za-z0-9+/]+")
_BETWEEN_LINES = re.compile(r"(?:[ \t\r\n]|\\+(?:[nr]|(?=/)))*")  # written line ends and slashes included

_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\0"


def _field(data: bytes, at: int) -> tuple[int, int, int]:
    """Tag, start and end of the ASN.1 field at ``at``."""
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        start += size & 0x7F
        if not 0x80 < size <= 0x84:
            raise ValueError("no definite length")
        size = int.from_bytes(data[at + 2 : start], "big")
    return data[at], start, start + size


def _fields(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    found = []
    while start < end:
        found.append(_field(data, start))
        start = found[-1][2]
    if start != end:
        raise ValueError("fields do not fill their parent")
    return found


def _is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one whole private key: the plain RSA, DSA and
    elliptic curve forms, the general form, or the encrypted general form."""
    try:
        tag, start, end = _field(data, 0)
        if tag != _SEQUENCE or end != len(data):
            return False
        parts = _fields(data, start, end)
        tags = [t for t, _, _ in parts]
        if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] or tags == [_SEQUENCE, _OCTETS]:
            algorithm = parts[tags.index(_SEQUENCE)]
            return _fields(data, *algorithm[1:])[0][0] == _OBJECT_ID
        if tags[:2] == [_INTEGER, _OCTETS]:
            return data[parts[0][1] : parts[0][2]] == b"\1"
        return len(parts) in (6, 9) and set(tags) == {_INTEGER} and data[parts[0][1] : parts[0][2]] in (b"\0", b"\1")
    except (IndexError, ValueError):
        return False


def _openssh_end(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` begins with, or 0."""

    def string(at: int) -> int:
        end = at + 4 + int.from_bytes(data[at : at + 4], "big")
        if len(data) < at + 4 or end > len(data):
            raise ValueError("cut short")
        return end

    try:
        at = string(string(string(len(_OPENSSH))))
        keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
        for _ in range(keys):
            at = string(at)
        return string(at) if keys else 0
    except ValueError:
        return 0


def _base64_key_end(text: str, start: int) -> int:
    """End of the private key in base64 at ``start``, or 0.  Its lines can be
    indented, and their ends real or written."""
    openssh = text.startswith("b3", start)
    size, needed = 0, len(text)
    if not openssh:
        try:
            size = _field(base64.b64decode(text[start : start + 8]), 0)[2]
        except (IndexError, ValueError):
            return 0
        needed = -(-size * 4 // 3)
        if needed > len(text) - start:
            return 0
    lines, found, at = [], 0, start
    while found < needed and (line := _BASE64.match(text, at)):
        lines.append(line)
        found += len(line[0])
        at = _BETWEEN_LINES.match(text, line.end()).end()
    letters = "".join(line[0] for line in lines)
    data = base64.b64decode(letters[: len(letters) // 4 * 4] + (letters[len(letters) // 4 * 4 :] + "AAA")[: 4 if len(letters) % 4 else 0])
    if openssh:
        size = _openssh_end(data)
        needed = -(-size * 4 // 3)
    if not size or needed > len(letters) or not (openssh or _is_private_key(data[:size])):
        return 0
    for line in lines:
        if needed <= len(line[0]):
            break
        needed -= len(line[0])
    end = line.start() + needed
    while end < len(text) and text[end] == "=":
        end += 1
    return end


def _is_signed_token(text: str) -> bool:
    head = text.partition(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of every secret of ``text``, in code points."""
    lowered = text.lower()
    for m in _ASSIGN.finditer(text) if any(name in lowered for name in _NAMES) else ():
        if m.end() - m.start(1) >= 12:
            yield m.start(), m.end(), "assign"
    for m in _ACCESS.finditer(text):
        yield m.start(), m.end(), "access"
    for m in _HEX.finditer(text):
        yield m.start(), m.end(), "hex"
    done = 0
    for m in _KEY_BASE64.finditer(text):
        if m.start() >= done and (end := _base64_key_end(text, m.start())):
            done = end
            yield m.start(), end, "key"
    for m in _KEY_HEX.finditer(text):
        if _is_private_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
            yield m.start(), m.end(), "key"
    for m in _SIGNED.finditer(text):
        if _is_signed_token(m[0]):
            yield m.start(), m.end(), "signed_token"


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


@arrow_udf(ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer")))
def _spans(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        found = sorted(find_secrets(text or ""), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
        rows.append([{"kind": kind, "start": start, "end": end} for start, end, kind in found])
    return pa.array(rows, pa.list_(_SPAN))


@arrow_udf(StringType())
def _masked(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        if text is not None:
            pieces, done = [], 0
            for start, end, _ in sorted(find_secrets(text)):
                if start >= done:
                    pieces += [text[done:start], MASK]
                done = max(done, end)
            text = "".join([*pieces, text[done:]])
        rows.append(text)
    return pa.array(rows, pa.string())


def secret_spans(text: Column | str) -> Column:
    """All secrets of a text as an array of (kind, start, end) in order of
    start, then kind as in ``KINDS``; null and empty texts have none.
    ``start`` and ``end`` count code points, ``end`` exclusive.  Spans of
    different kinds can overlap."""
    return _spans(F.col(text) if isinstance(text, str) else text)


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret of the text replaced by ``[secret]``
    (overlapping ones by one mask).  All rows and other columns stay."""
    return docs.withColumn(text_col, _masked(F.col(text_col)))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, how many secrets each pattern
    found, ``base_sha256`` over the patterns' spans and ``spans`` with all
    secrets, both as ``kind:start:end`` joined by commas."""
    found = docs.select(F.col(id_col), secret_spans(text_col).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("found", lambda s: s.kind.isin(*PATTERN_KINDS))
    return found.select(
        id_col, *(count(kind) for kind in PATTERN_KINDS), F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )
