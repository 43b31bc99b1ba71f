"""Secrets in texts, encoded ones reported only once their structure is confirmed.

Three plain patterns find values assigned to names such as ``password``, access
key ids and long hexadecimal runs.  Private keys and signed tokens are found by
what they are: a base64 or hexadecimal run is decoded and must parse as a key,
with all nested lengths adding up, or as the header of a signed token.  A run
that merely looks random is not reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.llm.corpus import read_table
from eventframe.llm.words import text_slices

# The kinds of secret.  Spans with the same start come in this order.
KINDS = ["assign", "access", "hex", "key", "token"]

# Matched against text with A-Z lower-cased.  Group 1 is the assigned value.
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
LEAST_ASSIGNED = 6
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Group 1 is a base64 run long enough for a private key.  Lines may be broken, also by the escapes \n and \r\n.
BASE64 = re.compile(r"(?:\\n)?([A-Za-z0-9+/_-]{40,}(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9+/]+)*={0,2})")
LINE_BREAK = re.compile(r"\r?\n|(?:\\r)?\\n")
HEX_BYTES = re.compile(r"(?:[0-9A-Fa-f]{2}){40,}")
# Three dotted parts.  The look back lets a long run be tried from its start only.
TOKEN = re.compile(r"([A-Za-z0-9_-](?<![A-Za-z0-9_-]{2})[A-Za-z0-9_-]{15,}+)\.[A-Za-z0-9_-]{2,}+\.[A-Za-z0-9_-]{16,}")

OPENSSH_MAGIC = b"openssh-key-v1\0"
ARMOUR = b"-----BEGIN "

# ASN.1 tags
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the ASN.1 element at ``at``; None if it doesn't fit before ``end``."""
    if at + 2 > end:
        return None
    size, start = data[at + 1], at + 2
    if size > 0x80:
        digits = size - 0x80
        size, start = int.from_bytes(data[start : start + digits], "big"), start + digits
    elif size == 0x80:
        return None
    return (data[at], start, start + size) if start + size <= end else None


def _parts(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill ``at`` to ``end`` exactly; empty if they don't."""
    parts = []
    while at < end:
        part = _element(data, at, end)
        if part is None or len(parts) == 16:
            return []
        parts.append(part)
        at = part[2]
    return parts


def key_size(data: bytes) -> int:
    """Number of bytes of the private key that ``data`` starts with; 0 if it starts with none.

    Knows OpenSSH keys and the ASN.1 encodings of RSA, DSA and elliptic-curve
    keys, bare or wrapped with their algorithm, encrypted or not.  Certificates
    and public keys are no secrets.
    """
    if data.startswith(OPENSSH_MAGIC):
        at, strings = len(OPENSSH_MAGIC), 3  # cipher, key derivation and its options
        while strings:
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            strings -= 1
        public = int.from_bytes(data[at : at + 4], "big")
        at += 4
        for _ in range(min(public, 16) + 1):  # public keys, then the private section
            if at + 4 > len(data):
                return 0
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at if 0 < public <= 16 and at <= len(data) else 0
    whole = _element(data, 0, len(data))
    if whole is None or whole[0] != SEQUENCE:
        return 0
    parts = _parts(data, *whole[1:])
    tags = [tag for tag, _, _ in parts]
    plain = tags in ([INTEGER] * 9, [INTEGER] * 6)  # RSA, DSA
    curve = tags[:2] == [INTEGER, OCTETS] and data[parts[0][1] : parts[0][2]] == b"\1"
    algorithm = next((i for i in (0, 1) if tags[i : i + 2] == [SEQUENCE, OCTETS] and tags[:i] == [INTEGER] * i), None)
    wrapped = algorithm is not None and [t for t, _, _ in _parts(data, *parts[algorithm][1:])][:1] == [OBJECT_ID]
    return whole[2] if plain or curve or wrapped else 0


def _decoded(run: str) -> bytes:
    """The bytes of a base64 run, without an incomplete last group."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    run = run[:-1] if len(run) % 4 == 1 else run
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _key_spans(text: str, nested: bool = False) -> Iterator[tuple[str, int, int]]:
    for found in BASE64.finditer(text):
        run, start = found[1], found.start(1)
        breaks = [0, *(at for gap in LINE_BREAK.finditer(run) for at in gap.span()), len(run)]
        lines = list(zip(breaks[::2], breaks[1::2], strict=True))
        data = _decoded("".join(run[a:b] for a, b in lines))
        size = key_size(data)
        if size:
            left = -(-size * 4 // 3)  # characters that encode the key
            for a, b in lines:
                end = min(b, a + left)
                left -= end - a
                if not left:
                    break
            yield "key", start, start + (len(run) if not run[end:].strip("=") else end)
        elif data.startswith(ARMOUR) and not nested and any(_key_spans(data.decode("latin-1"), nested=True)):
            yield "key", start, start + len(run)
    for run in HEX_BYTES.finditer(text):
        size = key_size(binascii.unhexlify(run[0]))
        if size:
            yield "key", run.start(), run.start() + 2 * size


def _is_token_header(run: str) -> bool:
    """Whether a base64 run is the header of a signed token: a JSON object that names a signature algorithm."""
    try:
        header = json.loads(_decoded(run))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and header["alg"].lower() != "none"


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret of a text, in code points, ordered by start, then kind."""
    lowered = text.encode().lower().decode()  # lower-cases A-Z only
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(lowered) if len(m[1]) >= LEAST_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS_ID.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += _key_spans(text)
    spans += [("token", *m.span()) for m in TOKEN.finditer(text) if _is_token_header(m[1])]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) of every row of ``docs`` (``doc_id``, ``text``).

    Starts and ends count code points; an end lies after the last one.  A text
    without secrets has no spans, and a null text is an empty one.  Null and
    repeated ids are carried along, a row for each row.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for first, last, _, _ in text_slices(column):
                texts = column.slice(first, last - first).to_pylist()
                found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t or "")] for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(found, type=pa.list_(span))],
                    names=["doc_id", "spans"],
                )

    kept = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(scan, f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets by plain pattern in every document, and where all of them lie."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    plain = KINDS[:3]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain),
        F.sha2(listed(of(*plain)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
