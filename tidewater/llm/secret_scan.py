"""Find credentials in texts: known forms, and random strings that a tokenizer can't shorten.

A byte-pair vocabulary has long tokens for what people write, so words and identifiers take few
tokens for their length. A random string has almost no known parts and takes many. Long unbroken
strings with few characters per token are therefore reported too, unless they are digests or
identifiers that are public by nature.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import spans as spans_of
from tidewater.llm.sequence_packing import byte_pairs
from tidewater.sources.tables import read_table

KNOWN_KINDS = ["assign", "access", "hex"]
KINDS = [*KNOWN_KINDS, "random"]

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")  # one of them is in every text with a match
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Public by nature: digests in upper or lower case by their lengths, UUIDs, and numbers.
_IDENTIFIER = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9+/_=-]+)"
)


def find_spans(text: str, encode: Callable[[str], list[int]], most_ratio: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential in one text."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    long = list(_LONG.finditer(text))
    if long:  # a long hexadecimal string lies within a long string
        found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in found)
    for m in long:
        if _IDENTIFIER.fullmatch(m[0]) or any(start < m.end() and m.start() < end for start, end in known):
            continue
        if len(m[0]) < most_ratio * len(encode(m[0])):
            found.append(("random", m.start(), m.end()))
    return found


def _scan(batches: Iterator[pa.RecordBatch], folder: str, most_ratio: float) -> Iterator[pa.RecordBatch]:
    encode = byte_pairs(folder).encode_ordinary
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        rows = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text.as_py() or "", encode, most_ratio)]
            for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, tokenizer_dir: str, most_ratio: float = 2.0) -> DataFrame:
    """Find credentials in every text: doc_id and spans, an array of (kind, start, end) in code points.

    `docs` has doc_id (integer) and text; other columns are ignored. Kinds: `assign` (a value given
    to a name such as password), `access` (a cloud access key), `hex` (a long hexadecimal string)
    and `random`: at least 20 unbroken characters, letters with or without digits, with fewer than `most_ratio`
    characters per token, which overlap no other find and are no digest, UUID or number.

    Null and empty texts have no spans. Repeated rows are scanned as often as they occur.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_scan, folder=tokenizer_dir, most_ratio=most_ratio), f"doc_id long, spans {spans_of.SPANS}"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by known form, and where all of them are."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    known = spans_of.of_kinds(F.col("spans"), KNOWN_KINDS)
    return found.select(
        "doc_id",
        *(spans_of.count(F.col("spans"), kind).alias(f"n_{kind}") for kind in KNOWN_KINDS),
        F.sha2(spans_of.listed(known, KINDS), 256).alias("base_sha256"),
        spans_of.listed(F.col("spans"), KINDS).alias("spans"),
    )
