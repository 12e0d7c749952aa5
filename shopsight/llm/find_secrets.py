"""Finds credentials in texts.

One pass with an Aho-Corasick automaton finds the keywords that every credential
kind starts with.  The kind's pattern is then tried at those places only.  Long
hexadecimal runs have no keyword: any run of 24 characters covers one of every
24 places of the text, so only those places are looked at.  Tokens that carry a
checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import few_texts, read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: A prefix that names the issuer, 30 random characters and the CRC-32 of these in base 62.
CHECKED = re.compile(r"(gh[opusr]_|npm_)([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
            "checked": ("gho_", "ghp_", "ghu_", "ghs_", "ghr_", "npm_")}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(text: str) -> str:
    """The CRC-32 of ``text`` as six base-62 digits."""
    rest, out = zlib.crc32(text.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        out = DIGITS[digit] + out
    return out


def _counts(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= LEAST_VALUE
    if kind == "access":
        return len(match[0]) >= LEAST_ACCESS
    return checksum(match[2]) == match[3]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for keyword in keywords:
            found.add_word(keyword, (kind, len(keyword)))
    found.make_automaton()
    return found


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, by start and then kind; places count characters."""
    folded = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
    spans, after = [], dict.fromkeys(PATTERNS, 0)
    for last, (kind, length) in _automaton().iter(folded):
        start = last - length + 1
        if start >= after[kind] and (match := PATTERNS[kind].match(text, start)):
            after[kind] = match.end()
            if _counts(kind, match):
                spans.append((start, match.end(), kind))
    seen = 0
    for probe in re.finditer("[0-9a-f]", text[LEAST_HEX - 1::LEAST_HEX]):
        place = probe.start() * LEAST_HEX + LEAST_HEX - 1
        if place >= seen:
            seen = HEX.match(text, place).end()
            start = place
            while start and text[start - 1] in "0123456789abcdef":
                start -= 1
            if seen - start >= LEAST_HEX:
                spans.append((start, seen, "hex"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each secret, or run of overlapping ones, replaced by ``[kind]``."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(docs: DataFrame, redact: bool = False) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) by start and then kind.

    Places count characters, end exclusive.  NULL and empty texts have none.  With
    ``redact`` the text is returned with each secret replaced by its kind in brackets.
    An input column named ``secrets`` is replaced; all others are kept.
    """
    docs = docs.drop("secrets")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in few_texts(batches):
            texts, found = batch["text"].to_pylist(), []
            for i, text in enumerate(texts):
                spans = secret_spans(text) if text else []
                if redact and spans:
                    texts[i] = redacted(text, spans)
                found.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
            names = batch.schema.names
            columns = [pa.array(texts, pa.string()) if n == "text" and redact else c
                       for n, c in zip(names, batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], [*names, "secrets"])

    schema = docs.limit(0).withColumn("secrets", F.lit(None).cast("array<struct<kind:string,start:int,end:int>>")).schema
    return docs.mapInArrow(scan, schema)


def _listed(secrets: str) -> str:
    return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = "filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))"
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(_listed(base)), 256).alias("base_sha256"),
                        F.expr(_listed("secrets")).alias("spans"))
