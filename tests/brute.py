"""Plain-Python restatements of the job rules, row by row, for brute-force comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq


class _Token(str):
    """A JSON number or constant kept as its source text."""


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def parse_body(body: bytes):
    """(fields, is_object) following the message reading rules."""
    text = body.decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_float=_Token, parse_int=_Token, parse_constant=_Token)
    except ValueError:
        return {}, False
    if not isinstance(obj, dict):
        return {}, False
    out = {}
    for k, v in obj.items():
        if v is None:
            out[k] = None
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        elif isinstance(v, str):
            out[k] = str(v)
        else:
            out[k] = json.dumps(v, separators=(",", ":"))
    return out, True


def reason(body: bytes):
    fields, ok = parse_body(body)
    return fields.get("abandonment_reason") if ok else None


_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|z|[+-]\d{2}:?\d{2})?$")


def iso_instant(text):
    if text is None:
        return None
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:7].ljust(6, "0")
    try:
        t = dt.datetime(y, mo, d, h, mi, s, int(frac))
    except ValueError:
        return None
    off = m.group(8)
    if off and off not in ("Z", "z"):
        sign = -1 if off[0] == "-" else 1
        digits = off[1:].replace(":", "")
        t -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return t


_NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def to_int(text):
    if text is None or not _NUMBER.match(text):
        return None
    d = float(text)
    if not (-2147483649 < d < 2147483648):
        return None
    return int(d)


def to_double(text):
    if text is None or not _NUMBER.match(text):
        return None
    return float(text)


def fold(text):
    if text is None:
        return None
    t = unicodedata.normalize("NFKC", text).strip()
    t = re.sub(r"\s+", " ", t).casefold()
    return t or None


def squeeze(text):
    return re.sub(r"\s+", " ", text.strip())


def canonical(text, labels):
    if text is None:
        return None
    key = squeeze(text).lower()
    for label in labels:
        if key == label.lower():
            return label
    return None


def utc(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def count(values) -> Counter:
    return Counter(values)


def group_by(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def isfinite(x) -> bool:
    return x is not None and not math.isnan(x) and not math.isinf(x)
