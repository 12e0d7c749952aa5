"""Cart-event payloads: decoding, parsing and encoding.

A cart event travels as a UTF-8 JSON object with five string fields and, for
most senders, a ``sent_at`` send time.  Parsing is done by Spark's JSON reader
(``from_json``) with a declared schema, so only the fields a query uses are
materialised and the work stays in the JVM.

Reading rules, shared by every cart query:

* bytes that are not valid UTF-8 become U+FFFD;
* the body must be one JSON object; empty, cut-off or non-object bodies give
  all fields NULL (bare ``NaN``/``Infinity`` tokens are accepted);
* keys match exactly; a string value is kept as is, a number as its JSON
  text, ``null`` or a missing key gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions.parsing import iso_utc_timestamp

# The five answer fields of a cart event, in payload order.
EVENT_FIELDS = ("purchase_frequency", "browsing_frequency", "cart_completion",
                "abandonment_reason", "satisfaction")
SENT_AT_FIELD = "sent_at"

# Declared payload schema: the five answers plus the optional send time.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in EVENT_FIELDS + (SENT_AT_FIELD,)])

_PARSE_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# What a JSON number may look like, bare NaN and infinities included.
_NUMBER = r"[-+]?(?:[0-9][0-9.eE+-]*|NaN|Infinity|INF)"


def decode_body(body: Column | str = "body") -> Column:
    """Binary message body -> text; invalid UTF-8 bytes become U+FFFD."""
    body = F.col(body) if isinstance(body, str) else body
    return F.make_valid_utf8(body.cast("string"))


def read_objects(text: Column) -> Column:
    """What event text holds: a valid payload's object and an end mark, as two elements.

    The mark follows the text inside brackets.  It is a digest of the text, so the
    text cannot hold it and close the brackets itself.
    """
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{SENT_AT_FIELD}":"'), F.md5(text), F.lit('"}]'))
    return F.from_json(listed, T.ArrayType(PAYLOAD_SCHEMA), _PARSE_OPTIONS)


def _top_level_numbers(text: Column) -> Column:
    """An object's text without braces, strings and nested values: the payload's keys and its numbers are left."""
    keys = "|".join(PAYLOAD_SCHEMA.fieldNames())
    no_escapes = F.regexp_replace(text, r"\\.", "_")
    no_strings = F.regexp_replace(no_escapes, rf'("(?:{keys})"\s*+:)|"[^"]*+"', "$1")
    inside = F.regexp_replace(no_strings, r"^\s*\{|\}\s*$", "")
    # each round removes the innermost brackets; the JSON reader allows a depth of 1,000
    depth = F.least(F.length(F.regexp_replace(inside, r"[^\[{]", "")), F.lit(1000))
    rounds = F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(rounds, inside, lambda left, _: F.regexp_replace(left, r"[\[{][^\[\]{}]*+[\]}]", ""))


def parse_payload(text: Column, objects: Column | None = None) -> Column:
    """Parses event text into a struct of the payload fields plus ``parsed``.

    ``parsed`` is true only when the text is one JSON object.  When it is not,
    every field is NULL.  ``objects`` is the text's :func:`read_objects`, where
    the caller has it as a column already.
    """
    objects = read_objects(text) if objects is None else objects
    raw = F.get(objects, F.lit(0))
    marked = F.get(objects, F.lit(1)).getField(SENT_AT_FIELD) == F.md5(text)
    parsed = F.coalesce((F.size(objects) == 2) & raw.isNotNull() & marked, F.lit(False))
    fields = []
    for name in PAYLOAD_SCHEMA.fieldNames():
        value = raw.getField(name)
        # the reader rewrites numbers (4.50 becomes 4.5), so their own text is taken from the message
        token = F.regexp_extract(_top_level_numbers(text), rf'(?s)^.*"{name}"\s*:\s*([^\s,]*)', 1)
        number = F.when(token.rlike(f"^{_NUMBER}$"), token).otherwise(value)
        fields.append(F.when(parsed, F.when(value.rlike(f'^"?{_NUMBER}"?$'), number).otherwise(value)).alias(name))
    return F.struct(*fields, parsed.alias("parsed"))


def with_payload(df, body_col: str = "body", keep_text: bool = False):
    """Adds the payload fields, ``sent_at`` (timestamp) and ``parsed``.

    The original ``sent_at`` text is replaced by its UTC instant (NULL when
    absent or unreadable).
    """
    text = decode_body(body_col)
    out = df.withColumn("_payload", parse_payload(text))
    if keep_text:
        out = out.withColumn("body_text", text)
    cols = [F.col("_payload").getField(f).alias(f) for f in EVENT_FIELDS]
    cols.append(iso_utc_timestamp(F.col("_payload").getField(SENT_AT_FIELD)).alias("sent_at"))
    cols.append(F.col("_payload").getField("parsed").alias("parsed"))
    return out.select(*[c for c in df.columns], *(["body_text"] if keep_text else []), *cols)


def abandonment_reason(body: Column | str = "body") -> Column:
    """The ``abandonment_reason`` field of a message body, as text or NULL."""
    return parse_payload(decode_body(body)).getField("abandonment_reason")


def encode_event(purchase_frequency: Column, browsing_frequency: Column, cart_completion: Column,
                 abandonment_reason_col: Column, satisfaction: Column) -> Column:
    """Five answer columns -> compact JSON text with the keys in payload order.

    NULL values are written as JSON ``null`` (never omitted, never NaN);
    non-ASCII text is written as itself.
    """
    return F.to_json(
        F.struct(purchase_frequency.alias("purchase_frequency"),
                 browsing_frequency.alias("browsing_frequency"),
                 cart_completion.alias("cart_completion"),
                 abandonment_reason_col.alias("abandonment_reason"),
                 satisfaction.alias("satisfaction")),
        {"ignoreNullFields": "false"})
