"""Column expressions used by the jobs; all but ``fold_text`` are JVM built-ins."""

from shopsight.functions.events import (EVENT_FIELDS, PAYLOAD_SCHEMA, abandonment_reason,
                                        decode_body, encode_event, parse_payload, with_payload)
from shopsight.functions.parsing import (iso_utc_timestamp, leading_date, normalize_code,
                                         strict_utc_timestamp, to_double, to_finite_double, to_int,
                                         trim_spaces, utc_timestamp)
from shopsight.functions.scores import (canonical_label, delivery_status, ordinal_score,
                                        reorder_flag, squeeze_spaces)
from shopsight.functions.text import fold_text
from shopsight.functions.timeparts import (month_start, utc_date, utc_hour_end, utc_hour_start,
                                           utc_month)

__all__ = [
    "EVENT_FIELDS", "PAYLOAD_SCHEMA", "abandonment_reason", "decode_body", "encode_event",
    "parse_payload", "with_payload", "iso_utc_timestamp", "leading_date", "normalize_code",
    "strict_utc_timestamp", "to_double", "to_finite_double", "to_int", "trim_spaces",
    "utc_timestamp", "canonical_label", "delivery_status", "ordinal_score", "reorder_flag",
    "squeeze_spaces", "fold_text", "month_start", "utc_date", "utc_hour_end", "utc_hour_start",
    "utc_month",
]
