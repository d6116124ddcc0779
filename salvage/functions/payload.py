"""Column helpers over a payload held as an ordered ``map<string, variant>``.

A key that is absent reads as SQL null; a JSON null reads as a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD = "payload"
RAW_TEXTS = "payload_texts"


def get(key, m: str = PAYLOAD) -> Column:
    k = key if isinstance(key, Column) else F.lit(key)
    return F.try_element_at(F.col(m), k)


def raw_text(key) -> Column:
    """Compact JSON text of a top-level value as the message wrote it (key order kept)."""
    k = key if isinstance(key, Column) else F.lit(key)
    return F.try_element_at(F.col(RAW_TEXTS), k)


def is_str(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def text(v: Column) -> Column:
    return v.cast("string")


def is_null(v: Column) -> Column:
    """Absent or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def blank(v: Column) -> Column:
    """Absent, JSON null or the empty string."""
    return is_null(v) | (is_str(v) & (text(v) == ""))


def vstr(c) -> Column:
    c = c if isinstance(c, Column) else F.lit(c)
    return c.cast("string").cast("variant")


def vnull() -> Column:
    return F.parse_json(F.lit("null"))


def vempty_array() -> Column:
    return F.parse_json(F.lit("[]"))


def compact(v: Column, key=None) -> Column:
    """Compact JSON text of a value, preferring the message's own key order when known."""
    j = F.to_json(v)
    if key is None:
        return j
    return F.coalesce(F.when(raw_text(key).isNotNull() & (F.to_json(F.parse_json(raw_text(key))) == j), raw_text(key)), j)


def payload_variant(m: Column) -> Column:
    """The whole payload as one variant (keys sorted), for hashing."""
    return F.parse_json(F.to_json(m))
