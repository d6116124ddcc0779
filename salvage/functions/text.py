"""Text helpers shared by every job: white-space trim, control characters, literals."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from salvage.functions.bind import let

# Characters that Python's str.strip() treats as white space.
WS_CLASS = r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_ws(c: Column) -> Column:
    """Trim white space at both ends (tabs and line breaks too, unlike ``trim``)."""
    return F.btrim(c, F.lit(WHITE_SPACE))  # looks at the ends only; a pattern would be tried at every character


def norm_type(c: Column) -> Column:
    """Error type trimmed and upper-cased, null as empty text."""
    return F.upper(strip_ws(F.coalesce(c, F.lit(""))))


def upper_type(c: Column) -> Column:
    """Error type upper-cased but not trimmed, null as empty text."""
    return F.upper(F.coalesce(c, F.lit("")))


def lower_msg(c: Column) -> Column:
    """Error message trimmed and lower-cased, null as empty text."""
    return F.lower(strip_ws(F.coalesce(c, F.lit(""))))


def contains_any(c: Column, phrases) -> Column:
    """True when the text contains one of the literal phrases."""
    out = F.lit(False)
    for p in phrases:
        out = out | (F.instr(c, p) > 0)
    return out


def ts_lit(dt: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    iso = dt.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.to_timestamp(F.lit(iso), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")


def utc_iso(ts: Column) -> Column:
    """An instant as UTC ISO text ending in Z, six fraction digits unless they are all zero.

    Needs the session time zone to be UTC (see ``salvage.session``).
    """
    def body(t):
        base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
        frac = F.date_format(t, "SSSSSS")
        return F.when(t.isNull(), F.lit(None)).otherwise(
            F.concat(base, F.when(frac == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac)), F.lit("Z"))
        )

    return let(ts, body)


def remove_controls(c: Column, keep_tab_lf_cr: bool) -> Column:
    """Drop characters below U+0020; optionally keep tab, LF and CR."""
    pattern = r"[\x00-\x08\x0b\x0c\x0e-\x1f]" if keep_tab_lf_cr else r"[\x00-\x1f]"
    return F.regexp_replace(c, pattern, "")
