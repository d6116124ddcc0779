"""ISO-8601 timestamp, date, date-time and time cleaners as built-in Column expressions.

Every function assumes a UTC session time zone (``salvage.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salvage.functions.bind import let
from salvage.functions.text import strip_ws, utc_iso

# Date (extended, basic or week form), optional T/space and time, fraction, offset.
_TS_RE = (
    r"^([0-9]{4})(?:-([0-9]{2})-([0-9]{2})|([0-9]{2})([0-9]{2})|-?W([0-9]{2})(?:-?([1-7]))?)"
    r"(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]+))?)?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def parse_timestamp(raw: Column) -> Column:
    """ISO-8601 text to an instant; no zone means UTC; invalid dates, bare years and words give null."""
    return let(strip_ws(raw), _parse_stripped)


def _parse_stripped(s: Column) -> Column:
    # All groups are read in one go: none of them can hold the bar between them.
    groups = F.split(F.regexp_replace(s, _TS_RE, "|".join(f"${i}" for i in range(1, 13))), r"\|")
    return let(F.when(s.rlike(_TS_RE), groups), _parse_groups)


def _parse_groups(groups: Column) -> Column:
    """Assemble the instant from the list of the pattern's groups, null for other text."""
    g = {f"g{i}": groups[i - 1] for i in range(1, 13)}
    year = g["g1"]
    month = F.when(g["g2"] != "", g["g2"]).otherwise(g["g4"])
    day = F.when(g["g3"] != "", g["g3"]).otherwise(g["g5"])
    week, wday = g["g6"], g["g7"]
    hour, minute, second, frac, zone = g["g8"], g["g9"], g["g10"], g["g11"], g["g12"]
    has_time = hour != ""
    # A numeric offset needs a time of day; a bare trailing Z is UTC.
    zone_ok = (zone == "") | (zone == "Z") | has_time

    def week_date(year: Column, week: Column) -> Column:
        jan4 = F.make_date(year, F.lit(1), F.lit(4))
        day_of_week = F.when(wday != "", wday.try_cast("int")).otherwise(F.lit(1))
        return let(F.date_add(F.date_sub(jan4, F.weekday(jan4)), (week - 1) * 7 + day_of_week - 1), lambda wd: F.when(
            (week >= 1) & (F.weekofyear(wd) == week), F.date_format(wd, "yyyy-MM-dd")))

    # Casting an empty text costs more than all the rest, so weeks are only read where there is one.
    date_text = F.when(week != "", week_date(year.try_cast("int"), week.try_cast("int"))).otherwise(F.concat_ws("-", year, month, day))
    zone_digits = F.regexp_replace(zone, ":", "")
    off_min = F.when(F.length(zone_digits) == 5, F.substring(zone_digits, 4, 2)).otherwise(F.lit("00"))
    off = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(
        F.concat(F.substring(zone_digits, 1, 3), F.lit(":"), off_min)
    )
    text = F.concat(
        date_text, F.lit(" "),
        F.coalesce(F.nullif(hour, F.lit("")), F.lit("00")), F.lit(":"),
        F.coalesce(F.nullif(minute, F.lit("")), F.lit("00")), F.lit(":"),
        F.coalesce(F.nullif(second, F.lit("")), F.lit("00")), F.lit("."),
        F.rpad(F.substring(frac, 1, 6), 6, "0"), off,
    )
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(groups.isNotNull() & zone_ok & (year.try_cast("int") >= 1), parsed)


def clean_timestamp(raw: Column) -> Column:
    """ISO-8601 text normalised to UTC text ending in Z, else null."""
    return utc_iso(parse_timestamp(raw))


_YMD_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def parse_ymd(raw: Column) -> Column:
    """Strict year-month-day text (one or two digits for month and day) to a date."""
    def body(s):
        text = F.concat_ws(
            "-", F.regexp_extract(s, _YMD_RE, 1), F.lpad(F.regexp_extract(s, _YMD_RE, 2), 2, "0"),
            F.lpad(F.regexp_extract(s, _YMD_RE, 3), 2, "0"),
        )
        return F.when(s.rlike(_YMD_RE), F.try_to_date(text, "yyyy-MM-dd"))

    return let(strip_ws(raw), body)


def clean_date(raw: Column) -> Column:
    """Date text as a date, or the UTC date of a timestamp, else null."""
    return F.coalesce(parse_ymd(raw), F.to_date(parse_timestamp(raw)))


def clean_datetime(raw: Column) -> Column:
    """ISO-8601 text as a zone-less date-time; zoned values are shifted to UTC first."""
    return parse_timestamp(raw).cast("timestamp_ntz")


def datetime_text(raw: Column) -> Column:
    """The date-time of ``clean_datetime`` as ISO text without zone."""
    def body(ts):
        frac = F.date_format(ts, "SSSSSS")
        return F.when(ts.isNotNull(), F.concat(
            F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.when(frac == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac))
        ))

    return let(parse_timestamp(raw), body)


_TIME_RE = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?$"


def clean_time(raw: Column) -> Column:
    """Time-of-day text as HH:MM:SS, plus six fraction digits when the fraction is not zero."""
    def body(s):
        h, m, sec, frac = (F.regexp_extract(s, _TIME_RE, i) for i in (1, 2, 3, 4))
        ok = s.rlike(_TIME_RE) & (h.try_cast("int") < 24) & (m.try_cast("int") < 60) & (sec.try_cast("int") < 60)
        frac6 = F.rpad(frac, 6, "0")
        return F.when(ok, F.concat(
            F.lpad(h, 2, "0"), F.lit(":"), F.lpad(m, 2, "0"), F.lit(":"), F.lpad(sec, 2, "0"),
            F.when((frac == "") | (frac6 == "000000"), F.lit("")).otherwise(F.concat(F.lit("."), frac6)),
        ))

    return let(strip_ws(raw), body)


def ambiguous_time(raw: Column) -> Column:
    """True when the text has a run of letters other than t, z or utc (a word to be guessed at)."""
    tokens = F.regexp_extract_all(F.lower(strip_ws(raw)), F.lit("[a-z]+"), 0)
    return F.when(raw.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.exists(tokens, lambda t: ~t.isin("t", "z", "utc")), F.lit(False))
    )
