"""Text keys and tolerant parsing of delivered text cells.

Names are compared between tables ignoring case and trailing spaces, while grouping
keeps the text as stored. Parsers never raise: unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Join and comparison key: lower-cased, trailing spaces removed."""
    return F.lower(F.rtrim(_c(c)))


def upper_key(c: Column | str) -> Column:
    """Audience key: upper-cased, trailing spaces removed."""
    return F.upper(F.rtrim(_c(c)))


def strip_ws(c: Column | str) -> Column:
    """Leading and trailing white space removed, case kept."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


_SOURCE_TIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"


def parse_source_time(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` (or with ``T`` between date and time); NULL otherwise."""
    v = _c(c)
    part = [F.regexp_extract(v, _SOURCE_TIME, i) for i in range(1, 7)]
    ok = v.rlike(_SOURCE_TIME) & (part[5].cast("int") < 60)
    made = F.try_make_timestamp_ntz(*[p.cast("int") for p in part[:5]], part[5].cast("decimal(8,6)"))
    return F.when(ok, made)


def is_source_time(c: Column | str) -> Column:
    """True when :func:`parse_source_time` reads the value."""
    return parse_source_time(c).isNotNull()


_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
_DMY_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
_SERIAL = r"^\d{1,7}$"
_TIME = r"^(\d{2}):(\d{2})(:(\d{2}))?$"
# Day 0 of spreadsheet date serials, and the serial of 9999-12-31 (largest date).
SERIAL_EPOCH = "1899-12-30"
MAX_SERIAL = 2958465


def parse_sheet_date(c: Column | str, trimmed: bool = False) -> Column:
    """Read a trimmed date cell as ``yyyy-MM-dd``, ``dd/MM/yyyy`` or a day serial."""
    v = _c(c) if trimmed else strip_ws(c)
    iso = F.try_make_timestamp_ntz(
        F.regexp_extract(v, _ISO_DATE, 1).cast("int"), F.regexp_extract(v, _ISO_DATE, 2).cast("int"),
        F.regexp_extract(v, _ISO_DATE, 3).cast("int"), F.lit(0), F.lit(0), F.lit(0))
    dmy = F.try_make_timestamp_ntz(
        F.regexp_extract(v, _DMY_DATE, 3).cast("int"), F.regexp_extract(v, _DMY_DATE, 2).cast("int"),
        F.regexp_extract(v, _DMY_DATE, 1).cast("int"), F.lit(0), F.lit(0), F.lit(0))
    serial = F.when(v.rlike(_SERIAL) & (v.cast("int") <= MAX_SERIAL),
                    F.date_add(F.lit(SERIAL_EPOCH).cast("date"), v.cast("int")).cast("timestamp_ntz"))
    return (F.when(v.rlike(_ISO_DATE), iso)
            .when(v.rlike(_DMY_DATE), dmy)
            .when(v.rlike(_SERIAL), serial)).cast("date")


def parse_sheet_time(c: Column | str, trimmed: bool = False) -> Column:
    """Read a trimmed time cell as ``HH:mm`` or ``HH:mm:ss``; seconds since midnight (int)."""
    v = _c(c) if trimmed else strip_ws(c)
    h = F.regexp_extract(v, _TIME, 1).cast("int")
    m = F.regexp_extract(v, _TIME, 2).cast("int")
    s = F.when(F.regexp_extract(v, _TIME, 4) == "", F.lit(0)).otherwise(
        F.regexp_extract(v, _TIME, 4).cast("int"))
    ok = v.rlike(_TIME) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


_DECIMAL = r"^(\d+\.?\d*|\.\d+)$"
#: What is left of a number in decimal(18,4) without leading zeros and trailing decimal zeros.
_FITS = r"^\d{0,14}(\.\d{0,4})?$"


def parse_decimal_cell(c: Column | str, trimmed: bool = False) -> Column:
    """Read a trimmed cell as a plain decimal number, exact in ``decimal(18,4)``."""
    v = _c(c) if trimmed else strip_ws(c)
    whole = F.regexp_replace(v, r"^0+", "")
    shortest = F.when(whole.contains("."), F.regexp_replace(whole, r"0+$", "")).otherwise(whole)
    return F.when(v.rlike(_DECIMAL) & shortest.rlike(_FITS), F.concat(F.lit("0"), shortest).cast("decimal(18,4)"))
