"""Text cleaning, splitting, parsing and hashing."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NIL = "Nil"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str, case: str | None = None) -> Column:
    """Trim, then optionally lower- or upper-case."""
    out = F.trim(_col(c))
    if case == "lower":
        return F.lower(out)
    if case == "upper":
        return F.upper(out)
    if case is None:
        return out
    raise ValueError(f"case must be 'lower', 'upper' or None, not {case!r}")


def split_token(c: Column | str, sep: str, i: int) -> Column:
    """The i-th token (from 0) of ``c`` split on the literal ``sep``; NULL when missing."""
    return F.get(F.split(_col(c), re.escape(sep)), i)


def after_first(c: Column | str, sep: str) -> Column:
    """Text after the first ``sep``; NULL when ``sep`` does not occur."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, pos + len(sep), F.length(c)))


def place_label_city(c: Column | str) -> Column:
    """City part of a 'CITY, ST note' label: text before the first comma, trimmed, lower-cased."""
    return F.lower(F.trim(split_token(c, ",", 0)))


def place_label_state(c: Column | str) -> Column:
    """State part of a 'CITY, ST note' label: first word after the first comma, upper-cased, else 'Nil'."""
    second = F.trim(split_token(c, ",", 1))
    first_word = F.get(F.split(second, " "), 0)
    return F.coalesce(F.when(first_word != "", F.upper(first_word)), F.lit(NIL))


def address_field(c: Column | str, key: str = "city", strict: bool = False) -> Column:
    """Value of ``key`` in an address dictionary written as text, else 'Nil'.

    The text is read as a dictionary whose keys and values use single or double
    quotes; bare ``None``, ``True`` and ``False`` are read too. The value is trimmed and lower-cased. ``strict`` keeps only values
    made of letters, digits, underscores and spaces.
    """
    words = [("None", "null"), ("True", "true"), ("False", "false")]
    text = reduce(lambda t, w: F.regexp_replace(t, rf"(: *){w[0]}(?= *[,}}])", f"$1{w[1]}"), words, _col(c))
    parsed = F.from_json(text, "map<string,string>", {"allowSingleQuotes": "true"})
    value = F.lower(F.trim(F.try_element_at(parsed, F.lit(key))))
    if strict:
        value = F.when(value.rlike(r"(?U)^[\w ]+$"), value)
    return F.coalesce(value, F.lit(NIL))


def coordinate_text(lat: Column | str, lon: Column | str) -> Column:
    """'lat,lon' from two text or number columns."""
    return F.concat(_col(lat).cast("string"), F.lit(","), _col(lon).cast("string"))


def play_key_hash(session: Column | str, start_time: Column | str) -> Column:
    """md5 hex of the session id followed directly by the start time 'yyyy-MM-dd HH:mm:ss'.

    NULL when either part is NULL.
    """
    return F.md5(F.concat(_col(session).cast("string"), F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss")))


def try_long(c: Column | str) -> Column:
    """Text or number to a whole number toward zero; unreadable values give NULL."""
    return _to_whole(c, "long")


def try_int(c: Column | str) -> Column:
    """Text or number to an int toward zero; unreadable values give NULL."""
    return _to_whole(c, "int")


def _to_whole(c: Column | str, kind: str) -> Column:
    as_double = _col(c).try_cast("double")
    finite = F.when(~F.isnan(as_double) & (F.abs(as_double) < F.lit(9.2e18)), as_double)
    return F.when(finite >= 0, F.floor(finite)).otherwise(F.ceil(finite)).try_cast(kind)
