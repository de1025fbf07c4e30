"""Column cleansing expressions.

Every function here maps a Column to a Column using built-in Spark
expressions only, so each stays inside whole-stage code generation and runs
on executors over whole columns. They are the typed counterparts of the
messy text typed into the landing sheets: whitespace stripping, e-mail
canonicalisation, title casing, money and date parsing and digit checks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() understands it: the Unicode White_Space
# characters plus the information separators U+001C..U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Maximal runs of letters and of non-letters, for title casing.
LETTER_RUNS = r"\p{L}+|\P{L}+"
# One or more ASCII digits and nothing else (\z, because $ also accepts a
# trailing newline).
ALL_DIGITS = r"\A[0-9]+\z"
# What is left of a money value after deleting all but digits and dots.
AMOUNT_SHAPE = r"\A(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# Year-first (groups 1-4) or day-first (groups 5-8) dates, the same
# separator twice, rewritten to year-month-day by DATE_AS_ISO.
DATE_SHAPE = (
    r"\A(?:([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"
    r"|([0-9]{1,2})([-/])([0-9]{1,2})\6([0-9]{4}))\z"
)
DATE_AS_ISO = "$1$8-$3$7-$4$5"

DEFAULT_SIGNUP_DATE = _dt.date(2026, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def normalize_email(c: Column | str) -> Column:
    """NULL to '', stripped and lower-cased. Never NULL."""
    return F.lower(strip_text(F.coalesce(_col(c), F.lit(""))))


def stripped_or_empty(c: Column | str) -> Column:
    """A natural-key text: stripped, with NULL treated as ''."""
    return strip_text(F.coalesce(_col(c), F.lit("")))


def title_case(c: Column | str) -> Column:
    """Strip, then capitalise the first letter of every run of letters.

    Non-letters are kept and each one ends a run, so 'mente-cuerpo' gives
    'Mente-Cuerpo' and '3d fit' gives '3D Fit'. NULL stays NULL.
    """
    runs = F.regexp_extract_all(strip_text(c), F.lit(LETTER_RUNS), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"\A\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def amount_digits(c: Column | str) -> Column:
    """The digits-and-dots text of a money value, or NULL when unparsable."""
    kept = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(kept.rlike(AMOUNT_SHAPE), kept)


def parse_amount(c: Column | str) -> Column:
    """Unrounded amount as a double: signs, letters and commas are lost."""
    return amount_digits(c).cast("double")


def amount_stored(c: Column | str) -> Column:
    """The amount rounded half-up from its exact text to decimal(10,2).

    A value too large for decimal(10,2) fails the job (ANSI cast).
    """
    return amount_digits(c).cast("decimal(10,2)")


def signed_amount_stored(c: Column | str) -> Column:
    """Stored amount, negative when the stripped text starts with '-'."""
    stored = amount_stored(c)
    return F.when(strip_text(c).startswith("-"), -stored).otherwise(stored)


def parse_date(c: Column | str) -> Column:
    """Parse yyyy-M-d, d-M-yyyy, yyyy/M/d or d/M/yyyy into a date.

    NULL, '' and text containing 'mala' give NULL, as does anything else:
    month-first forms, time suffixes, two-digit years, mixed separators,
    year 0000 and impossible dates such as 31-02-2026.
    """
    raw = _col(c)
    s = strip_text(raw)
    iso = F.regexp_replace(s, DATE_SHAPE, DATE_AS_ISO)
    usable = (
        ~F.lower(raw).contains("mala") & s.rlike(DATE_SHAPE) & ~iso.startswith("0000-")
    )
    return F.when(usable, F.try_to_date(iso, "y-M-d"))


def date_or_default(c: Column | str, default: _dt.date = DEFAULT_SIGNUP_DATE) -> Column:
    """parse_date, with a fixed date where the parse gives NULL."""
    return F.coalesce(parse_date(c), F.lit(default))


def digits_or_null(c: Column | str) -> Column:
    """All-ASCII-digit text to int, anything else NULL; overflow fails the job."""
    raw = _col(c)
    return F.when(raw.rlike(ALL_DIGITS), raw.cast("int"))


def digits_or_zero(c: Column | str) -> Column:
    """digits_or_null with 0 as the fallback; never NULL."""
    return F.coalesce(digits_or_null(c), F.lit(0))


def lower_stripped(c: Column | str) -> Column:
    """Stripped and lower-cased text; NULL stays NULL."""
    return F.lower(strip_text(c))


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL; everything else is kept."""
    col = _col(c)
    return F.when(col != "", col)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))
