"""Repair rules for the raw invoice columns, each a function ``Column -> Column``.

Every rule is made of built-in Spark expressions only, so a projection of all
of them compiles into one code-generated stage and needs no shuffle.  The
``try_`` forms keep the rules total under ANSI mode: bad input becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_date(c: Column | str) -> Column:
    """Timestamp from ``M/d/yyyy H:m[:s]`` text, read as UTC.

    Only the first two space-separated tokens count; a third token such as
    ``PM`` is ignored.  Anything else (one token, two spaces, an impossible
    date or time, two-digit years, ISO text, NULL) gives NULL.  The text is
    parsed with an explicit ``+0000`` offset, so the result does not depend
    on the session time zone and has no daylight-saving gaps.
    """
    c = _col(c)
    first_two = F.substring_index(c, " ", 2)
    parsed = F.try_to_timestamp(F.concat(first_two, F.lit(" +0000")), F.lit(P.INVOICE_DATE_FORMAT))
    return F.when(c.rlike(P.INVOICE_DATE_SHAPE), parsed)


def clean_invoice_no(c: Column | str) -> Column:
    """Drop the ``C`` of ``C`` plus exactly six digits, then trim outer spaces.

    The match runs before trimming, so ``" C536379"`` keeps its ``C``.  A
    value that is already six digits comes out unchanged, so one anchored
    test lets most values skip the replacement.
    """
    c = _col(c)
    repaired = F.trim(F.regexp_replace(c, P.CANCEL_PREFIX_CAPTURE, "$1"))
    return F.when(c.rlike(P.SIX_DIGITS), c).otherwise(repaired)


def make_non_negative(c: Column | str) -> Column:
    """Negate values below zero; zero, NaN and NULL stay.

    For 32-bit integers the negation of the smallest value overflows and
    gives NULL rather than wrapping around to a negative number.
    """
    c = _col(c)
    return F.when(c < 0, F.try_multiply(c, F.lit(-1))).otherwise(c)


def truncate_code_suffix(c: Column | str) -> Column:
    """A code whose last two characters are letters keeps its first six."""
    c = _col(c)
    return F.when(c.rlike(P.ENDS_TWO_LETTERS), F.substring(c, 1, 6)).otherwise(c)


def uppercase_code_suffix(c: Column | str) -> Column:
    """Five digits and a lower-case letter at the end: first five characters
    plus that letter in upper case."""
    c = _col(c)
    fixed = F.concat(F.substring(c, 1, 5), F.upper(F.substring(c, -1, 1)))
    return F.when(c.rlike(P.ENDS_DIGITS_LOWER), fixed).otherwise(c)


def default_invalid_code(c: Column | str) -> Column:
    """A code not ending in five digits and an optional capital becomes
    ``00000``; NULL stays NULL."""
    c = _col(c)
    return F.when(~c.rlike(P.ENDS_VALID_CODE), F.lit(P.UNKNOWN_CODE)).otherwise(c)


def clean_stock_code(c: Column | str) -> Column:
    """The three stock-code steps in order, then trim outer spaces.

    A code that already is five digits and an optional capital passes all
    three steps and the trim unchanged, so one anchored test lets the bulk
    of the codes skip the three unanchored searches.
    """
    c = _col(c)
    repaired = F.trim(default_invalid_code(uppercase_code_suffix(truncate_code_suffix(c))))
    return F.when(c.rlike(P.VALID_CODE), c).otherwise(repaired)


def clean_customer_id(c: Column | str) -> Column:
    """Customer number as unpadded integer text; ``00000`` when unknown.

    The value is truncated toward zero.  NULL, NaN, values that truncate to
    zero and values outside the 32-bit range give ``00000``.
    """
    c = _col(c)
    as_int = c.try_cast("double").try_cast("int")
    return F.coalesce(F.nullif(as_int, F.lit(0)).cast("string"), F.lit(P.UNKNOWN_CUSTOMER))


def fill_placeholder(c: Column | str) -> Column:
    """NULL or exactly ``?`` becomes ``No Description``."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit(P.PLACEHOLDER)), F.lit(P.NO_DESCRIPTION))


def strip_quotes(c: Column | str) -> Column:
    """Delete every apostrophe and double quote; NULL stays NULL.

    Two literal replacements run on the UTF-8 bytes and are cheaper than a
    character translation on long descriptions.
    """
    out = _col(c)
    for quote in P.QUOTE_CHARS:
        out = F.replace(out, F.lit(quote), F.lit(""))
    return out


def clean_description(c: Column | str) -> Column:
    """Fill the placeholder first, then strip quotes; never trimmed.

    A quoted ``?`` therefore ends as a bare ``?``.
    """
    return strip_quotes(fill_placeholder(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
