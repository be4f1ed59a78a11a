"""Scalar column expressions for scraped text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Each takes and returns a ``Column``; null in gives null out unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around names: the characters Python's str.strip()
# removes (ASCII tab, newline, vertical tab, form feed, carriage return, the
# separators 0x1C-0x1F, space, and the Unicode spaces and line separators).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# The price pattern of product pages: digits, an optional dot, digits. It needs
# at least two digits and ignores thousands separators ('$ 1,299.00' -> '299.00').
PRICE_PATTERN = r"\d+\.?\d+"

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_STAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def col_(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def first_match(c: Column | str, pattern: str) -> Column:
    """First match of ``pattern`` in the text, null when there is none."""
    return F.regexp_substr(col_(c), F.lit(pattern))


def extract_price(c: Column | str, pattern: str = PRICE_PATTERN) -> Column:
    """The price number inside a price text, as text."""
    return first_match(c, pattern)


def normalize_name(c: Column | str) -> Column:
    """'__' to a space, lower-case, strip edge white space, then each space to '_'."""
    c = F.lower(F.replace(col_(c), F.lit("__"), F.lit(" ")))
    c = F.btrim(c, F.lit(WHITESPACE))
    return F.replace(c, F.lit(" "), F.lit("_"))


def normalize_color(c: Column | str) -> Column:
    """Spaces and '/' to '_', lower-case."""
    return F.lower(F.translate(col_(c), " /", "__"))


def normalize_fit(c: Column | str) -> Column:
    """Spaces to '_', lower-case."""
    return F.lower(F.translate(col_(c), " ", "_"))


def parse_price(c: Column | str) -> Column:
    """Price text to a double with '$' removed; null when it does not parse."""
    return F.replace(col_(c), F.lit("$"), F.lit("")).try_cast("double")


def size_number(c: Column | str) -> Column:
    """The first three digits directly followed by 'cm' (the model's height)."""
    return first_match(c, r"\d{3}(?=cm)").try_cast("int")


def size_model(c: Column | str) -> Column:
    """The first 'digits/digits' (waist/length), else null."""
    return first_match(c, r"\d+/\d+")


def parse_stamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to TIMESTAMP_NTZ; null for any other shape or
    an impossible date. Independent of the session time zone."""
    c = col_(c)
    spans = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    part = [F.substring(c, start, n).cast("int") for start, n in spans]
    # make_timestamp_ntz rolls a second of 60 over to the next minute; the
    # format allows 00-59 only
    return F.when(c.rlike(_STAMP_SHAPE) & (part[5] < 60),
                  F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4],
                                           part[5]))


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    c = col_(c)
    return F.coalesce((F.length(c) > 0) & (F.translate(c, "0123456789", "") == ""),
                      F.lit(False))


def split_code(c: Column | str) -> tuple[Column, Column]:
    """Article code to (style, colour): all but the last 3 characters, and the
    last 3 (a code of 3 characters or fewer has an empty style)."""
    c = col_(c)
    style = F.substring(c, F.lit(1), F.greatest(F.char_length(c) - 3, F.lit(0)))
    return style, F.right(c, F.lit(3))


def product_url(prefix: str, code: Column | str, suffix: str = ".html") -> Column:
    """Product page URL: prefix, the code as text, then '.html'."""
    return F.concat(F.lit(prefix), col_(code), F.lit(suffix))


def listing_url(base: Column | str, total: Column | str) -> Column:
    """The listing URL that requests every item on one page."""
    return F.concat(col_(base), F.lit("?page-size="), col_(total))


def contains_any(c: Column | str, markers: list[str]) -> Column:
    """True when the text contains any marker (case-sensitive); false for null."""
    c = col_(c)
    cond = F.lit(False)
    for m in markers:
        cond = cond | c.contains(m)
    return F.coalesce(cond, F.lit(False))


def has_text(c: Column | str) -> Column:
    """True when the text holds a character other than white space."""
    return F.coalesce(col_(c).rlike(r"(?U)\S"), F.lit(False))
