"""Column expressions for text cleaning and lenient parsing.

Everything here returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts counted by the completeness profile: exact, case-sensitive, untrimmed.
COMPLETENESS_PLACEHOLDERS = ("N/A", "unknown", "TBD", "none", "-")

# Placeholder texts of the column profile and of the placeholder check, compared after
# lower-casing: n/a, unknown, tbd, none, null, na, not available, hyphen, en dash,
# em dash, full stop, ellipsis of three full stops, empty.
PLACEHOLDERS = ("n/a", "unknown", "tbd", "none", "null", "na", "not available",
                "-", "–", "—", ".", "...", "empty")

# Extra currency placeholders used by the order checks.
CURRENCY_EXTRA_PLACEHOLDERS = ("pending", "xxx")

# Birthday texts that stand for a missing date (exact, case-sensitive).
BIRTHDAY_PLACEHOLDERS = ("", "N/A", "n/a", "NA", "null", "NULL", "None", "unknown",
                         "Unknown", "0000-00-00")

# Date formats tried, in this order, when text is read as a date.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy", "dd-MMM-yyyy")

# The shape of text each date format can parse.  Checking it first keeps the date parser
# (which throws internally on a mismatch) away from the many values that cannot match.
DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "dd-MMM-yyyy": r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z",
}

# City abbreviations expanded when a city is read from an address (exact, case-sensitive).
CITY_ALIASES = {"NYC": "New York", "LA": "Los Angeles"}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(c: str | Column, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """The date that the whole text spells in the first matching format, else NULL.

    Bare digits (``'19900101'``) and impossible dates (``'1990-02-30'``) give NULL.
    """
    text = col_of(c)
    return F.coalesce(*[
        F.when(text.rlike(DATE_SHAPES[fmt]), F.try_to_date(text, fmt)) if fmt in DATE_SHAPES
        else F.try_to_date(text, fmt) for fmt in formats])


def is_iso_date_text(c: str | Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and names a real date."""
    text = col_of(c)
    return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(
        text, "yyyy-MM-dd").isNotNull()


def parse_price(c: str | Column, strict: bool = False) -> Column:
    """Price text to DECIMAL(10,2): drop every ``$`` and surrounding spaces, then accept
    only an optional minus, digits and at most two decimals; anything else is NULL.

    With ``strict`` a malformed (non-NULL) price fails the query instead.
    """
    cleaned = F.trim(F.regexp_replace(col_of(c), r"\$", ""))
    well_formed = cleaned.rlike(r"^-?[0-9]+(\.[0-9]{0,2})?\z")
    if strict:
        return F.when(cleaned.isNull(), F.lit(None).cast("decimal(10,2)")).when(
            well_formed, cleaned.cast("decimal(10,2)")).otherwise(
            F.raise_error(F.concat(F.lit("malformed price: "), cleaned)).cast("decimal(10,2)"))
    return F.when(well_formed, cleaned.try_cast("decimal(10,2)"))


def extract_city(address: str | Column,
                 aliases: Mapping[str, str] = CITY_ALIASES) -> Column:
    """The trimmed second comma-separated field of an address, abbreviations expanded.

    NULL when the address is NULL, has no comma, or the field is empty after trimming.
    """
    field = F.nullif(F.trim(F.split_part(col_of(address), F.lit(","), F.lit(2))), F.lit(""))
    expr = field
    for short, full in aliases.items():
        expr = F.when(field == F.lit(short), F.lit(full)).otherwise(expr)
    return expr


def digits_only(c: str | Column) -> Column:
    """The text with every character other than 0-9 removed."""
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def is_one_repeated_digit(digits: Column, min_len: int = 5) -> Column:
    """At least ``min_len`` digits, all the same (no regex back-references needed)."""
    return (F.length(digits) >= min_len) & (
        digits == F.repeat(F.substring(digits, 1, 1), F.length(digits)))


def is_placeholder(c: str | Column, values: Iterable[str] = PLACEHOLDERS,
                   trim: bool = True, lower: bool = True,
                   extra: Iterable[str] = ()) -> Column:
    """Whether the (optionally trimmed and lower-cased) text is a placeholder value.

    ``extra`` values are compared without lower-casing.
    """
    text = col_of(c)
    norm = F.trim(text) if trim else text
    norm = F.lower(norm) if lower else norm
    test = norm.isin(list(values))
    extra = list(extra)
    if extra:
        test = test | norm.isin(extra)
    return test


def name_like(name: str, sql_pattern: str) -> bool:
    """SQL ``ILIKE`` of a column *name* (``%`` any run, ``_`` any one character)."""
    import re

    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
                 for ch in sql_pattern.lower())
    return re.fullmatch(rx, name.lower(), flags=re.DOTALL) is not None


def stable_key(*cols: str | Column) -> Column:
    """A text key fixed by the given values alone: the MD5 of a canonical encoding.

    Each value is written as ``N`` when NULL, else ``V<length>:<text>``, and the parts
    are joined by ``|``.  The length prefix keeps field boundaries unambiguous and NULL
    apart from empty text; the encoding is plain text, so any SQL engine can rebuild it.
    """
    parts = []
    for c in cols:
        text = col_of(c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("N"))
                     .otherwise(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"),
                                         text)))
    return F.md5(F.concat_ws("|", *parts))
