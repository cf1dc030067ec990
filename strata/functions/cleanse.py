"""Column -> Column cleansing expressions.

Each function returns a built-in Spark expression, so rules stay inside
whole-stage code generation and can be combined in one ``select``.  The
semantics follow the warehouse's SQL rules exactly: ``trim`` removes U+0020
only, comparisons are case-sensitive unless a rule upper-cases first, a NULL
condition falls through to the next branch, and integer division truncates
toward zero.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing spaces (U+0020 only; tabs are kept)."""
    return F.trim(_c(c))


def is_padded(c: ColumnOrName) -> Column:
    """TRUE when the value has a leading or trailing space; NULL for NULL."""
    return _c(c) != F.trim(_c(c))


def is_blank(c: ColumnOrName) -> Column:
    """TRUE when the value is empty after trimming; NULL for NULL."""
    return F.trim(_c(c)) == F.lit("")


def _labels(mapping: Mapping[str, str]) -> dict[str, list[str]]:
    grouped: dict[str, list[str]] = {}
    for code, label in mapping.items():
        grouped.setdefault(label, []).append(code)
    return grouped


def map_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Trim, upper-case and map codes to labels (many to one).

    Codes not in ``mapping``, and NULL, give ``default``.
    """
    key = F.upper(F.trim(_c(c)))
    expr = None
    for label, codes in _labels(mapping).items():
        cond = key == F.lit(codes[0]) if len(codes) == 1 else key.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def map_aliases(c: ColumnOrName, mapping: Mapping[str, str], blank: str = "n/a") -> Column:
    """Map trimmed aliases case-sensitively; blank or NULL gives ``blank``.

    Any other value passes through unchanged: untrimmed and in its own case.
    """
    col = _c(c)
    key = F.trim(col)
    expr = None
    for label, codes in _labels(mapping).items():
        cond = key == F.lit(codes[0]) if len(codes) == 1 else key.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    is_empty = (key == F.lit("")) | col.isNull()
    expr = F.when(is_empty, F.lit(blank)) if expr is None else expr.when(is_empty, F.lit(blank))
    return expr.otherwise(col)


def fill_default(c: ColumnOrName, value) -> Column:
    """Replace NULL only; every other value (negatives included) stays."""
    return F.coalesce(_c(c), F.lit(value))


def split_key_head(c: ColumnOrName, head_len: int = 5) -> Column:
    """Characters 1..head_len of a composite key with every '-' read as '_'."""
    return F.replace(F.substring(_c(c), 1, head_len), F.lit("-"), F.lit("_"))


def split_key_tail(c: ColumnOrName, tail_start: int = 7) -> Column:
    """The composite key from character ``tail_start`` on (empty when shorter)."""
    return F.substr(_c(c), F.lit(tail_start))


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive) if present."""
    col = _c(c)
    return F.when(col.startswith(prefix), F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def strip_delimiter(c: ColumnOrName, delimiter: str) -> Column:
    """Remove every occurrence of ``delimiter``."""
    return F.replace(_c(c), F.lit(delimiter), F.lit(""))


def parse_int_date(c: ColumnOrName, strict: bool = True) -> Column:
    """``yyyymmdd`` integer to date.

    NULL when the value is NULL, 0, or its decimal text is not 8 characters.
    An 8-character value that is no real date fails the query when ``strict``
    (ANSI ``make_date``/``to_date``), and gives NULL otherwise.  Positive values
    are split arithmetically (no string formatting or pattern parsing per row);
    a negative 8-character value can be no date and goes through ``to_date``.
    """
    col = _c(c)
    eight_chars = col.between(10_000_000, 99_999_999) | col.between(-9_999_999, -1_000_000)
    if not strict:
        parsed = F.try_to_date(col.cast("string"), "yyyyMMdd")
        return F.when(eight_chars, parsed).otherwise(F.lit(None).cast("date"))
    year = F.call_function("div", col, F.lit(10_000)).cast("int")
    month = (F.call_function("div", col, F.lit(100)) % 100).cast("int")
    day = (col % 100).cast("int")
    return (
        F.when(~eight_chars | col.isNull(), F.lit(None).cast("date"))
        .when(col > 0, F.make_date(year, month, day))
        .otherwise(F.to_date(col.cast("string"), "yyyyMMdd"))
    )


def null_after(c: ColumnOrName, as_of: Column) -> Column:
    """NULL for dates whose midnight is later than ``as_of``; no lower bound."""
    col = _c(c)
    return F.when(col.cast("timestamp_ntz") > as_of, F.lit(None).cast("date")).otherwise(col)


def repair_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Amount rebuilt as ``qty * abs(price)`` when NULL, <= 0 or inconsistent.

    Reads raw values only.  With a NULL quantity or price the comparison is
    NULL, so a positive amount is kept.
    """
    a, q, p = _c(amount), _c(qty), _c(price)
    expected = q * F.abs(p)
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)


def repair_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Price derived as raw ``amount / qty`` truncated toward zero when NULL or <= 0.

    NULL when the quantity is 0 or NULL, or the amount NULL.
    """
    a, q, p = _c(amount), _c(qty), _c(price)
    derived = F.call_function("div", a, F.nullif(q, F.lit(0))).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def prefer_source(master: ColumnOrName, fallback: ColumnOrName, unknown: str = "n/a") -> Column:
    """Master value unless it is ``unknown`` or NULL; then fallback; then ``unknown``."""
    m = _c(master)
    return F.when(m != F.lit(unknown), m).otherwise(F.coalesce(_c(fallback), F.lit(unknown)))


# Code tables of the cleaning rules: raw code (after trim and upper-case) -> label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other Sales"}
# Country aliases, matched on the trimmed value and case-sensitively.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Allowed label sets the domain checks enforce.
GENDER_LABELS = ("Female", "Male", "n/a")
MARITAL_LABELS = ("Single", "Married", "n/a")
PRODUCT_LINE_LABELS = ("Mountain", "Road", "Touring", "Other Sales", "n/a")
COUNTRY_LABELS = ("Germany", "United States", "n/a")
