"""Column-level cleansing rules.

Each function maps Columns to a Column built only from Spark built-ins, so the
rules stay inside whole-stage code generation and can be combined freely in
one ``select``.  "Trim" always means removing leading and trailing spaces
(U+0020) only: tabs and no-break spaces are kept, as the source system does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Code tables of the CRM and ERP feeds.
MARITAL_STATUS = {"S": "Single", "M": "Married"}  # CRM, case-sensitive
CRM_GENDER = {"F": "Female", "M": "Male"}  # CRM, case-sensitive
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}  # upper-cased spellings
COUNTRY = {
    "Germany": ["GERMANY", "GE"],
    "United States": ["US", "USA", "UNITED STATES"],
    "Australia": ["AUSTRALIA"],
    "Canada": ["CANADA"],
    "France": ["FRANCE"],
    "United Kingdom": ["UNITED KINGDOM"],
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (only U+0020); NULL stays NULL."""
    return F.trim(_col(c))


def decode(
    c: Column | str,
    mapping: Mapping[str, str],
    fold_case: bool = False,
    default: str = NOT_AVAILABLE,
) -> Column:
    """Decode a code after trimming; optionally upper-case it first.

    Anything not in ``mapping`` (NULL included) becomes ``default``.  CRM
    customer codes are decoded case-sensitively (``s`` is unknown), product
    lines with ``fold_case=True``.
    """
    norm = trim_spaces(c)
    if fold_case:
        norm = F.upper(norm)
    out = None
    for code, label in mapping.items():
        out = F.when(norm == code, label) if out is None else out.when(norm == code, label)
    return out.otherwise(default)


def standardize(
    c: Column | str, spellings: Mapping[str, Sequence[str]], default: str = NOT_AVAILABLE
) -> Column:
    """Map several spellings to one label, ignoring case and outer spaces."""
    norm = F.upper(trim_spaces(c))
    out = None
    for label, values in spellings.items():
        cond = norm.isin(list(values))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default)


def category_id(c: Column | str) -> Column:
    """Characters 1-5 of a composite product key with '-' changed to '_'."""
    return F.replace(F.substring(_col(c), 1, 5), F.lit("-"), F.lit("_"))


def product_code(c: Column | str) -> Column:
    """The composite product key from character 7 on; empty when shorter."""
    return F.substr(_col(c), F.lit(7))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive, no trimming)."""
    col = _col(c)
    return F.when(col.startswith(prefix), F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def int_to_date(c: Column | str, strict: bool = True) -> Column:
    """Parse a ``yyyyMMdd`` integer into a date.

    NULL, 0 and values whose decimal text (sign included) is not 8 characters
    long give NULL.  An 8-character value that spells no real day (for
    example 20230230, or a negative number) raises in strict mode and gives
    NULL otherwise.  The value is split arithmetically, which avoids
    formatting and re-parsing text for every row.
    """
    col = _col(c)
    # Eight characters of decimal text: 8 digits, or a minus sign and 7 digits.
    shaped = col.between(10_000_000, 99_999_999) | col.between(-9_999_999, -1_000_000)
    year = F.floor(col / 10000).cast("int")
    month = (F.floor(col / 100) % 100).cast("int")
    day = (col % 100).cast("int")
    month_ok = (col > 0) & month.between(1, 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    real = F.when(month_ok, day.between(F.lit(1), last_day)).otherwise(F.lit(False))
    parsed = F.when(real, F.make_date(year, month, day))
    if strict:
        parsed = F.when(real, F.make_date(year, month, day)).otherwise(
            F.raise_error(
                F.concat(F.lit("not a calendar date: "), col.cast("string"))
            ).cast("date")
        )
    return F.when(shaped, parsed)


def null_after(c: Column | str, as_of: dt.date) -> Column:
    """NULL for dates after ``as_of``; ``as_of`` itself and old dates stay."""
    col = _col(c)
    return F.when(col <= F.lit(as_of), col)


def fill(c: Column | str, value) -> Column:
    """Replace NULL by ``value``."""
    return F.coalesce(_col(c), F.lit(value))


def repair_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """A NULL or non-positive amount becomes quantity x |price|; others stay.

    Reads the raw price, so it must be evaluated in the same projection as
    :func:`repair_price`.
    """
    amount, qty, price = _col(amount), _col(qty), _col(price)
    return F.when(amount > 0, amount).otherwise(qty * F.abs(price))


def repair_price(
    amount: Column | str, qty: Column | str, price: Column | str, strict: bool = True
) -> Column:
    """A non-zero price becomes |price|; NULL or zero becomes |amount| / qty.

    The division truncates toward zero and reads the raw amount.  A NULL
    amount gives NULL.  A NULL or zero quantity with a non-NULL amount raises
    in strict mode and gives NULL otherwise.
    """
    amount, qty, price = _col(amount), _col(qty), _col(price)
    divisor = F.nullif(qty, F.lit(0))
    # Integer operands below 2**31 divide exactly enough in double that the
    # cast truncates toward zero like integer division.
    derived = (F.abs(amount.cast("long")) / divisor).cast("long")
    if strict:
        derived = F.when(
            amount.isNotNull() & divisor.isNull(),
            F.raise_error(F.lit("division by zero while deriving a price")).cast("long"),
        ).otherwise(derived)
    return F.when(price != 0, F.abs(price)).otherwise(derived).cast("int")


def prefer(primary: Column | str, fallback: Column | str, unknown: str = NOT_AVAILABLE) -> Column:
    """``primary`` unless it is ``unknown``; else ``fallback``; else ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))
