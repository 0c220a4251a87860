"""Column helpers for cleaning raw extract cells and handling money.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Cell values read as missing: the spreadsheet reader's default missing-value
# tokens plus 'NA' and 'Missing'. Compared exactly, before any trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
    "Missing",
)

# Leading or trailing white space of any kind: space, tab, no-break space.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _token_list(tokens: Iterable[str]) -> str:
    return "(" + ", ".join(_sql_string(t) for t in tokens) + ")"


def null_token(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The value, or null when it is exactly one of the missing-value tokens."""
    return F.when(~c.isin(list(tokens)), c)


def null_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Apply :func:`null_token` to every string column of ``df``.

    The projection is built as one list of SQL expressions, which keeps
    building it cheap on the driver even for wide tables.
    """
    in_list = _token_list(tokens)
    exprs = []
    for f in df.schema.fields:
        name = "`" + f.name.replace("`", "``") + "`"
        if isinstance(f.dataType, T.StringType):
            exprs.append(f"CASE WHEN {name} IN {in_list} THEN NULL ELSE {name} END AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def strip_text(c: Column) -> Column:
    """Remove outer white space of every kind; ``F.trim`` removes only spaces."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def clean_id(c: Column, chars: str) -> Column:
    """Delete every occurrence of the given characters (spaces, hyphens)."""
    return F.translate(c, chars, "")


def round_money(c: Column) -> Column:
    """Round a double or decimal half-up to cents as ``decimal(18,2)``.

    Float noise such as 32.800000001 becomes 32.80.
    """
    return F.round(c, 2).cast(MONEY)


#: A number as text: digits with at most one point, and optionally an exponent.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _bare_amount(c: Column, signs: str) -> Column:
    return strip_text(F.translate(c, signs, ""))


def is_amount(c: Column, signs: str = "$,") -> Column:
    """Whether text is a number once the given signs and outer white space are gone; null for null."""
    return _bare_amount(c, signs).rlike(_NUMBER)


def parse_money(c: Column, signs: str = "$,") -> Column:
    """Text such as ``$1,471.04``, ``-$5.92`` or ``$-5.92`` as cents.

    Dollar signs and thousands separators are removed; text that is still not
    a number (:func:`is_amount`) becomes null.
    """
    cleaned = F.when(is_amount(c, signs), _bare_amount(c, signs))
    return F.round(cleaned.try_cast(T.DecimalType(24, 6)), 2).cast(MONEY)


def money_text(c: Column) -> Column:
    """Two decimals, a leading minus when negative, no thousands separator."""
    return c.cast(MONEY).cast("string")


def short_money_text(c: Column) -> Column:
    """Shortest decimal form with at least one decimal: 0.01, 1.5, 3.0, -5.92."""
    return F.regexp_replace(c.cast(MONEY).cast("string"), r"0$", "")


def month_label(d: Column, missing: str = "nan-nan") -> Column:
    """``MM-yyyy`` of a date; a missing date prints ``missing``."""
    return F.coalesce(F.date_format(d, "MM-yyyy"), F.lit(missing))


def posting_date_text(d: Column) -> Column:
    """A posting date as ``M/d/yyyy``."""
    return F.date_format(d, "M/d/yyyy")


def month_index(d: Column) -> Column:
    """Months since year 0, so differences count whole calendar months."""
    return F.year(d) * 12 + F.month(d)


def month_start(c: Column) -> Column:
    """First day of a month written as ``MM/yyyy``; null for any other text."""
    valid = c.rlike(r"^(0[1-9]|1[0-2])/[0-9]{4}\z") & ~c.endswith("/0000")
    return F.when(valid, F.make_date(F.substring(c, 4, 4).cast("int"), F.substring(c, 1, 2).cast("int"), F.lit(1)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def money_sum(c: Column) -> Column:
    """Sum skipping nulls, 0.00 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
