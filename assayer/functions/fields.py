"""Features derived from raw record fields: amounts, codes, integer dates and postal codes.

Malformed input produces null instead of raising an error.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    get,
    lit,
    month,
    pmod,
    regexp_extract_all,
    substr,
    substring,
    transform,
    translate,
    try_make_timestamp_ntz,
    when,
)

from assayer.functions.numbers import ColumnOrName, as_column, truncating_divide

DECIMAL_COMMA_AMOUNT = r"\A[0-9]{1,16}(,[0-9]{1,2})?\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount with a decimal comma as an exact decimal, e.g. ``12,5`` becomes 12.50."""
    text = as_column(text)
    amount = translate(text, ",", ".").try_cast("decimal(18,2)")
    return when(text.rlike(DECIMAL_COMMA_AMOUNT), amount)


def map_codes(
    code: ColumnOrName, mapping: Mapping[str | None, int], default: int | None = None
) -> Column:
    """Map codes to integers by exact match; the key ``None`` matches null codes."""
    code = as_column(code)
    cases = [when(code.eqNullSafe(key), value) for key, value in mapping.items()]
    return coalesce(*cases, lit(default).cast("int"))


def parse_date(date_int: ColumnOrName) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` integer as a date, returning null if it is invalid."""
    date_int, zero = as_column(date_int), lit(0)
    timestamp = try_make_timestamp_ntz(
        truncating_divide(date_int, 10_000),
        truncating_divide(date_int, 100) % 100,
        date_int % 100,
        zero,
        zero,
        zero,
    )
    return when(date_int.between(10_000_000, 99_999_999), timestamp.cast("date"))


def days_between(
    start: ColumnOrName, end: ColumnOrName, absolute: bool = False
) -> Column:
    """Return the number of days from ``start`` to ``end``, both ``yyyyMMdd`` integers."""
    days = datediff(parse_date(end), parse_date(start))
    return F.abs(days) if absolute else days


def year_month(date_int: ColumnOrName) -> Column:
    """Extract ``yyyyMM`` from a ``yyyyMMdd`` integer, returning null if the date is invalid."""
    return when(parse_date(date_int).isNotNull(), truncating_divide(date_int, 100))


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of months from ``start`` to ``end``, both ``yyyyMM`` integers."""
    start, end = as_column(start), as_column(end)
    return 12 * (truncating_divide(end, 100) - truncating_divide(start, 100)) + (
        end % 100 - start % 100
    )


def age_at(
    start_year: ColumnOrName, year: int | Column, absolute: bool = False
) -> Column:
    """Return the number of years from ``start_year`` to ``year``."""
    age = lit(year) - as_column(start_year)
    return F.abs(age) if absolute else age


def extract_date_parts(
    date_int: ColumnOrName, time_int: ColumnOrName
) -> dict[str, Column]:
    """Extract year, month and hour from ``yyyyMMdd`` and unpadded ``HHmm`` integers."""
    date = parse_date(date_int)
    return {
        "year": F.year(date),
        "month": month(date),
        "hour": pmod(truncating_divide(time_int, 100), lit(24)),
    }


def postal_region(
    code: ColumnOrName,
    mode: Literal["thousands", "prefix"] = "thousands",
    country: Column | None = None,
) -> Column:
    """Bucket a postal code by integer division by 1000 or by its first two characters.

    If given, the numeric ``country`` code is multiplied by 10 and added to distinguish countries.
    """
    if mode == "thousands":
        region = truncating_divide(code, 1000)
    elif mode == "prefix":
        region = substring(as_column(code).cast("string"), 1, 2).try_cast("int")
    else:
        raise ValueError(f"unknown postal mode {mode!r}")
    return region if country is None else region + 10 * country


def code_digits(code: ColumnOrName) -> Column:
    """Parse a code into a digit array, skipping its first character; non-digits become null."""
    characters = regexp_extract_all(substr(as_column(code), lit(2)), lit("(?s)."), 0)
    return transform(
        characters, lambda c: when(c.between("0", "9"), F.ascii(c) - ord("0"))
    )


def split_code(digits: ColumnOrName, width: int, prefix: str) -> dict[str, Column]:
    """Split a ``code_digits`` array into columns ``{prefix}_1`` to ``{prefix}_{width}``."""
    return {f"{prefix}_{index + 1}": get(digits, index) for index in range(width)}


def ids_match(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two identifiers are equal, returning false if either is null."""
    return coalesce(as_column(left) == as_column(right), lit(False))


def is_present(value: ColumnOrName, only_if: Column | None = None) -> Column:
    """Check whether a value is non-null, returning null for rows that do not meet ``only_if``."""
    is_not_null = as_column(value).isNotNull()
    return is_not_null if only_if is None else when(only_if, is_not_null)


def first_failed_check(checks: Mapping[str, Column], otherwise: str = "ok") -> Column:
    """Return the name of the first check whose failure condition is true, or ``otherwise``."""
    return coalesce(
        *[when(failed, name) for name, failed in checks.items()], lit(otherwise)
    )
