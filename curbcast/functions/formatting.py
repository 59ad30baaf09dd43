"""Column expressions that format numbers for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    concat,
    floor,
    get,
    lit,
    log2,
    lpad,
    ltrim,
    regexp_extract_all,
    sequence,
    substring,
    transform,
    when,
)

from curbcast.functions.numeric import is_finite

_BIGINT_BITS = 62
_MAX_DOUBLE_DIGITS = 309


def format_fixed_point(value: Column, decimals: int, unit: str = "") -> Column:
    """Format `value` with one or more decimals, no thousands separators and a `unit` suffix.

    Rounds the exact binary value half to even, as Python does: 0.125 becomes 0.12 and 2.675
    becomes 2.67, whereas `format_string` gives 0.13 and 2.68. `format_number` is only exact up to
    17 digits, so it is applied to the fractional part alone. Non-finite values are cast to string.
    """
    magnitude = F.abs(value)
    value_str = value.cast("string")
    fraction = call_function("format_number", magnitude % 1, lit(f"{0:.{decimals}f}"))
    carry = substring(fraction, 1, 1).cast("bigint")
    integer_part = when(
        magnitude < 2.0**_BIGINT_BITS, (floor(magnitude) + carry).cast("string")
    )
    sign = when(value_str.startswith("-"), "-").otherwise("")
    decimal_part = substring(fraction, 2, decimals + 1)
    formatted = concat(
        sign, integer_part.otherwise(_format_large_double(magnitude)), decimal_part
    )
    return concat(when(is_finite(value), formatted).otherwise(value_str), lit(unit))


def _format_large_double(magnitude: Column) -> Column:
    """Format a large double by halving it to fit a bigint, then doubling its digit array back."""
    num_halvings = floor(log2(magnitude)) - (_BIGINT_BITS - 2)
    scaled_str = lpad(
        (magnitude / F.pow(2, num_halvings)).cast("bigint").cast("string"),
        _MAX_DOUBLE_DIGITS,
        "0",
    )

    def multiply_by_two(digits: Column, _: Column) -> Column:
        def double_with_carry(digit: Column, index: Column) -> Column:
            return 2 * digit % 10 + when(get(digits, index + 1) >= 5, 1).otherwise(0)

        return transform(digits, double_with_carry)

    initial_digits = regexp_extract_all(scaled_str, lit("[0-9]"), 0).cast("array<int>")
    digits = aggregate(sequence(lit(1), num_halvings), initial_digits, multiply_by_two)
    return ltrim(array_join(digits.cast("array<string>"), ""), lit("0"))


def format_percentage(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal place."""
    return format_fixed_point(fraction * 100, 1, "%")
