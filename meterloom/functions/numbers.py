"""Missing-value handling, strict numeric parsing and order-independent sums."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide
from pyspark.sql.window import WindowSpec

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DIGITS_PATTERN = r"\A\d+\z"

# Adding and then subtracting this number rounds a double to a multiple of 2^-16.
_ROUNDING_CONSTANT = f"{1.5 * 2**36}D"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinity with null."""
    return expr(_finite_or_null_sql(name))


def parse_decimal(name: str) -> Column:
    """Parse a finite decimal with optional sign and exponent; return null for any other string."""
    return expr(
        f"IF({name} RLIKE r'{_DECIMAL_PATTERN}', {_finite_or_null_sql(f'try_cast({name} AS DOUBLE)')}, NULL)"
    )


def parse_integer(name: str, signed: bool = True, data_type: str = "int") -> Column:
    """Parse an integer in plain digits as ``data_type``; return null for any other string."""
    pattern = _INTEGER_PATTERN if signed else _DIGITS_PATTERN
    return expr(f"IF({name} RLIKE r'{pattern}', try_cast({name} AS {data_type}), NULL)")


def stable_sum_parts(
    name: str, window: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Return high- and low-order partial sums that add up to the sum of the finite values.

    The last bits of a plain floating-point sum depend on row order, which is enough to flip a tie
    or a tree split between runs. To avoid this, each value is split at 2^-16. Both parts have few
    enough bits to be added without rounding, so for values in the range of meter readings both
    sums are exact under any partitioning. Larger values incur the same rounding as a plain sum.
    """
    value = _finite_or_null_sql(name)
    rounded = f"({value} + {_ROUNDING_CONSTANT} - {_ROUNDING_CONSTANT})"
    high = expr(f"sum({rounded})")
    low = expr(f"sum({value} - {rounded})")
    return (high, low) if window is None else (high.over(window), low.over(window))


def stable_sum(name: str, window: WindowSpec | None = None) -> Column:
    """Return the order-independent sum of the finite values, or null if there are none."""
    high, low = stable_sum_parts(name, window)
    return high + low


def stable_mean(name: str, window: WindowSpec | None = None) -> Column:
    """Return the order-independent mean of the finite values, or null if there are none."""
    count = count_finite(name)
    return mean_of_parts(
        *stable_sum_parts(name, window), count if window is None else count.over(window)
    )


def mean_of_parts(high: Column | str, low: Column | str, count: Column | str) -> Column:
    """Compute the mean, dividing each partial sum separately so constant readings stay bit-exact."""
    return try_divide(high, count) + try_divide(low, count)


def count_finite(name: str) -> Column:
    """Count the finite values."""
    return expr(f"count({_finite_or_null_sql(name)})")


def _finite_or_null_sql(expression: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"IF(abs({expression}) < double('Infinity'), {expression}, NULL)"
