"""Parse feed strings into typed values. Malformed input yields null and never fails a job, regardless of ANSI mode.

Spark's casts are too lenient ('1.0d' as a number, '2021-2-3' as a date), so values are validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"(?i)^\s*+[+-]?(?:inf|(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?)\s*+\z"
INTEGER = r"^\s*+[+-]?\d++\s*+\z"
DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"


def as_column(column: Column | str) -> Column:
    """Return a Column for a column name or expression."""
    return F.col(column) if isinstance(column, str) else column


def is_number(text: Column | str) -> Column:
    """Check whether the text is a decimal number or 'inf', allowing a sign and surrounding whitespace."""
    return F.rlike(text, F.lit(NUMBER_PATTERN))


def to_number(text: Column | str) -> Column:
    """Parse the text as a double. Values such as 'NaN', '1,000' and '$95' yield null."""
    return F.when(is_number(text), as_column(text).try_cast("double"))


def to_integer(text: Column | str) -> Column:
    """Parse the text as a 64-bit integer. Decimals such as '12.0' and values that overflow yield null."""
    return F.when(F.rlike(text, F.lit(INTEGER)), as_column(text).try_cast("bigint"))


def to_price(text: Column | str) -> Column:
    """Parse the text as a finite, positive double. Anything else yields null."""
    value = as_column(text).try_cast("double")
    return F.when(is_number(text) & (value > 0) & (value < float("inf")), value)


def parse_date(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date. Invalid dates yield null."""
    return F.when(
        F.rlike(text, F.lit(DATE_PATTERN)), F.substring(text, 1, 10).try_cast("date")
    )
