"""Cast strings to numbers and dates. Invalid input returns null instead of raising, regardless of ANSI mode."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from starmill.schemas import INTEGER_FIELDS


def lenient_int(text: Column) -> Column:
    """Parse a decimal, truncating toward zero: ' 4.7 ' is 4 and '.5' is 0. '1e2', 'five' and overflow return null."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(r"\A\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"), integer_part).when(
        text.rlike(r"\A\s*+[+-]?\.\d++\s*+\z"), 0
    )


def strict_date(text: Column) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format, or return null."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


# Conversions for the non-string review fields.
CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys(INTEGER_FIELDS, lenient_int),
    "review_date": strict_date,
}
