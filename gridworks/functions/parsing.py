"""Text-to-value parsing as native column expressions.

Raw exports use a decimal comma (``50,012``), naive local times for grid
frequency and local times with a UTC offset for spot prices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written with a decimal comma: optional sign, digits, optional comma fraction.
DECIMAL_COMMA_PATTERN = r"^[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)$"
# Words that mean "no value" in price exports.
MISSING_WORDS = ("", "n/a")
# Naive wall-clock time in frequency files.
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Local time with its UTC offset in price exports.
OFFSET_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
OFFSET_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"


def strip_ws(col: Column) -> Column:
    """Trim all leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_decimal_comma(text: Column) -> Column:
    return text.rlike(DECIMAL_COMMA_PATTERN)


def decimal_comma_value(text: Column) -> Column:
    """The double value of decimal-comma text, NULL when it is not such a number."""
    return F.when(is_decimal_comma(text), F.regexp_replace(text, ",", ".").try_cast("double"))


def parse_number(text: Column, strict: bool = False, missing: tuple[str, ...] = ("",)) -> Column:
    """Decimal-comma text to double.

    Empty (or other ``missing`` words) gives NULL. Any other non-number gives
    NULL in lenient mode and fails the job in strict mode.
    """
    value = decimal_comma_value(text)
    if not strict:
        return value
    bad = (~is_decimal_comma(text)) & (~text.isin(*missing))
    return F.when(bad, F.raise_error(F.concat(F.lit("not a decimal-comma number: "), text))).otherwise(value)


def parse_local_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a naive timestamp; NULL when it does not parse."""
    parsed = F.try_to_timestamp(text, F.lit(LOCAL_TIME_FORMAT))
    return F.when(text.rlike(LOCAL_TIME_PATTERN), parsed.cast("timestamp_ntz"))


def parse_utc_time(text: Column) -> Column:
    """Local time with a UTC offset to the UTC instant; NULL when it does not parse."""
    return F.when(text.rlike(OFFSET_TIME_PATTERN), F.try_to_timestamp(text, F.lit(OFFSET_TIME_FORMAT)))
