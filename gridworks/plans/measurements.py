"""Raw frequency and price files as one table, every value traceable to its file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridworks.functions.parsing import decimal_comma_value, parse_number, parse_utc_time, strip_ws
from gridworks.sources.exports import replace_table
from gridworks.sources.frequency_text import classify_lines

COLUMNS = ("kind", "file_name", "line_no", "ts", "value")


def frequency_values(lines: DataFrame) -> DataFrame:
    """Time as written and hertz of every frequency line that is neither blank nor framing; NULL where either cannot be read."""
    data = classify_lines(lines).filter(~F.col("framing") & (F.col("text") != ""))
    return data.select(F.lit("frequency").alias("kind"), "file_name", "line_no", "ts", parse_number(F.col("value_text")).alias("value"))


def price_values(lines: DataFrame) -> DataFrame:
    """UTC time and price of every price line but the header and blank ones; NULL where either cannot be read."""
    text = strip_ws(F.decode("line", "UTF-8"))
    fields = F.split(text, ";", -1)
    return lines.filter((F.col("line_no") > 1) & (text != "")).select(
        F.lit("price").alias("kind"), "file_name", "line_no", parse_utc_time(strip_ws(fields[0])).cast("timestamp_ntz").alias("ts"),
        decimal_comma_value(strip_ws(F.try_element_at(fields, F.lit(2)))).alias("value"))


def load_measurements(frequency_lines: DataFrame, price_lines: DataFrame, path: str) -> DataFrame:
    """Make all measurements of the given files the content of the table kept at ``path``, and return it.

    Lines come from ``read_lines``. Repeated times all stay. Loading the same files again changes nothing.
    """
    return replace_table(frequency_values(frequency_lines).union(price_values(price_lines)).select(*COLUMNS), path, ["kind"]).select(*COLUMNS)
