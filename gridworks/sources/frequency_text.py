"""Raw monthly grid-frequency text files.

Each file is Latin-1 text: two preamble lines (a title and ``Date;Fréquence;``),
data lines ``yyyy-MM-dd HH:mm:ss;50,012;`` and a footer line. Files arrive
either as a table of lines (``recorder_id, file_name, line_no, line``) or as
text files on storage; both are turned into the same classified line table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridworks.functions.parsing import is_decimal_comma, parse_local_time, strip_ws
from gridworks.sources.text_lines import read_lines

FILE_MONTH_PATTERN = r"([0-9]{4})_([0-9]{2})\.txt$"
RECORDER_PATTERN = r"/([0-9]+)/[^/]*$"


def select_months(lines: DataFrame, years: Sequence[int] | None = None,
                  months: Sequence[int] | None = None) -> DataFrame:
    """Keep the files of the given years and months (by the ``YYYY_MM.txt`` file name)."""
    year = F.regexp_extract("file_name", FILE_MONTH_PATTERN, 1).cast("int")
    month = F.regexp_extract("file_name", FILE_MONTH_PATTERN, 2).cast("int")
    if years:
        lines = lines.filter(year.isin(*years))
    if months:
        lines = lines.filter(month.isin(*months))
    return lines


def classify_lines(lines: DataFrame) -> DataFrame:
    """Decode, trim and classify every line.

    Adds ``text``, ``framing`` (lines 1, 2 and the last line of a file),
    ``ts``, ``value_text`` and ``reason`` (NULL for a usable data line, else
    'blank', 'bad_time' or 'bad_value'). The last line number of each file
    comes from a per-file aggregate joined back, so no file is ever gathered
    on one task.
    """
    text = strip_ws(F.decode(F.col("line"), "ISO-8859-1"))
    last = lines.groupBy("file_name").agg(F.max("line_no").alias("_last"))
    fields = F.split(F.col("text"), ";", -1)
    out = (lines.withColumn("text", text).join(last, on="file_name")
           .withColumn("framing", (F.col("line_no") <= 2) | (F.col("line_no") == F.col("_last")))
           .withColumn("_has_sep", F.instr(F.col("text"), ";") > 0)
           .withColumn("ts", F.when(F.col("_has_sep"), parse_local_time(strip_ws(fields.getItem(0)))))
           .withColumn("value_text", strip_ws(F.coalesce(F.try_element_at(fields, F.lit(2)), F.lit("")))))
    value_ok = (F.col("value_text") == "") | is_decimal_comma(F.col("value_text"))
    reason = (F.when(F.col("text") == "", F.lit("blank"))
              .when(F.col("ts").isNull(), F.lit("bad_time"))
              .when(~value_ok, F.lit("bad_value")))
    return out.withColumn("reason", F.when(~F.col("framing"), reason)).drop("_last", "_has_sep")


def read_frequency_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files into the line table (``recorder_id, file_name, line_no, line``).

    Files of any size are read in ranges. The recorder id is the folder above the file
    (``AREA/RECORDER/YYYY_MM.txt``).
    """
    return read_lines(spark, path, "*.txt").select(
        F.regexp_extract("file_name", RECORDER_PATTERN, 1).cast("bigint").alias("recorder_id"),
        "file_name", F.col("line_no").cast("int").alias("line_no"), "line")
