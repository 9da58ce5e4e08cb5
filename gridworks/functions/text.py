"""Place-name matching key.

Spark has no Unicode normalisation function, so the key is built in a vectorised
pandas UDF: NFC, trim, collapse white space, lower-case.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def place_key_of(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@pandas_udf(StringType())
def place_key(text: pd.Series) -> pd.Series:
    """Matching key of typed or stored place names; blank text gives ''."""
    return text.map(place_key_of, na_action="ignore")


def place_key_col(col: Column) -> Column:
    return place_key(col)
