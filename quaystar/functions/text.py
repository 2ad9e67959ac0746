"""Text normalisation for matching names typed by hand."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalised_name(name: Column | str) -> Column:
    """Name under Unicode NFC, trimmed of surrounding blanks and case-folded.

    Spark has no NFC or full case folding (``lower`` keeps 'ß'), so this runs as an
    Arrow-batched pandas UDF. Callers apply it to distinct names only, which keeps
    the Python work proportional to the vocabulary, not to the rows. The function
    is defined here so that it travels to the executors by value and needs no
    installed package there.
    """

    def normalise(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda v: unicodedata.normalize("NFC", v).strip().casefold(), na_action="ignore")

    c = F.col(name) if isinstance(name, str) else name
    return pandas_udf(normalise, StringType())(c)
