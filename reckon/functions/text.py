"""Text normalization that Spark has no built-in expression for."""

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC), applied in Arrow batches."""
    return values.map(lambda v: v if v is None else unicodedata.normalize("NFC", v))
