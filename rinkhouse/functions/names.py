"""Normalization of person names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFC, trimming it and collapsing repeated spaces. Accents are preserved."""

    # Spark has no built-in function for Unicode normalization.
    @pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return regexp_replace(trim(lower(normalize_nfc(name))), " +", " ")
