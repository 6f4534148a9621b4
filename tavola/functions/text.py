"""Text normalisation for matching listings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(c: Column | str) -> Column:
    """Unicode NFKC, full lower case, white-space runs made one space, then trimmed.

    NFKC has no JVM built-in, so that one step runs as an Arrow-batched pandas UDF;
    the rest stays in Spark expressions. The UDF body is a closure over the
    standard library only, so it is shipped to the Python workers by value and
    they need nothing installed beyond pandas and pyarrow.
    """
    text = F.col(c) if isinstance(c, str) else c

    def nfkc_batch(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: ud.normalize("NFKC", v) if isinstance(v, str) else None)

    nfkc_udf = F.pandas_udf(nfkc_batch, T.StringType())
    lowered = F.lower(nfkc_udf(text))
    collapsed = F.regexp_replace(lowered, r"(?U)\s+", " ")
    return F.trim(collapsed)
