"""Unicode normalization of user-id parts (Spark has no built-in NFKC).

Runs as an Arrow-batched pandas UDF.  Callers apply it to *distinct* ids
after aggregation, so the Python cost grows with the number of users, not
with the number of messages.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions by value, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip().lower()


@F.pandas_udf(StringType())
def folded_text(s: pd.Series) -> pd.Series:
    """NFKC-normalized, whitespace-trimmed, lower-cased text."""
    return s.map(_fold)
