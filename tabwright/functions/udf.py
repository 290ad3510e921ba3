"""Python functions as column expressions, for logic the built-in functions cannot express.

This is the slow path: rows leave the JVM for a Python worker. The wrapper batches rows through
Arrow and skips NULL inputs, so the function itself only sees values. The function is shipped by
value, so it must not depend on modules the workers cannot import.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def python_column(fn: Callable, return_type: DataType | str) -> Callable[[Column], Column]:
    """Turn a one-argument Python function into an Arrow-batched, NULL-safe column function."""

    def apply(series: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(series), index=series.index, dtype=object)
        present = series.notna()
        out[present] = [fn(v) for v in series[present]]
        return out

    udf = F.pandas_udf(apply, returnType=return_type)
    return lambda c: udf(F.col(c) if isinstance(c, str) else c)
