"""Reproducible pseudo-random numbers derived from a key.

A split or sample decided by a hash of the key alone does not move when the data is
re-partitioned, re-ordered, re-run after an executor loss, or extended with new rows. MD5 is
used because every SQL engine computes it the same way, so the assignment can be checked
outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 32)


def key_fraction(key, salt: str) -> Column:
    """A number in [0, 1) fixed by ``salt`` and the key's text; independent across salts."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_SCALE)


def key_fraction_sql(key_sql: str, salt: str) -> str:
    """The same number as :func:`key_fraction`, written for DuckDB."""
    return (f"(('0x' || substr(md5('{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::UBIGINT"
            f" / {_SCALE})")
