"""Reuse of expensive fitted results between jobs that share them."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEPT: dict[tuple[str, str], tuple[str, Any]] = {}


def fingerprint(table: DataFrame) -> str:
    """Names a table's content: the same for equal rows in any order, whatever folder they lie in."""
    rows, total = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(28,0)"))).first()
    return f"{rows}-{int(total or 0) & (1 << 64) - 1:016x}"


def reuse(table: DataFrame, name: str, build: Callable[[], Any], again: bool = False) -> Any:
    """``build()``, or its earlier result in this application if ``table`` still has the same content.

    One result per ``name`` is kept. Tables that a replaced one holds are released; ``again`` builds
    in any case.
    """
    key, content = (table.sparkSession.sparkContext.applicationId, name), fingerprint(table)
    if again or _KEPT.get(key, ("", None))[0] != content:
        old = _KEPT.pop(key, ("", None))[1]
        for part in old if isinstance(old, tuple) else (old,):
            if isinstance(part, DataFrame):
                part.unpersist()
        _KEPT[key] = (content, build())
    return _KEPT[key][1]
