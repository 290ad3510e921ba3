"""Let all members of a group meet pairwise without one task holding the group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(members: DataFrame, keys: list[str], spread: str, size: int) -> DataFrame:
    """Deal the members of each group (equal ``keys``) to runs of about ``2 * size`` rows at most.

    Groups of up to ``size`` rows form one run. Larger ones are split into blocks by a hash of the
    column ``spread``, and each two blocks meet in a run of their own. Adds ``run`` (names a run),
    ``block`` (the row's block) and ``alone`` (true where a block meets itself). Two rows of a block
    meet in its own run, and again in others; rows of different blocks meet in exactly one.
    """
    large = (members.groupBy(*keys).count().where(F.col("count") > size)
             .select(*keys, F.ceil(F.col("count") / size).cast("int").alias("blocks")))
    return (members.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64(spread), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("run", F.xxhash64(*keys, F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("alone", F.col("block") == F.col("other"))
            .drop("blocks", "other", *keys))
