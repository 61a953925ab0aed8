"""Comparing all members of a group without holding the group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facing_blocks(members: DataFrame, group: str, member_id: str, fields: list[str], size: int) -> DataFrame:
    """Cut each group into blocks of about `size` members and face every two blocks, and each block with itself.

    members: one row per group and member, with the column n (members in the group). Returns the group, left and right
    (arrays of structs of the fields) and same. If same is true the block faces itself and right is empty.
    """
    n_blocks = F.ceil(F.col("n") / size)
    dealt = members.withColumn("block", F.pmod(F.xxhash64(member_id), n_blocks)).withColumn("facing", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    dealt = dealt.withColumns({"i": F.least("block", "facing"), "j": F.greatest("block", "facing")})
    member = F.struct(*fields)
    return dealt.groupBy(group, "i", "j").agg(
        F.collect_list(F.when(F.col("block") == F.col("i"), member)).alias("left"),
        F.collect_list(F.when(F.col("block") != F.col("i"), member)).alias("right"),
    ).select(group, "left", "right", (F.col("i") == F.col("j")).alias("same"))
