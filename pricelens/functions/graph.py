"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize


def least_linked(links: DataFrame) -> DataFrame:
    """The smallest number that each number in ``a`` or ``b`` is linked to, directly or through others: ``node``, ``least``.

    In every round each node learns the smallest node that any neighbour knows,
    and then what that one knows, so long chains shorten by more than half.
    A round is one stored table; rounds stop when nothing changes.
    """
    ends = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    known = materialize(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).withColumnRenamed("a", "node"))
    while True:
        heard = ends.join(known, ends["b"] == known["node"]).groupBy("a").agg(F.min("least").alias("heard"))
        # What a node knew tells its own smallest node too, which links whole groups and not only neighbours.
        told = known.join(heard, known["node"] == heard["a"]).select("node", F.col("least").alias("was"), F.least("least", "heard").alias("now"))
        told = materialize(told)
        passed = told.select("node", "now").union(told.select(F.col("was").alias("node"), "now")).groupBy("node").agg(F.min("now").alias("now"))
        passed = materialize(passed)
        jump = passed.select(F.col("node").alias("via"), F.col("now").alias("further"))
        after = materialize(passed.join(jump, F.col("now") == F.col("via"), "left").select("node", F.least("now", "further").alias("least")))
        changed = after.join(known.withColumnRenamed("least", "was"), "node").where("least != was")
        if changed.isEmpty():
            return after
        known = after
