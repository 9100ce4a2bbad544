"""How many plays of one listener run at the same time.

Every play adds one at its start and takes one away at its end. The running
sum is taken per (listener, hour), and a summary with one row per hour carries
the plays still open across hours, so an account with very many plays is
spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600


def simultaneous_plays(intervals: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per username: plays, the peak of plays running at once, its first moment and the seconds with two or more.

    intervals has one row per play with start_song and end_song; a play no
    longer runs at its end.
    """
    changes = F.inline(F.array(
        F.struct(F.col("start_song").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_song").alias("at"), F.lit(-1).alias("change")),
    ))
    at, group = F.col("at"), ["username", "slice"]
    moments = intervals.select("username", changes).withColumn("slice", ((at - F.pmod(at, F.lit(slice_seconds))) / slice_seconds).cast("long"))
    # stated so that both branches of the join are alike and share the plays' shuffle
    moments = moments.filter(F.col("slice").isNotNull())
    # dealt by slice first, so that adding up, the running sum and the join need no further shuffle
    moments = moments.repartition(*group).groupBy(*group, "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts")
    )
    inside = Window.partitionBy(*group).orderBy("at")
    moments = moments.withColumns({"running": F.sum("change").over(inside), "next_at": F.lead("at").over(inside)})

    slices = moments.groupBy(*group).agg(F.sum("change").alias("change"), F.min("at").alias("first_at"))
    over = Window.partitionBy("username").orderBy("slice")
    slices = slices.select(
        *group,
        (F.sum("change").over(over) - F.col("change")).alias("open_before"),
        F.lead("first_at").over(over).alias("following_at"),
    )
    moments = moments.join(slices, group).withColumns(
        {"running": F.col("running") + F.col("open_before"), "next_at": F.coalesce("next_at", "following_at")}
    )
    peak = F.max(F.struct("running", (-at).alias("sooner")))
    return moments.groupBy("username").agg(
        F.sum("starts").alias("plays"),
        peak["running"].alias("peak"),
        (-peak["sooner"]).alias("peak_start"),
        F.coalesce(F.sum(F.when(F.col("running") >= 2, F.col("next_at") - at)), F.lit(0).cast("long")).alias("overlap_seconds"),
    )
