"""What a change of players would mean for teams: trades between two teams, and signings that fill a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.selection import first_per_group


def trades_between(lines: DataFrame, numbered: DataFrame) -> DataFrame:
    """Both directions of every trade: the 1st and 2nd line of a season change places, the 3rd and 4th, and so on.

    ``numbered`` gives each line's place in the order of season and ``seas_id`` over all seasons, from 1 and without
    gaps.  A last line without partner and partners of the same team are left out.
    """
    first = lines.join(numbered, "seas_id").groupBy("season").agg(F.min("place").alias("first"))
    placed = (lines.join(numbered, "seas_id").join(first, "season")
              .withColumn("pair", F.floor((F.col("place") - F.col("first")) / 2)))
    partner = placed.select("season", "pair", F.col("seas_id").alias("other_seas_id"), F.col("tm").alias("other_tm"),
                            F.col("cluster_id").alias("style_in"))
    return (placed.withColumnRenamed("cluster_id", "style_out").join(partner, ["season", "pair"])
            .where("seas_id <> other_seas_id and tm <> other_tm")
            .select("seas_id", "other_seas_id", "season", "tm", "mp", "style_out", "style_in"))


def style_gaps(composition: DataFrame, season: int) -> DataFrame:
    """For every team of ``season``, the style that it lacks most compared with the best rosters of earlier seasons.

    ``composition`` is the grid of teams and styles.  A season's best roster has the most win shares.
    """
    earlier = composition.where(F.col("season") < season)
    best = first_per_group(earlier.select("season", "tm", "team_ws").distinct(), ["season"], [F.col("team_ws").desc(), F.col("tm").asc()])
    target = earlier.join(best.select("season", "tm"), ["season", "tm"]).groupBy("cluster_id").agg(F.avg("minutes_share").alias("target_share"))
    gaps = composition.where(F.col("season") == season).join(target, "cluster_id", "left") \
        .withColumn("target_share", F.coalesce("target_share", F.lit(0.0)))
    return first_per_group(gaps, ["tm"], [(F.col("target_share") - F.col("minutes_share")).desc(), F.col("cluster_id").asc()]) \
        .select("tm", "cluster_id", "target_share", "minutes_share")


def suggest_signings(gaps: DataFrame, candidates: DataFrame, members: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best candidates of each team's missing style that aren't members of the team already.

    ``candidates`` has ``player_id``, ``seas_id``, ``cluster_id`` and ``ws``; ``members`` the different pairs of ``tm`` and
    ``player_id``.  A team with m members finds its answer among the first ``count`` + m candidates of the style, so only those
    are joined, and the output of the join grows with the number of members instead of teams times candidates.
    """
    needed = gaps.join(members.groupBy("tm").agg(F.count("*").alias("own")), "tm", "left") \
        .withColumn("needed", F.coalesce("own", F.lit(0)) + count)
    deepest = needed.agg(F.max("needed")).first()[0] or 0
    order = [F.col("ws").desc(), F.col("player_id").asc()]
    ranked = candidates.withColumn("place", F.row_number().over(Window.partitionBy("cluster_id").orderBy(*order))) \
        .where(F.col("place") <= deepest)
    asked = needed.drop("own").withColumn("place", F.explode(F.sequence(F.lit(1), F.col("needed").cast("int"))))
    free = asked.join(ranked, ["cluster_id", "place"]).join(members, ["tm", "player_id"], "left_anti")
    return free.withColumn("rank", F.row_number().over(Window.partitionBy("tm").orderBy("place"))).where(F.col("rank") <= count) \
        .select("tm", "rank", "player_id", "seas_id", "ws", "cluster_id", "target_share", "minutes_share")
