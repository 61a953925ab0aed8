"""Merging a sender's decisions into episodes of constant speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.timebuckets import truncate

BLOCK_MICROS = 3_600_000_000
COLUMNS = ("sender", "episode_start", "episode_end", "label", "n_seconds")


def speed_episodes(decisions: DataFrame, gap_seconds: int) -> DataFrame:
    """Runs of equal ``label`` in each sender's decisions, which are at most ``gap_seconds`` apart within a run.

    Decisions are merged within hours first. Only the first and the last
    episode of an hour can go on in another one, so only those are ordered over
    a sender's whole history: two rows an hour, however often the label changes.
    """
    seconds = decisions.select("sender", F.col("window_start").alias("episode_start"), F.col("window_start").alias("episode_end"), "label", F.lit(1).cast("bigint").alias("n_seconds"))
    hours = seconds.withColumn("hour", truncate(F.col("episode_start"), BLOCK_MICROS))
    within = _merge(hours.withColumn("done", F.lit(False)), ["sender", "hour"], gap_seconds)
    hour = Window.partitionBy("sender", "hour")
    outer = (F.col("episode_start") == F.min("episode_start").over(hour)) | (F.col("episode_start") == F.max("episode_start").over(hour))
    marked = within.withColumn("outer", outer)
    # Two episodes of the same hour have been told apart already, though those between them are not seen here.
    same_hour = F.col("hour") == F.lag("hour").over(Window.partitionBy("sender").orderBy("episode_start"))
    ends = marked.where("outer").withColumn("done", F.coalesce(same_hour, F.lit(False)))
    return marked.where("NOT outer").select(*COLUMNS).unionByName(_merge(ends, ["sender"], gap_seconds).select(*COLUMNS))


def _merge(pieces: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Adds up neighbours of each key with the same label and no gap; a piece that is ``done`` starts anew."""
    w = Window.partitionBy(*keys).orderBy("episode_start")
    gap = F.unix_micros("episode_start") - F.unix_micros(F.lag("episode_end").over(w))
    goes_on = ~F.col("done") & (gap <= gap_seconds * 1_000_000) & F.col("label").eqNullSafe(F.lag("label").over(w))
    starts = pieces.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    numbered = starts.withColumn("episode", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy(*keys, "episode", "label").agg(F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"), F.sum("n_seconds").alias("n_seconds"))
    return merged.drop("episode")
