"""Status history: the periods in which each booking had one status.

Changes are numbered within their booking, and neighbours are found by number. No
step gathers the changes of a booking, however many it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight import schema
from staysight.operators.ranking import prefix_totals
from staysight.session import read_stored, stage

ID = schema.ID_COLUMN
CHANGES = "row_id bigint, recorded_at timestamp, change_id bigint, new_status string"
PERIODS = "row_id bigint, valid_from timestamp, valid_to timestamp, status string, change_count bigint, is_current boolean"


def counted_changes(changes: DataFrame) -> DataFrame:
    """One change per booking and time: the one with the largest change_id. Re-deliveries fall together."""
    last = F.max(F.struct("change_id", "new_status")).alias("last")
    return changes.groupBy(ID, "recorded_at").agg(last).select(ID, "recorded_at", "last.*")


def status_periods(changes: DataFrame) -> DataFrame:
    """(row_id, valid_from, valid_to, status, change_count, is_current) of all changes, in any order."""
    placed = stage(prefix_totals(counted_changes(changes), ["recorded_at"], [ID]))
    earlier = placed.select(ID, (F.col("before_count") + 1).alias("before_count"), F.struct("new_status").alias("earlier"))
    same = F.coalesce(F.col("earlier").eqNullSafe(F.struct("new_status")), F.lit(False))
    starts = placed.join(earlier, [ID, "before_count"], "left").where(~same).select(
        ID, F.col("recorded_at").alias("valid_from"), F.col("new_status").alias("status"), F.col("before_count").alias("start"))
    periods = stage(prefix_totals(starts, ["valid_from"], [ID], prefix="period"))
    following = periods.select(ID, (F.col("period_count") - 1).alias("period_count"), F.col("valid_from").alias("valid_to"),
                               F.col("start").alias("end"))
    totals = stage(placed.groupBy(ID).agg(F.count("*").alias("total")))
    return periods.join(following, [ID, "period_count"], "left").join(totals, ID).select(
        ID, "valid_from", "valid_to", "status", (F.coalesce("end", "total") - F.col("start")).alias("change_count"),
        F.col("valid_to").isNull().alias("is_current"))


def read_history(spark, folder: str) -> DataFrame:
    """The stored periods of every booking, as its latest load left them."""
    loads = read_stored(spark, f"{folder}/changes", f"{CHANGES}, load int")
    periods = read_stored(spark, f"{folder}/periods", f"{PERIODS}, load int")
    if loads is None or periods is None:
        return spark.createDataFrame([], PERIODS)
    # The changes are stored last, so periods of an unfinished load don't count.
    done = loads.agg(F.max("load")).first()[0]
    periods = periods.where(F.col("load") <= F.lit(done))
    latest = stage(periods.groupBy(ID).agg(F.max("load").alias("load")))
    return periods.join(latest, [ID, "load"]).drop("load")


def update_history(changes: DataFrame, folder: str) -> DataFrame:
    """Add changes to the history stored in ``folder`` and return all of it.

    Bookings that have a new change get all their periods anew, so a late change splits
    or joins the periods it falls into; other bookings are not touched. A load that
    stopped half-way is simply repeated.
    """
    spark = changes.sparkSession
    new = stage(counted_changes(changes))
    stored = read_stored(spark, f"{folder}/changes", f"{CHANGES}, load int")
    load, known = 0, new
    if stored is not None:
        load = stored.agg(F.coalesce(F.max("load"), F.lit(-1)) + 1).first()[0]
        touched = stage(new.select(ID).distinct())
        known = new.unionByName(stored.drop("load").join(touched, ID, "left_semi"))
    status_periods(known).write.mode("overwrite").parquet(f"{folder}/periods/load={load}")
    new.write.mode("overwrite").parquet(f"{folder}/changes/load={load}")
    return read_history(spark, folder)
