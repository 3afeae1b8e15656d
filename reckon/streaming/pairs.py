"""Reconciliation of two streams that arrive side by side.

Each record of one stream should have a counterpart in the other, at most an
allowed delay after it. Both streams have a clock: the latest time seen. What lies
behind both clocks is passed. A record is reported as unmatched only once its time
and the delay are passed, for then no record that is still on time can match it.

Every micro-batch writes an epoch of the log: the records that arrived, late ones
apart, the reports, the records that later ones may still match, and the clocks.
The next epoch starts from the last committed one, so a stopped or repeated batch
changes nothing. Between epochs only records of about twice the delay are kept.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.ordered import unmatched_within
from reckon.streaming import checks

COLUMNS = ["side", "key", "time", "rows"]
TIME = "timestamp_ntz"
# Matching sorts its rows several times in one task, which takes about 25 times what was shuffled to it.
TASK_SIZE = "16m"


def _passed(clocks: dict[str, datetime.datetime]) -> Column:
    """The time that both streams have passed; NULL until both have begun."""
    earliest = min(clocks.values()).isoformat(" ") if len(clocks) == 2 else None
    return F.lit(earliest).cast(TIME)


def _clocks(log: DataFrame) -> dict[str, datetime.datetime]:
    return {r.side: r.time for r in log.where("kind = 'clock'").select("side", "time").collect()}


def last_epoch(spark: SparkSession, output_dir: str, before: int | None = None) -> DataFrame:
    """The log rows of the newest committed epoch, or of the newest one before another."""
    root = output_dir.rstrip("/")
    commits = spark.read.schema(checks.COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(f"{root}/commits")
    if before is not None:
        commits = commits.where(F.col("epoch") < before)
    newest = commits.groupBy("epoch").agg(F.min("attempt").alias("attempt")).orderBy(F.desc("epoch")).first()
    return spark.read.parquet(f"{root}/data/epoch={newest.epoch}/attempt={newest.attempt}")


def reconcile_streams(
    source: DataFrame, target: DataFrame, key: str, source_time: str, target_time: str,
    delay: datetime.timedelta, checkpoint_dir: str, output_dir: str,
) -> DataFrame:
    """Match two streams as far as they have arrived; returns `settled` of the log.

    A source and a target record match if their keys are equal and the target's
    time lies from the source's time to `delay` later, both ends included. A
    NULL key or time matches nothing. Times without a zone are compared as they
    are, others as local times of the session.
    """
    spark = source.sparkSession
    streams = [
        df.select(F.lit(side).alias("side"), F.col(key).alias("key"), F.col(time).cast(TIME).alias("time"))
        for side, df, time in (("source", source, source_time), ("target", target, target_time))
    ]

    def publish(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession  # the stream's own copy, so the caller's settings stay
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_SIZE)
        state = last_epoch(session, output_dir, epoch) if epoch else None
        clocks = _clocks(state) if epoch else {}
        before = _passed(clocks)
        for r in batch.where("time IS NOT NULL").groupBy("side").agg(F.max("time").alias("time")).collect():
            clocks[r.side] = max(clocks.get(r.side, r.time), r.time)
        now = _passed(clocks)

        def step(rows: DataFrame) -> DataFrame:
            rows = rows.groupBy("side", "key", "time").agg(F.count("*").alias("rows"))
            late = F.coalesce(F.col("time") <= before, F.lit(False))
            held = rows.where(~late)
            if state is not None:
                held = held.unionByName(state.where("kind = 'open'").select(COLUMNS))
            due = F.col("time") + F.lit(delay)
            decided = F.coalesce(due <= now, F.lit(False)) & F.coalesce(due > before, F.lit(True))
            parts = {
                "arrived": rows.where(~late), "late": rows.where(late),
                "unmatched": unmatched_within(held, ["key"], F.lit(delay)).where(decided | F.col("time").isNull()),
                "open": held.where(F.col("time").isNotNull() & F.coalesce(due + F.lit(delay) > now, F.lit(True))),
                "clock": session.createDataFrame([(s, t) for s, t in clocks.items()], f"side string, time {TIME}").select(
                    "side", F.lit(None).cast(rows.schema["key"].dataType).alias("key"), "time", F.lit(0).cast("long").alias("rows")
                ),
            }
            return reduce(DataFrame.unionByName, (df.withColumn("kind", F.lit(kind)) for kind, df in parts.items()))

        checks._epoch_writer(output_dir, step, partition_by=["kind"])(batch, epoch)

    checks.run_to_completion(streams[0].unionByName(streams[1]), "append", publish, checkpoint_dir)
    return settled(spark, output_dir, delay)


def late_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Records that arrived when both streams had passed their time: side, key, time, rows."""
    return checks.committed_log(spark, output_dir).where("kind = 'late'").select(COLUMNS)


def settled(spark: SparkSession, output_dir: str, delay: datetime.timedelta) -> DataFrame:
    """side, key and unmatched_rows if both streams ended now, late records included.

    Reports stand unless a late record has the same key; those keys are matched
    anew from all that arrived. The order of arrival and the cut into batches
    change nothing.
    """
    log = checks.committed_log(spark, output_dir)
    last = last_epoch(spark, output_dir)
    passed = _passed(_clocks(last))
    late = log.where("kind = 'late'").select(F.col("key").alias("late_key")).distinct()
    same = F.col("key").eqNullSafe(F.col("late_key"))
    open_rows = unmatched_within(last.where("kind = 'open'").select(COLUMNS), ["key"], F.lit(delay))
    open_rows = open_rows.where(F.coalesce(F.col("time") + F.lit(delay) > passed, F.lit(True)))
    reported = log.where("kind = 'unmatched'").select(COLUMNS).unionByName(open_rows).join(late, same, "left_anti")
    again = log.where("kind IN ('arrived', 'late')").select(COLUMNS).join(late, same, "left_semi")
    again = again.groupBy("side", "key", "time").agg(F.sum("rows").alias("rows"))
    found = reported.unionByName(unmatched_within(again, ["key"], F.lit(delay)))
    return found.groupBy("side", "key").agg(F.sum("rows").alias("unmatched_rows"))
