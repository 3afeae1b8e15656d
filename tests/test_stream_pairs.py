"""Two streams side by side, against a comparison of all their made-up records."""

import datetime
import random
from collections import Counter

import pytest

from reckon.session import run_folder
from reckon.streaming import checks, pairs

START = datetime.datetime(2024, 5, 1)
HOUR = datetime.timedelta(hours=1)
SCHEMA = "id long, time timestamp_ntz"


def unmatched(source, target):
    found = Counter()
    for side, rows, others in (("source", source, target), ("target", target, source)):
        for i, t in rows:
            gaps = [(u - t if side == "source" else t - u) for j, u in others if i is not None and i == j and t and u]
            if not any(datetime.timedelta(0) <= g <= HOUR for g in gaps):
                found[side, i] += 1
    return {(*k, n) for k, n in found.items()}


def records(draw, count, disorder):
    """Records in order of time, but for some that come late."""
    times = [START + datetime.timedelta(minutes=draw.randrange(3000)) for _ in range(count)]
    times.sort(key=lambda t: t + datetime.timedelta(minutes=draw.randrange(disorder)))
    return [(draw.choice([*range(12), None]), t if draw.random() > 0.03 else None) for t in times]


@pytest.mark.parametrize("disorder", [1, 600])
def test_batches_and_restarts_change_nothing(spark, disorder):
    draw = random.Random(disorder)
    sides = [records(draw, 240, disorder), records(draw, 200, disorder)]
    base = run_folder(spark, "stream-pairs")
    for part in range(4):  # each part lands, is read, and the job stops
        streams = []
        for name, rows in zip(("source", "target"), sides):
            size = len(rows) // 4
            for start in range(part * size, (part + 1) * size, size // 2):
                df = spark.createDataFrame(rows[start : start + size // 2], SCHEMA)
                df.coalesce(1).write.mode("append").parquet(f"{base}/{name}")
            streams.append(checks.read_target_stream(spark, f"{base}/{name}", df.schema, files_per_batch=1))
        found = pairs.reconcile_streams(*streams, "id", "time", "time", HOUR, f"{base}/checkpoint", f"{base}/output")
        arrived = [rows[: (part + 1) * (len(rows) // 4)] for rows in sides]
        assert {tuple(r) for r in found.collect()} == unmatched(*arrived)
    late = pairs.late_records(spark, f"{base}/output").count()
    assert late > 0 or disorder == 1
    log = checks.committed_log(spark, f"{base}/output").where("kind = 'unmatched' AND time IS NOT NULL")
    clocks = {r.side: r.time for r in pairs.last_epoch(spark, f"{base}/output").where("kind = 'clock'").collect()}
    assert all(r.time + HOUR <= min(clocks.values()) for r in log.collect())


def test_tasks_of_a_batch_stay_small_and_the_session_keeps_its_setting(spark, monkeypatch):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, seen = spark.conf.get(setting), []
    match = pairs.unmatched_within
    monkeypatch.setattr(pairs, "unmatched_within", lambda rows, *more: seen.append(rows.sparkSession.conf.get(setting)) or match(rows, *more))
    base = run_folder(spark, "stream-pairs")
    spark.createDataFrame([(1, START)], SCHEMA).write.parquet(f"{base}/in")
    streams = [checks.read_target_stream(spark, f"{base}/in", SCHEMA, files_per_batch=9) for _ in range(2)]
    found = pairs.reconcile_streams(*streams, "id", "time", "time", HOUR, f"{base}/checkpoint", f"{base}/output")
    assert found.count() == 0
    assert seen[0] == pairs.TASK_SIZE and spark.conf.get(setting) == before
