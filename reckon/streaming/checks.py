"""Structured Streaming versions of the checks, for a target that arrives as files.

The target is read with `readStream` from a folder of files; the source is a
fixed dataset. Running state (row counts, per-key counts, per-row counts)
lives in Spark's state store, backed by RocksDB, under the query's checkpoint folder, so a
stopped and restarted query neither skips nor double-counts a file.

Results go to an epoch log: every micro-batch writes its output to a new
folder `<output>/data/epoch=<n>/attempt=<id>` and then appends a commit
record for it. A batch replayed after a failure writes another attempt;
readers take one committed attempt per epoch, so the sink is idempotent and
never deletes anything. Aggregate verdicts are re-emitted whole
each batch (they are a few rows); per-key and per-row results are written
only for the keys or rows that changed in that batch, and readers take the
latest value of each.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.columns import joined_names, parse_column_list, quote, resolve
from reckon.functions.nulls import null_like_expr
from reckon.functions.values import comparable
from reckon.operators.evidence import replicate
from reckon.operators.verdicts import VERDICT_COLUMNS, status_of

COMMIT_SCHEMA = "epoch long, attempt string"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_target_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A Parquet folder as a stream of arriving files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def _epoch_writer(output_dir: str, shape: Callable[[DataFrame], DataFrame], partition_by: Sequence[str] = ()):
    root = output_dir.rstrip("/")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        shape(batch).write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{root}/data/epoch={epoch_id}/attempt={attempt}")
        record = batch.sparkSession.createDataFrame([(int(epoch_id), attempt)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{root}/commits/{epoch_id}-{attempt}")

    return publish


def committed_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """The epoch log's rows, one committed attempt per epoch, with column epoch."""
    root = output_dir.rstrip("/")
    commits = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(f"{root}/commits")
    chosen = commits.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    data = spark.read.parquet(f"{root}/data")
    return data.join(chosen, ["epoch", "attempt"], "left_semi").drop("attempt")


def run_to_completion(
    stream: DataFrame,
    output_mode: str,
    publish: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    name: str | None = None,
) -> None:
    """Process everything available now, then stop; progress is kept in checkpoint_dir.

    State lies in RocksDB on the executors' disks, not in their memory, as it
    holds every distinct key or row. A query keeps the settings of its start,
    so the session gets its own store setting back at once.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_epoch(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows of the newest epoch of an epoch log."""
    log = committed_log(spark, output_dir)
    newest = log.agg(F.max("epoch").alias("epoch"))
    return log.join(newest, "epoch").drop("epoch")


def latest_per_key(spark: SparkSession, output_dir: str, keys: Sequence[str], value: str) -> DataFrame:
    """Each key's newest value in an epoch log of changed keys."""
    log = committed_log(spark, output_dir)
    return log.groupBy(*[F.col(quote(k)) for k in keys]).agg(
        F.max_by(F.col(value), F.col("epoch")).alias(value)
    )


def stream_count_check(
    spark: SparkSession,
    source: DataFrame,
    target_stream: DataFrame,
    keys: str,
    source_name: str,
    target_name: str,
    checkpoint_dir: str,
    output_dir: str,
) -> DataFrame:
    """count_check against a fixed source, updated after every target batch."""
    source_rows = source.count()
    counts = target_stream.agg(F.count(F.lit(1)).alias("target_rows"))
    label = joined_names(parse_column_list(keys))

    def shape(batch: DataFrame) -> DataFrame:
        failed = F.abs(F.lit(source_rows) - F.col("target_rows"))
        return batch.select(
            F.lit("count_check").alias("check_type"),
            F.lit(source_name).alias("source_name"),
            F.lit(target_name).alias("target_name"),
            F.lit(source_rows).cast("bigint").alias("source_rows"),
            F.col("target_rows").cast("bigint"),
            failed.cast("bigint").alias("failed_count"),
            F.lit(label).alias("column_name"),
            status_of(failed).alias("status"),
        )

    run_to_completion(counts, "complete", _epoch_writer(output_dir, shape), checkpoint_dir)
    return latest_epoch(spark, output_dir).select(*VERDICT_COLUMNS)


def stream_null_value_check(
    spark: SparkSession,
    target_stream: DataFrame,
    columns: str | Sequence[str],
    target_name: str,
    checkpoint_dir: str,
    output_dir: str,
    rule: str = "substring",
) -> DataFrame:
    """null_value_check with running counts per column."""
    names = parse_column_list(columns)
    real = [resolve(target_stream, c) for c in names]
    types = [target_stream.schema[r].dataType for r in real]
    counts = target_stream.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.count_if(null_like_expr(F.col(quote(r)), t, rule)).alias(f"_n{i}")
            for i, (r, t) in enumerate(zip(real, types))
        ],
    )

    def shape(batch: DataFrame) -> DataFrame:
        rows = [
            F.struct(
                F.lit("null_value_check").alias("check_type"),
                F.lit(None).cast("string").alias("source_name"),
                F.lit(target_name).alias("target_name"),
                F.lit(None).cast("bigint").alias("source_rows"),
                F.col("_rows").cast("bigint").alias("target_rows"),
                F.col(f"_n{i}").cast("bigint").alias("failed_count"),
                F.lit(n).alias("column_name"),
            )
            for i, n in enumerate(names)
        ]
        out = batch.select(F.inline(F.array(*rows)))
        return out.withColumn("status", status_of(F.col("failed_count")))

    run_to_completion(counts, "complete", _epoch_writer(output_dir, shape), checkpoint_dir)
    return latest_epoch(spark, output_dir).select(*VERDICT_COLUMNS)


def stream_duplicate_keys(
    spark: SparkSession,
    target_stream: DataFrame,
    keys: str | Sequence[str],
    checkpoint_dir: str,
    output_dir: str,
) -> DataFrame:
    """Keys on two or more target rows, with row_count, counted across all batches."""
    names = [resolve(target_stream, k) for k in parse_column_list(keys)]
    counts = target_stream.groupBy(*[F.col(quote(n)) for n in names]).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    run_to_completion(counts, "update", _epoch_writer(output_dir, lambda b: b), checkpoint_dir)
    return latest_per_key(spark, output_dir, names, "row_count").filter(F.col("row_count") > 1)


def stream_keys_only_in_target(
    spark: SparkSession,
    source_keys_path: str,
    target_stream: DataFrame,
    keys: str | Sequence[str],
    checkpoint_dir: str,
    output_dir: str,
) -> DataFrame:
    """Target keys that no source row carries, with target_count.

    The stream keeps a row count per target key in its state (combined
    map-side, so a hot key is one row per task). Each batch's changed
    counts are anti-joined with the source's distinct keys, written once to
    source_keys_path, and only unmatched keys are logged. A NULL key never
    matches.
    """
    names = [resolve(target_stream, k) for k in parse_column_list(keys)]
    counts = target_stream.groupBy(*[F.col(quote(n)) for n in names]).agg(
        F.count(F.lit(1)).alias("target_count")
    )

    def unmatched(batch: DataFrame) -> DataFrame:
        source_keys = batch.sparkSession.read.parquet(source_keys_path)
        cond = reduce(lambda a, b: a & b, [batch[n] == source_keys[n] for n in names])
        return batch.join(source_keys, cond, "left_anti")

    run_to_completion(counts, "update", _epoch_writer(output_dir, unmatched), checkpoint_dir)
    return latest_per_key(spark, output_dir, names, "target_count")


def write_distinct_keys(source: DataFrame, keys: str | Sequence[str], path: str) -> str:
    """Write the distinct keys of a fixed source once, for stream-static joins."""
    names = [resolve(source, k) for k in parse_column_list(keys)]
    source.select(*[F.col(quote(n)) for n in names]).distinct().write.mode("errorifexists").parquet(path)
    return path


def stream_row_diff(
    spark: SparkSession,
    source: DataFrame,
    target_stream: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
) -> DataFrame:
    """The whole-row bag difference of a fixed source and a streaming target.

    The stream keeps a count per distinct target row in its state and logs
    the rows whose count changed; the result nets the newest counts against
    the source's, so rows matched by a later batch leave the result.
    Columns are lined up by name (case-insensitive) with the source's.
    """
    by_lower = {c.lower(): c for c in target_stream.columns}
    fields = source.schema.fields
    missing = [f.name for f in fields if f.name.lower() not in by_lower]
    if missing or len(by_lower) != len(fields):
        raise ValueError(f"stream columns do not line up with the source: {missing}")
    t_cols = [
        comparable(F.col(quote(by_lower[f.name.lower()])), f.dataType).alias(f"_c{i}")
        for i, f in enumerate(fields)
    ]
    groups = [f"_c{i}" for i in range(len(fields))]
    counts = target_stream.select(*t_cols).groupBy(*groups).agg(F.count(F.lit(1)).alias("_tn"))
    run_to_completion(counts, "update", _epoch_writer(output_dir, lambda b: b), checkpoint_dir)

    target_counts = latest_per_key(spark, output_dir, groups, "_tn")
    s_rows = source.select(
        *[comparable(F.col(quote(f.name)), f.dataType).alias(f"_c{i}") for i, f in enumerate(fields)],
        F.lit(1).cast("bigint").alias("_w"),
    )
    t_rows = target_counts.select(*groups, (-F.col("_tn")).alias("_w"))
    net = s_rows.unionByName(t_rows).groupBy(*groups).agg(F.sum("_w").alias("_d"))
    net = net.filter(F.col("_d") != 0).withColumn(
        "side", F.when(F.col("_d") > 0, F.lit("source")).otherwise(F.lit("target"))
    )
    out = replicate(net, F.abs(F.col("_d")))
    return out.select("side", *[F.col(f"_c{i}").alias(f.name) for i, f in enumerate(fields)])
