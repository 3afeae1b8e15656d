"""Finding every smallest set of columns that identifies the rows of a table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.columns import quote
from reckon.functions.values import comparable
from reckon.llm.components import stored

# Column sets tested in one pass, and pairs of rows looked at for each set that is not unique.
SETS_PER_PASS = 64
PAIRS_PER_SET = 200
# Rows of the part of a table on which a set is tried before all rows are.
PART_ROWS = 100_000
# Keys shuffled at once when sets are tested on all rows; one set may need more.
SHUFFLED_KEYS = 50_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _hashes(column: Column, dt: T.DataType) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a value, NULL being a value of its own."""
    value = comparable(column, dt)
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        value = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})
    return (
        F.when(column.isNull(), F.lit(0)).otherwise(F.xxhash64(value)),
        F.when(column.isNull(), F.lit(1)).otherwise(F.xxhash64(F.lit(1), value)),
    )


def smallest_sets_outside(sets: set[int], agreed: Iterable[int], columns: int) -> set[int]:
    """The smallest column sets that lie within none of the `agreed` sets.

    Sets are bit masks. `sets` are the smallest ones outside of all sets
    agreed on earlier; only those within a new one have to grow.
    """
    for agree in sorted(agreed, key=int.bit_count, reverse=True):
        inside = {s for s in sets if s & ~agree == 0}
        sets = sets - inside
        outside = [1 << c for c in range(columns) if not agree >> c & 1]
        grown = {s | c for s in inside for c in outside}
        sets = sets | {g for g in grown if not any(s & ~g == 0 for s in sets)}
    return sets


def _members(s: int) -> list[int]:
    return [c for c in range(s.bit_length()) if s >> c & 1]


def _key(s: int, kind: str) -> Column:
    """A hash of the values in the columns of a set; `kind` is 'a' or 'b', for one of two independent ones."""
    return F.xxhash64(*[f"{kind}{c}" for c in _members(s)])


def _keys(sets: list[int], kind: str) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("set"), _key(s, kind).alias("key")) for i, s in enumerate(sets)])


def _shared(rows: DataFrame, sets: list[int], kind: str) -> DataFrame:
    """The keys that distinct rows share, for each set by its number, with their count and two of them."""
    found = rows.select("row", F.inline(_keys(sets, kind))).groupBy("set", "key")
    return found.agg(F.min("row").alias("one"), F.max("row").alias("other"), F.count("*").alias("n")).where("one != other")


def _agreements(rows: DataFrame, sets: list[int], columns: int, kind: str) -> tuple[Counter[int], set[int]]:
    """How many rows share each set's first PAIRS_PER_SET shared keys, and on which columns such rows agree."""
    first = F.row_number().over(Window.partitionBy("set").orderBy("key"))
    pairs = _shared(rows, sets, kind).withColumn("rank", first).where(F.col("rank") <= PAIRS_PER_SET)
    found = pairs.select("set", "one", "other", "n").collect()
    seen: Counter[int] = Counter()
    for r in found:
        seen[sets[r.set]] += r.n
    if not found:
        return seen, set()
    pairs = rows.sparkSession.createDataFrame([(r.one, r.other) for r in found], "one long, other long").distinct()
    # Equal keys may be chance, so values are compared by their other hashes.
    other = "b" if kind == "a" else "a"
    left = rows.select(F.col("row").alias("one"), *[F.col(f"{other}{c}").alias(f"l{c}") for c in range(columns)])
    left = left.join(F.broadcast(pairs), "one").distinct()
    both = rows.join(F.broadcast(left), F.col("row") == F.col("other"))
    agree = F.concat(*[F.when(F.col(f"{other}{c}") == F.col(f"l{c}"), "1").otherwise("0") for c in reversed(range(columns))])
    return seen, {int(r.mask, 2) for r in both.select(agree.alias("mask")).distinct().collect()}


def _rows_sharing(rows: DataFrame, cores: list[int]) -> DataFrame:
    """All rows that agree with a different one on the columns of any of the `cores`, stored."""
    keys = stored(rows.sparkSession, _shared(rows, cores, "a").select("set", "key"), "shared-keys")
    sharing = rows.select("*", F.inline(_keys(cores, "a"))).join(keys, ["set", "key"], "left_semi").select(rows.columns)
    return stored(rows.sparkSession, sharing, "sharing-rows")


def _smallest_unique(rows: DataFrame, columns: int) -> set[int]:
    spark = rows.sparkSession
    size = rows.agg(
        *[F.approx_count_distinct(f"a{c}") for c in range(columns)], F.count("*"), (F.min("row") < F.max("row")).alias("differ"),
    ).first()
    if not size.differ:
        return set()
    parts = 1 + size[columns] // PART_ROWS
    most_varied = max(range(columns), key=lambda c: size[c])

    def cut(s: int) -> int:
        """The column by whose values a part is taken to try a set on; rows that agree on the set stay together."""
        column = max(_members(s), key=lambda c: size[c])
        return column if parts > 1 and size[column] > 10 * parts else most_varied

    part: dict[int, DataFrame] = {}
    sharing: dict[int, DataFrame] = {}
    sets, unique = {1 << c for c in range(columns)}, set()
    tried: set[int] = set()  # no two rows of their part agree
    few: set[int] = set()  # few rows agree
    kinds = cycle("ab")
    while pending := sorted(sets - unique, key=lambda s: (s.bit_count(), s)):
        core = next((c for c in sharing if any(c & ~s == 0 for s in pending)), None)
        new = [s for s in pending if s not in tried]
        if core is not None:
            tested = sharing[core]
            chosen = [s for s in pending if any(c & ~s == 0 and rest is tested for c, rest in sharing.items())]
        elif new:
            column = cut(new[0])
            if column not in part:
                some = rows.where(F.pmod(F.xxhash64(f"a{column}"), F.lit(parts)) == 0)
                part[column] = stored(spark, some, "some-rows")
            tested, chosen = part[column], [s for s in new if cut(s) == column]
        else:
            cores, left = [], set(pending)
            while left and (len(cores) + 1) * size[columns] <= max(size[columns], SHUFFLED_KEYS):
                cores.append(max(few | left, key=lambda c: (sum(c & ~s == 0 for s in left), c.bit_count(), c)))
                left = {s for s in left if cores[-1] & ~s}
            sharing |= dict.fromkeys(cores, _rows_sharing(rows, cores))
            continue
        chosen = chosen[:SETS_PER_PASS]
        seen, agreed = _agreements(tested, chosen, columns, next(kinds))
        passed = {s for s in chosen if not seen[s]}
        if core is None and parts > 1:
            tried |= passed
            few |= {s for s in seen if seen[s] < 2 * PAIRS_PER_SET}
        else:
            unique |= passed
        sets = smallest_sets_outside(sets, agreed, columns)
    return sets


def unique_column_sets(df: DataFrame) -> list[list[str]]:
    """Every set of columns on which no two distinct rows agree, and that needs all its columns.

    Rows that repeat as a whole count once. NULL equals NULL, NaN equals NaN
    and -0.0 equals 0.0; text compares exactly. A table with fewer than two
    distinct rows has no such set.

    Two rows that agree on some columns rule out every set within these. The
    smallest sets not ruled out yet are first tried on a part of the rows, which
    rules out most. The others are tested on all rows: those that contain a
    common core, on which few rows agree, need only these few rows. So the table
    is shuffled once for each core, as one key and row hashes, a few cores at a
    time, and each shuffle's files are removed before the next. `df` is read several times.
    The driver sees column sets and at most PAIRS_PER_SET pairs of row hashes
    for each set, never the table's rows.
    """
    hashes = [_hashes(F.col(quote(f.name)), f.dataType) for f in df.schema]
    flat = df.select(*[h.alias(f"{p}{i}") for i, pair in enumerate(hashes) for p, h in zip("ab", pair)])
    rows = flat.withColumn("row", F.xxhash64(*[f"a{i}" for i in range(len(hashes))]))
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        sets = _smallest_unique(rows, len(df.columns))
    finally:
        conf.set(SHUFFLE_CLEANUP, before) if before else conf.unset(SHUFFLE_CLEANUP)
    return [[name for c, name in enumerate(df.columns) if s >> c & 1] for s in sorted(sets)]


def unique_key_discovery(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_list (joined by ',') and column_count of every smallest unique set."""
    found = [
        (table, ",".join(names), len(names)) for table, df in tables.items() for names in unique_column_sets(df)
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(found, "table_name string, column_list string, column_count int")
