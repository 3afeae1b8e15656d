"""Loading either side of a check.

Formats: csv (header line; every column text unless a schema is declared),
json (JSON lines, or whole multi-line documents), parquet, avro and
table (a JDBC table or query). All readers are lazy: filters and column
choices made later push down into the scan where the format allows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUPPORTED_FORMATS = ("csv", "json", "parquet", "avro", "table")
# Spark ships Avro as a separate module; its full class name always resolves.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def normalize_format(name: str | None) -> str:
    """Trim and lower-case a format name; raise on an unknown one."""
    norm = (name or "").strip().lower()
    if norm not in SUPPORTED_FORMATS:
        raise ValueError(f"unknown format {name!r}; supported: {', '.join(SUPPORTED_FORMATS)}")
    return norm


def parse_schema(schema: T.StructType | str | Mapping | None) -> T.StructType | None:
    """A StructType from a StructType, a DDL string or Spark's JSON schema form."""
    if schema is None or isinstance(schema, T.StructType):
        return schema
    if isinstance(schema, Mapping):
        return T.StructType.fromJson(dict(schema))
    text = schema.strip()
    if text.startswith("{"):
        return T.StructType.fromJson(json.loads(text))
    return T.StructType.fromDDL(text)


def scan_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: T.StructType | str | Mapping | None = None,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Delimited text with a header line.

    Without a schema every column is text, named from the header. With a
    declared schema the columns are bound by position, the header's names
    are ignored, and a field that does not parse as its type becomes NULL
    while the row is kept. Empty fields, quoted or not, read as NULL. A
    UTF-8 byte-order mark is dropped.
    """
    reader = spark.read.options(header=str(header).lower(), sep=sep, encoding="UTF-8", **options)
    declared = parse_schema(schema)
    if declared is not None:
        reader = reader.schema(declared).option("enforceSchema", "true").option("mode", "PERMISSIVE")
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def scan_json_lines(
    spark: SparkSession, path: str, schema: T.StructType | str | Mapping | None = None
) -> DataFrame:
    """One JSON object per line; types inferred unless a schema is given."""
    reader = spark.read
    declared = parse_schema(schema)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.json(path)


def scan_json_multiline(
    spark: SparkSession, path: str, schema: T.StructType | str | Mapping | None = None
) -> DataFrame:
    """Whole JSON documents, each file one object or one array of objects.

    Each file is parsed as a unit, so a file is one task: many moderate
    files parallelize, one huge file does not.
    """
    reader = spark.read.option("multiLine", "true")
    declared = parse_schema(schema)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with the schema it carries."""
    return spark.read.parquet(path)


def scan_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro files."""
    return spark.read.format(AVRO_FORMAT).load(path)


def _jdbc_reader(spark: SparkSession, connection: Mapping[str, str]):
    options = {k: v for k, v in connection.items() if v is not None}
    return spark.read.format("jdbc").options(**options)


def scan_jdbc_table(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A whole database table through connection options (url, driver, user, ...).

    With a numeric partition column and bounds, Spark reads the table in
    num_partitions parallel ranges; rows outside the bounds still land in
    the first or last range, so every row is read exactly once.
    """
    reader = _jdbc_reader(spark, connection).option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return reader.load()


def scan_jdbc_query(
    spark: SparkSession,
    connection: Mapping[str, str],
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The result of SQL run inside the database, in the database's dialect.

    A partitioned read wraps the query as a derived table, because Spark's
    `query` option cannot be combined with partition bounds.
    """
    if partition_column is None:
        return _jdbc_reader(spark, connection).option("query", query).load()
    return scan_jdbc_table(
        spark, connection, f"({query}) reckon_query", partition_column,
        lower_bound, upper_bound, num_partitions,
    )


def load_dataset(
    spark: SparkSession,
    format_name: str,
    path: str,
    schema: T.StructType | str | Mapping | None = None,
    sep: str = ",",
    multiline: bool = False,
    connection: Mapping[str, str] | None = None,
    query: str | None = None,
) -> DataFrame:
    """Load one side of a check by a case-insensitive format name.

    For 'table', `path` names the table and `connection` holds the JDBC
    options; `query`, when given, runs inside the database instead.
    """
    fmt = normalize_format(format_name)
    if fmt == "csv":
        return scan_csv(spark, path, sep=sep, schema=schema)
    if fmt == "json":
        return (scan_json_multiline if multiline else scan_json_lines)(spark, path, schema)
    if fmt == "parquet":
        return scan_parquet(spark, path)
    if fmt == "avro":
        return scan_avro(spark, path)
    if connection is None:
        raise ValueError("a 'table' dataset needs JDBC connection options")
    if query is not None:
        return scan_jdbc_query(spark, connection, query)
    return scan_jdbc_table(spark, connection, path)


def scan_dataset_pair(
    spark: SparkSession,
    source_format: str,
    source_path: str,
    target_format: str,
    target_path: str,
    source_options: Mapping | None = None,
    target_options: Mapping | None = None,
    **options,
) -> tuple[DataFrame, DataFrame]:
    """Load both sides by format name; both names are checked before either is read.

    `options` of load_dataset hold for both sides; those of one side (its
    separator, schema, connection or query) go before them.
    """
    s_fmt, t_fmt = normalize_format(source_format), normalize_format(target_format)
    return (
        load_dataset(spark, s_fmt, source_path, **{**options, **(source_options or {})}),
        load_dataset(spark, t_fmt, target_path, **{**options, **(target_options or {})}),
    )


def describe_pair(source: DataFrame, target: DataFrame, source_format: str, target_format: str) -> DataFrame:
    """Two rows, side 'source' and 'target': format_name, row_count, column_count."""
    def one(df: DataFrame, side: str, fmt: str) -> DataFrame:
        return df.agg(
            F.lit(side).alias("side"),
            F.lit(normalize_format(fmt)).alias("format_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )

    return one(source, "source", source_format).unionByName(one(target, "target", target_format))
