"""Readers and writers for the systems planning data comes from and goes to.

All of them are Spark's own data sources with the options a planning job needs:
partitioned JDBC reads and batched JDBC appends, CSV in several dialects, JSON
documents holding record arrays, XML, and parameterised SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jdbc_scan(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None,
              timeout_s: int = 1200, init_sql: str | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a query from a database; with ``partition_column`` the read is split into
    ``partitions`` range queries that run in parallel on the executors."""
    reader = (
        spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS selected")
        .option("queryTimeout", timeout_s).option("fetchsize", fetch_size)
    )
    if init_sql:
        reader = reader.option("sessionInitStatement", init_sql)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def keyed_scan(spark: SparkSession, url: str, table: str, key: str, values: Sequence, step: int = 700,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read the rows of ``table`` whose ``key`` is in ``values``, one partition per chunk of
    ``step`` keys (each chunk becomes one ``IN`` predicate pushed to the database)."""
    def literal(v):
        return "'" + str(v).replace("'", "''") + "'" if isinstance(v, str) else str(v)

    chunks = [values[i:i + step] for i in range(0, len(values), step)]
    predicates = [f"{key} IN ({', '.join(literal(v) for v in chunk)})" for chunk in chunks] or ["1 = 0"]
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 5000, writers: int | None = None) -> None:
    """Append rows in batches; an empty frame writes nothing."""
    out = df.coalesce(writers) if writers else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def replace_table(df: DataFrame, name: str, url: str | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Fully refresh a table: a catalog table is overwritten; a JDBC table is truncated and reloaded."""
    if url is None:
        df.write.mode("overwrite").saveAsTable(name)
        return
    writer = df.write.format("jdbc").option("url", url).option("dbtable", name).option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()


def param_query(spark: SparkSession, sql: str, params: Mapping[str, object]) -> DataFrame:
    """Run SQL with named parameters bound (``:name``); list values bind as arrays,
    to be used with ``array_contains(:name, col)``."""
    args = {k: (F.array(*[F.lit(x) for x in v]) if isinstance(v, (list, tuple)) else F.lit(v)) for k, v in params.items()}
    return spark.sql(sql, args=args)


STANDARD_CHARSETS = {"iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8"}


def csv_scan(spark: SparkSession, paths, schema: T.StructType | str | None = None, sep: str = ",",
             header: bool = True, encoding: str = "UTF-8", decimal_comma: Sequence[str] = ()) -> DataFrame:
    """CSV, TSV or headerless text in any Java charset; columns listed in
    ``decimal_comma`` are read as text and converted from ``1,5`` to 1.5."""
    if encoding.lower() not in STANDARD_CHARSETS:
        # Spark only accepts other Java charsets (KOI8-R, windows-1251, ...) under this setting
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.option("sep", sep).option("header", header).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(paths)
    return df.withColumns({c: F.translate(F.col(c), ",", ".").try_cast("double") for c in decimal_comma})


def csv_export(df: DataFrame, path: str, sep: str = ";", decimals: int = 8, decimal_mark: str = ",") -> None:
    """Headed text files with a chosen separator; doubles with fixed decimals and a decimal comma."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    text = df.withColumns({c: F.when(F.col(c).isNotNull(),
                                     F.translate(F.format_string(f"%.{decimals}f", F.col(c)), ".", decimal_mark))
                           for c in doubles})
    text.write.mode("overwrite").option("header", "true").option("sep", sep).csv(path)


def json_records(spark: SparkSession, paths, schema: T.StructType | str, records_field: str | None = None) -> DataFrame:
    """JSON documents (one per file, possibly spanning lines); with ``records_field`` the
    array under that field becomes the rows."""
    reader = spark.read.option("multiLine", "true").schema(schema)
    df = reader.json(paths)
    if records_field:
        return df.select(F.inline(F.col(records_field)))
    return df


def xml_scan(spark: SparkSession, paths, row_tag: str, schema: T.StructType | str | None = None) -> DataFrame:
    """XML elements named ``row_tag`` as rows; attributes become ``_name`` columns, children columns."""
    reader = spark.read.format("xml").option("rowTag", row_tag)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths)
