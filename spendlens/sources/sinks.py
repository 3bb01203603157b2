"""Writers.  A job that must write its result writes it once and returns the written table,
so the caller's action reads the files instead of recomputing the plan."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
                fmt: str = "parquet") -> None:
    """Write ``df``.  A partitioned write is first rebalanced on the partition columns, so
    each output partition is written by a few tasks (AQE splits a hot partition value and
    merges small ones) instead of every task writing a small file for every value."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def read_written(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a written table back with the schema and column order of ``like``."""
    reader = spark.read.schema(like.schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*like.columns)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    write_table(df, path, partition_by)
    return read_written(df.sparkSession, path, df)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


#: Which load supplied a day's rows: ``turn`` counts the loads, ``delivery`` is what the caller calls its source.
LOADED_DAYS = "load string, turn int, delivery int, day date"


def load_delivery(df: DataFrame, store: str, delivery: int, day: str) -> None:
    """Let the rows of ``df`` replace those stored for every ``day`` that it contains; null is a day of its own.

    Only these days are written, each as a new version.  They count from the moment their list is appended, so a load that
    breaks off changes nothing and readers never see half a day.  Loading the same rows again leaves the same table.
    Run one load at a time.
    """
    spark, load = df.sparkSession, f"load-{uuid.uuid4().hex}"
    path, days = f"{store}/rows/load={load}", f"{store}/days"
    write_table(df, path, [day])
    turn = (read_if_exists(spark, days, LOADED_DAYS).agg(F.max("turn")).first()[0] or 0) + 1
    new = read_written(spark, path, df).select(F.lit(load).alias("load"), F.lit(turn).alias("turn"), F.lit(delivery).alias("delivery"), F.col(day).alias("day"))
    write_table(new.distinct(), days, mode="append")


def delivered(spark: SparkSession, store: str, like: DataFrame, day: str) -> DataFrame:
    """The stored rows, each day's from the newest load that contained it, with the ``delivery`` they came from.

    ``like`` has the stored columns.  The list of days has a row per day and load; matching it skips the folders of loads that
    later ones replaced altogether.
    """
    newest = (read_if_exists(spark, f"{store}/days", LOADED_DAYS).groupBy("day")
              .agg(F.max(F.struct("turn", "load", "delivery")).alias("n")).select("day", "n.load", "n.delivery"))
    rows = spark.read.schema(like.withColumn("load", F.lit("")).schema).parquet(f"{store}/rows")
    return rows.join(newest, (rows["load"] == newest["load"]) & rows[day].eqNullSafe(newest["day"])).select(*[rows[c] for c in like.columns], "delivery")


def day_number(time_col: str) -> Column:
    """The UTC day of a time, counted from 1970; null times belong to day -1."""
    return F.coalesce(F.floor(F.unix_micros(F.col(time_col)) / F.lit(86_400_000_000)), F.lit(-1)).cast("int")


def append_new(df: DataFrame, path: str, key: Sequence[str], schema: str, staging: str, time_col: str | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not yet in the store at ``path``.

    With ``time_col`` the store lies by day of that time, and rows with one key have one time: only the days of the new
    rows are read, however long the store has grown.  The new rows are first written to ``staging`` (a fresh folder of
    this run) and then appended from there, so the append never re-reads the store it is changing and a lost
    executor cannot turn the anti join into a different answer.  Rerunning with the same
    input appends nothing.  Returns the appended rows, read from the staging copy.
    """
    spark, by, key = df.sparkSession, ["day"] if time_col else [], list(key)
    existing = read_if_exists(spark, path, schema + ", day int" * len(by))
    if time_col:
        df = df.withColumn("day", day_number(time_col))
        existing = existing.where(F.col("day").isin([r["day"] for r in df.select("day").distinct().collect()]))
    fresh = write_and_read(df.join(existing.select(*by, *key), [*by, *key], "left_anti").select(*df.columns), staging)
    write_table(fresh, path, by, mode="append")
    return fresh.drop("day")
