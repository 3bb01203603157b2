"""State by key: what a stream must remember of each key, kept in Spark's state store on disk.

A micro-batch reads and rewrites the state of its own keys alone, so it costs the same however long the history is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class KeptRows(StatefulProcessor):
    """Keeps the rows that ``choose`` picks among a key's kept and new ones; emits them whenever they change."""

    def __init__(self, columns: Sequence[str], schema: str, choose: Callable[[list[tuple]], list[tuple]]):
        """``columns``: names of all columns, keys first; ``schema``: of those that are kept."""
        self.columns, self.schema, self.choose = columns, schema, choose

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getListState("kept", self.schema)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        old = [tuple(r) for r in self.kept.get()] if self.kept.exists() else []
        chosen = self.choose(old + [tuple(r)[len(key):] for r in rows])
        if chosen != old:
            self.kept.put(chosen)
            yield from (Row(**dict(zip(self.columns, (*key, *r)))) for r in chosen)

    def close(self) -> None:
        pass


def kept_rows(stream: DataFrame, keys: Sequence[str], choose: Callable[[list[tuple]], list[tuple]]) -> DataFrame:
    """Per micro-batch, all kept rows of the keys for which they changed.  The keys are the first columns of ``stream``."""
    types = [f"{f.name} {f.dataType.simpleString()}" for f in stream.schema]
    return stream.groupBy(*keys).transformWithState(
        KeptRows(stream.columns, ", ".join(types[len(keys):]), choose), ", ".join(types), outputMode="Update", timeMode="None")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which state by key needs; the session's setting returns after."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)
