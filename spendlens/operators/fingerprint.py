"""Order-independent content fingerprints of tables.

Each row is hashed (SHA-256 of its JSON text, names included); the row hashes are cut into
four 60-bit slices that are summed as exact decimals together with the row count, and the
sums are hashed again.  Sums do not depend on row order or partitioning, every copy of a
row adds to them, and the whole computation is one partial + final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SLICES = 4
_SLICE_HEX = 15


def _zone_free(df: DataFrame, c: str):
    """Times as epoch numbers, so the JSON text does not depend on the session time zone."""
    kind = df.schema[c].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(c).cast("timestamp")).alias(c)
    if isinstance(kind, T.DateType):
        return F.unix_date(F.col(c)).alias(c)
    return F.col(c)


def fingerprint(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per key (or one row for the whole table): row_count and a 64-hex fingerprint of the
    multiset of rows over all columns (sorted by name), keys included."""
    ks = list(keys)
    cols = sorted(df.columns)
    row_hash = F.sha2(F.to_json(F.struct(*[_zone_free(df, c) for c in cols])), 256)
    slices = [F.conv(F.substring(row_hash, 1 + i * _SLICE_HEX, _SLICE_HEX), 16, 10).cast("decimal(38,0)")
              for i in range(_SLICES)]
    hashed = df.select(*ks, *[s.alias(f"_h{i}") for i, s in enumerate(slices)])
    agg = hashed.groupBy(*ks).agg(F.count(F.lit(1)).alias("row_count"),
                                  *[F.sum(f"_h{i}").alias(f"_s{i}") for i in range(_SLICES)])
    digest_input = F.concat_ws(":", F.col("row_count").cast("string"),
                               *[F.col(f"_s{i}").cast("string") for i in range(_SLICES)])
    return agg.select(*ks, "row_count", F.sha2(digest_input, 256).alias("fingerprint"))
