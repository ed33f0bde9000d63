"""Random order for data larger than memory, written as evenly filled shards.

The first pass deals rows to buckets by a seeded hash. The second loads one bucket at a time,
shuffles it in memory, and appends it to the whole order, which is cut into shards. Any order of all rows is
possible, and no step needs more than a bucket in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

#: Bytes of text that a bucket holds on average.
BUCKET_BYTES = 24 << 20


def write_shards(
    rows: DataFrame,
    folder: str,
    *,
    shards: int = 16,
    seed: int = 0,
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order below ``folder``, and return what was written.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... without gaps), the row's
    place in its shard. The shards' row counts differ by one at most. The same stored input,
    seed and sizes give the same order. ``rows`` must come from a stored table: a repeated
    task then reads the same rows in the same order, and deals each to the same bucket.

    Repeated rows and null or repeated keys are dealt one by one, so a copy that makes up
    much of the table spreads like any other row. Columns already called ``shard`` or
    ``slot`` are replaced. An empty table gives no shards.
    """
    rows = rows.drop("shard", "slot")
    spark, names = rows.sparkSession, rows.columns
    total = rows.agg(F.sum(F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)) + 64)).first()[0] or 0
    buckets = 1 + total // bucket_bytes
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets))

    # One row per bucket: where its first row stands in the whole order.
    sizes = rows.select(bucket.alias("bucket")).groupBy("bucket").count().collect()
    counts = np.zeros(buckets + 1, dtype=np.int64)
    for size in sizes:
        counts[size["bucket"] + 1] = size["count"]
    first = spark.sparkContext.broadcast(np.cumsum(counts))

    count = int(counts.sum())

    def shuffle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = key[0].as_py()
        order = table["own row"].to_numpy().argsort()  # blocks may arrive in any order
        np.random.default_rng([seed, own]).shuffle(order)  # Fisher-Yates
        place = first.value[own] + np.arange(len(order))
        shard = place * shards // count
        out = table.drop_columns(["own bucket", "own row"]).take(pa.array(order))
        slot = place - -(-shard * count // shards)
        return out.append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(slot))

    schema = T.StructType([*rows.schema, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    (
        rows.withColumn("own row", F.monotonically_increasing_id()).withColumn("own bucket", bucket)
        .groupBy("own bucket").applyInArrow(shuffle, schema)
        .write.partitionBy("shard").parquet(folder)
    )
    return spark.read.schema(schema).parquet(folder).select(*[F.col(f"`{c}`") for c in names], "shard", "slot")
