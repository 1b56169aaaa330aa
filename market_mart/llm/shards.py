"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a ring of ``ring_slots`` positions; a key belongs to
the next point clockwise. No shard takes more than its capacity: keys that find it
full go on to the next other shard clockwise. Which keys overflow is decided on the
key counts of the ring's positions, a table as long as the ring, never on the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_mart.llm.staging import save


def clockwise_shards(spark: SparkSession, shards: int, ring_slots: int, virtual_nodes: int) -> DataFrame:
    """For each ring position, every shard with its place in the clockwise order (0: the owner)."""
    points = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("replica"))
        .select(F.pmod(F.xxhash64("shard", "replica"), F.lit(ring_slots)).alias("ring"), "shard", F.lit(True).alias("owns"))
        .distinct()
    )
    grid = spark.range(ring_slots).select(
        F.col("id").alias("ring"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    )
    own_points = Window.partitionBy("shard")
    ahead = own_points.orderBy("ring").rowsBetween(0, Window.unboundedFollowing)
    point = F.when(F.col("owns"), F.col("ring"))
    return (
        grid.join(points, ["ring", "shard"], "left")
        .withColumn("next", F.coalesce(F.min(point).over(ahead), F.min(point).over(own_points) + ring_slots))
        .select("ring", "shard", (F.row_number().over(Window.partitionBy("ring").orderBy("next", "shard")) - 1).alias("choice"))
    )


def place_loads(loads: DataFrame, shards: int, load_factor: float, ring_slots: int, virtual_nodes: int) -> DataFrame:
    """Deal the keys counted per ring position (``ring``, ``keys``) to shards within capacity.

    Round r offers what is left of each position to its r-th shard clockwise, in ring
    order. Returns pieces: keys ``first`` to ``first + taken - 1`` of a position go to
    ``shard``, where they follow ``offset`` other keys.
    """
    ring = save(clockwise_shards(loads.sparkSession, shards, ring_slots, virtual_nodes), "ring")
    total = loads.agg(F.sum("keys")).first()[0] or 0
    capacity = max(total, int(total * load_factor + 0.999999))
    room = F.lit(capacity // shards) + (F.col("shard") < capacity % shards).cast("long")
    in_order = Window.partitionBy("shard").orderBy("ring")
    left, rounds = loads.select("ring", F.lit(0).cast("long").alias("first"), F.col("keys").alias("left")), []
    for choice in range(shards):
        offers = left.join(ring.where(F.col("choice") == choice).drop("choice"), "ring")
        if rounds:
            used = reduce(DataFrame.unionByName, rounds).groupBy("shard").agg(F.sum("taken").alias("used"))
            offers = offers.join(used, "shard", "left")
        else:
            offers = offers.withColumn("used", F.lit(0).cast("long"))
        offset = F.coalesce("used", F.lit(0)) + F.sum("left").over(in_order) - F.col("left")
        placed = offers.withColumn("offset", offset).withColumn(
            "taken", F.greatest(F.lit(0).cast("long"), F.least("left", room - F.col("offset")))
        )
        rounds.append(save(placed.select("ring", "shard", "first", "left", "taken", "offset"), "ring-round"))
        left = rounds[-1].where("left > taken").select(
            "ring", (F.col("first") + F.col("taken")).alias("first"), (F.col("left") - F.col("taken")).alias("left")
        )
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, rounds).where("taken > 0").drop("left")


def assign_shards(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shards: int = 8,
    load_factor: float = 1.0,
    ring_slots: int = 4096,
    virtual_nodes: int = 64,
) -> DataFrame:
    """Shard of every row, with its size, checksum and gapless place in the shard.

    A shard takes at most ``load_factor`` times the mean number of rows; at 1.0 the row
    counts of any two shards differ by one at most. Rows with equal keys are all
    placed, each on its own. A null key is replaced by the text's checksum, a null text
    counts as size 1 with checksum 0. An empty table gives an empty result.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    rows = save(
        df.select(F.col(key).alias("key"), size.alias("size"), F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"))
        .withColumn("hash", F.when(F.col("key").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("key")))
        .withColumn("ring", F.pmod("hash", F.lit(ring_slots))),
        "ring-keys",
    )
    pieces = place_loads(rows.groupBy("ring").agg(F.count("*").alias("keys")), shards, load_factor, ring_slots, virtual_nodes)
    rank = F.row_number().over(Window.partitionBy("ring").orderBy("hash", "key", "size", "text_crc32")).cast("long") - 1
    # At most ring_slots x shards pieces, whatever the number of rows.
    return (
        rows.withColumn("rank", rank)
        .join(F.broadcast(pieces), "ring")
        .where("rank >= first and rank < first + taken")
        .select(
            F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - F.col("first")).alias("slot")
        )
    )
