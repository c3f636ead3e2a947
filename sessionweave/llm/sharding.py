"""Sharding through fixed virtual slots.

Records are hashed into thousands of slots once and for all. A small versioned map
says which shard holds each slot. To rebalance, slots are moved in the map: only
the records of moved slots change shard, and every earlier version stays readable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionweave.llm.tables import checkpointed

SLOTS = 4_096
MAP_SCHEMA = "version int, virtual_slot int, shard int"

#: A slot-to-shard map: the shard of slot ``i`` at place ``i``.
SlotMap = Sequence[int]


def with_slots(df: DataFrame, keys: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, from a hash of ``keys`` (nulls allowed) that never changes."""
    return df.withColumn("virtual_slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))


def initial_map(shards: int, slots: int = SLOTS) -> list[int]:
    """Deal the slots to the shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalanced(slot_map: SlotMap, weights: Mapping[int, int], shards: int) -> list[int]:
    """Edit a map until no single move from the fullest to the emptiest shard evens them out.

    Each step moves the slot that comes closest to halving the difference, so few
    slots move. ``shards`` may exceed the number in use: new shards only receive.
    """
    edited = list(slot_map)
    held: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards
    for slot, shard in enumerate(edited):
        if weights.get(slot):
            held[shard].add(slot)
            loads[shard] += weights[slot]
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        movable = [s for s in held[full] if weights[s] < gap]
        if not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(2 * weights[s] - gap), s))
        held[full].remove(slot)
        held[empty].add(slot)
        loads[full] -= weights[slot]
        loads[empty] += weights[slot]
        edited[slot] = empty


def map_table(spark: SparkSession, slot_map: SlotMap, version: int) -> DataFrame:
    """A map as a table of one row per slot."""
    return spark.createDataFrame([(version, slot, shard) for slot, shard in enumerate(slot_map)], MAP_SCHEMA)


def save_map(spark: SparkSession, path: str, slot_map: SlotMap, version: int) -> None:
    """Append a version of the map to the table at ``path``."""
    map_table(spark, slot_map, version).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[int]]:
    """The given version of the map at ``path``, or the latest, with its number."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    wanted = version if version is not None else stored.agg(F.max("version")).first()[0]
    rows = stored.where(F.col("version") == wanted).select("virtual_slot", "shard").distinct().collect()
    if not rows:
        raise ValueError(f"no version {wanted} of the slot map at {path}")
    return wanted, [shard for _, shard in sorted(rows)]


def assign_shards(df: DataFrame, slot_map: SlotMap, version: int) -> DataFrame:
    """Add ``shard`` and ``map_version`` to rows that have their ``virtual_slot``."""
    table = map_table(df.sparkSession, slot_map, version).withColumnRenamed("version", "map_version")
    return df.join(F.broadcast(table), "virtual_slot", "left")


def shard_evenly(records: DataFrame, keys: Sequence[str], shards: int, slots: int = SLOTS) -> DataFrame:
    """Put records with a ``size`` into ``shards`` of nearly equal total size.

    Starts from the even map, edits it once for the slots' sizes, and adds ``law``
    (``bytes``), ``shard``, ``slot`` (the record's place in its shard, gapless from 0),
    ``grown_shard`` (null: sizes decide, not the number of shards), ``virtual_slot`` and
    ``map_version``. Records equal in ``keys`` share a slot.
    """
    added = ("law", "shard", "slot", "grown_shard", "virtual_slot", "map_version")
    records = records.drop(*added)
    slotted = checkpointed(with_slots(records, keys, slots))
    held = {r[0]: (r[1], r[2]) for r in slotted.groupBy("virtual_slot").agg(F.sum("size"), F.count(F.lit(1))).collect()}
    slot_map = rebalanced(initial_map(shards, slots), {slot: size for slot, (size, _) in held.items()}, shards)
    begin, rows = [], [0] * shards
    for slot, shard in enumerate(slot_map):
        begin.append((slot, rows[shard]))
        rows[shard] += held.get(slot, (0, 0))[1]
    first = records.sparkSession.createDataFrame(begin, "virtual_slot int, first long")
    within = Window.partitionBy("virtual_slot").orderBy(*keys)
    placed = assign_shards(slotted, slot_map, version=2).withColumn("place", F.row_number().over(within) - 1)
    return placed.join(F.broadcast(first), "virtual_slot").select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first") + F.col("place")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
