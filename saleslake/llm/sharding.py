"""Placement of rows on shards by a permutation-filled lookup table."""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime: every step below it visits all slots before it repeats one.
TABLE_SIZE = 65_537


def claim_slots(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claimed it.

    Every shard has its own preference order: an offset and a step derived
    from its name.  The shards take turns; each claims its most preferred slot
    that is still free.  Shares differ by one slot at most, and a shard that
    joins or leaves moves few slots of the others.  The order of ``shards``
    does not matter to preferences, only to the order of turns, so names are
    sorted first.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, at least one")
    if len(shards) > table_size:
        raise ValueError("the table needs a slot for every shard")
    if table_size < 2 or any(table_size % k == 0 for k in range(2, isqrt(table_size) + 1)):
        raise ValueError("the table size must be prime, or a shard's steps could miss free slots")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at = {i: zlib.crc32(f"offset {shards[i]}".encode()) % table_size for i in turns}
    step = {i: 1 + zlib.crc32(f"step {shards[i]}".encode()) % max(1, table_size - 1) for i in turns}
    owner, free = [-1] * table_size, table_size
    while True:
        for i in turns:
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % table_size
            owner[at[i]] = i
            free -= 1
            if not free:
                return owner


def place_on_shards(
    rows: DataFrame,
    key: str,
    shards: Sequence[str],
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """``key`` of every row with its ``slot`` and ``shard``.

    The lookup table has ``table_size`` rows whatever the data's size, which
    bounds the broadcast; rows are placed where they are read, without a
    shuffle.  Rows with equal keys share a shard; null keys share one too.  An
    empty table gives an empty result.
    """
    slots = rows.sparkSession.range(1).select(
        F.posexplode(F.from_json(F.lit(json.dumps(claim_slots(shards, table_size))), "array<int>"))
        .alias("slot", "index"))
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    table = slots.select("slot", F.get(names, F.col("index")).alias("shard"))
    keyed = rows.select(
        F.col(f"`{key}`").alias(key),
        F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(table_size)).cast("int").alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select(key, "slot", "shard")
