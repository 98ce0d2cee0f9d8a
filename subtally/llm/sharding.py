"""Assigns rows to shards using Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard reassigns few rows
among the other shards. The table size is a parameter independent of the data. The lookup is a broadcast join, so
rows never pass through Python.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from subtally.sources.stores import TableStore

DEFAULT_TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 22


def make_shard_names(n_shards: int) -> list[str]:
    """Generate ``n_shards`` shard names. Existing names stay the same when the shard count grows."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def build_lookup_table(
    shards: Sequence[str], table_size: int = DEFAULT_TABLE_SIZE
) -> list[str]:
    """Build the slot-to-shard lookup table. Shards claim slots in name order, regardless of input order."""
    if (
        not shards
        or len(set(shards)) < len(shards)
        or not all(name and "," not in name for name in shards)
    ):
        raise ValueError("give one or more distinct shard names without commas")
    is_prime = table_size > 1 and all(
        table_size % divisor for divisor in range(2, isqrt(table_size) + 1)
    )
    if not is_prime or not len(shards) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"table_size must be a prime between the number of shards and {MAX_TABLE_SIZE}"
        )
    table = [""] * table_size
    round_robin = cycle(
        [(name, _slot_permutation(name, table_size)) for name in sorted(shards)]
    )
    for name, permutation in islice(round_robin, table_size):
        table[next(slot for slot in permutation if not table[slot])] = name
    return table


def _slot_permutation(name: str, table_size: int) -> Iterator[int]:
    """Generate a slot permutation from the shard name. The table size is prime, so any stride visits every slot."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: Column | str = "doc_id",
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any columns with those names.

    Only ``key`` is hashed, as a string, so its type does not matter. No rows are dropped: rows with equal keys share a
    shard, as do all rows with a null key. Set ``table_size`` to at least 100 times the number of shards.
    """
    shard_array = split(lit(",".join(build_lookup_table(shards, table_size))), ",")
    lookup_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(shard_array).alias("slot", "shard")
    )
    key = col(key) if isinstance(key, str) else key
    slot = pmod(xxhash64(key.cast("string")), lit(table_size)).cast("int")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    return slotted_df.join(
        broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(
    df: DataFrame,
    store: TableStore,
    name: str,
    shards: Sequence[str],
    key: Column | str = "doc_id",
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Write the :func:`assign_shards` output to table ``name``, partitioned by shard, and return the written table."""
    return store.write(
        name, assign_shards(df, shards, key, table_size), partition_by=["shard"]
    )
