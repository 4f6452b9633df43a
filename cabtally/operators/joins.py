"""Skew-resistant joins between a large table and a narrow lookup table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cabtally.sources.scratch import materialize

# A lookup is broadcast only if its measured size as a hash table is within this limit.
BROADCAST_BYTES = 64 * 1024 * 1024
WORD_BYTES = 8
HASH_ENTRY_BYTES = 5 * WORD_BYTES

# Shuffle joins salt each hot key into slices of about this many rows. Key frequencies are estimated from a sample.
ROWS_PER_SLICE = 1_000_000
PROBE_ROWS_PER_SALT = 1_000

# Only this many of the most frequent keys are salted. Any other key has under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

# Maximum Bloom filter size in words (56 MB when broadcast). The hash of each lookup key sets one bit.
SIEVE_WORDS = 2**20

# At this many keys per word, the Bloom filter still rejects 60% of non-matching rows.
MAX_KEYS_PER_BLOOM_WORD = 32


def estimate_broadcast_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory broadcast size from its rows, since its files may be heavily compressed."""
    row_bytes = sum(
        (_value_bytes(F.col(field.name), field.dataType) for field in table.schema),
        HASH_ENTRY_BYTES,
    )
    return table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0


def _value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            2 * WORD_BYTES,
        )
    if isinstance(kind, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value)).cast("bigint") + 2 * WORD_BYTES
    if isinstance(kind, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + _value_bytes(x, kind.elementType),
        )
        return F.zeroifnull(data_bytes) + 3 * WORD_BYTES
    if isinstance(kind, MapType):
        raise TypeError(f"A lookup cannot hold a column of type {kind.simpleString()}")
    return WORD_BYTES


@dataclass(frozen=True)
class Lookup:
    """A narrow lookup table to join to a large table, with a flag for whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of_stored(cls, table: DataFrame) -> Self:
        """Create a lookup from a table that is cheap to reread, measuring its broadcast size."""
        return cls(table, estimate_broadcast_bytes(table) <= BROADCAST_BYTES)

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Create a lookup by materializing a derived table and measuring its broadcast size."""
        return cls.of_stored(materialize(table))

    def no_larger(self, table: DataFrame) -> Self:
        """Reuse this lookup's broadcast decision for a table of similar width and no more rows, e.g. its aggregate."""
        return replace(self, table=table)

    def select(self, *columns: Column | str) -> Self:
        """Select or rename the lookup's columns."""
        return self.no_larger(self.table.select(*columns))

    def where(self, condition: Column | str) -> Self:
        """Filter the lookup by a condition."""
        return self.no_larger(self.table.where(condition))

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join like `df.join(table, keys, how)`, for inner, left, semi and anti joins.

        A small lookup is broadcast, so `df` is not shuffled. A large one uses a shuffle join that salts the
        hot keys of `df`, unless `df` is a stream, whose keys cannot be counted in advance.
        Semi and anti joins shuffle only the rows that pass a fixed-size Bloom filter built from the lookup's keys.
        """
        keys = list(keys)
        if self.is_small:
            return df.join(F.broadcast(self.table), keys, how)
        return (
            self._sifted_join(df, keys, how)
            if how in ("semi", "anti")
            else self._shuffle_join(df, keys, how)
        )

    def join_to_few(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like `join_to`, but Bloom-filter every join type, for rows that are costly to shuffle and rarely match.

        The Bloom filter is skipped if the lookup has so many keys that most rows would pass it anyway.
        """
        if self.is_small or self.table.count() > SIEVE_WORDS * MAX_KEYS_PER_BLOOM_WORD:
            return self.join_to(df, keys, how)
        return self._sifted_join(df, list(keys), how)

    def _sifted_join(self, df: DataFrame, keys: list[str], how: str) -> DataFrame:
        # Skip the Bloom filter if the key types differ, since equal keys would hash differently.
        if df.select(*keys).dtypes != self.table.select(*keys).dtypes:
            return self._shuffle_join(df, keys, how)
        candidates, unmatched_df = _split_by_bloom_filter(df, self.table, keys)
        joined_df = self._shuffle_join(candidates, keys, how)
        return (
            joined_df.unionByName(unmatched_df, allowMissingColumns=True)
            if how in ("left", "anti")
            else joined_df
        )

    def _shuffle_join(self, df: DataFrame, keys: list[str], how: str) -> DataFrame:
        if df.isStreaming or (hot_keys := _find_hot_keys(df, keys)).isEmpty():
            return df.join(self.table.hint("merge"), keys, how)
        return _salted_join(df, self.table, keys, how, hot_keys)


def changed_keys_filter(
    changes: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps stored rows whose keys are in `changes`. It shuffles only if many keys changed."""
    get_changed_keys = cache(lambda: Lookup.of(changes.select(*keys).distinct()))
    return lambda stored_df: get_changed_keys().join_to(stored_df, keys, "semi")


def _split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `table` and rows that definitely do not."""
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = table.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.where(may_match).drop("_word", "_bits"), joined_df.where(
        ~may_match
    ).drop("_word", "_bits")


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate the hot keys and how many salts each needs. The estimates affect load balancing, not the result."""
    samples_per_salt = min(PROBE_ROWS_PER_SALT, ROWS_PER_SLICE)
    return materialize(
        df.sample(samples_per_salt / ROWS_PER_SLICE, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / samples_per_salt).alias("_slices"))
        .where("_slices > 1")
        .orderBy(F.desc("_slices"))
        .limit(MAX_HOT_KEYS)
        .select(F.struct(*keys).alias("_key"), "_slices")
    )


def _salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    def with_salt_count(side_df: DataFrame) -> DataFrame:
        # Structs compare null fields as equal, so frequent null keys are salted like any other hot key.
        joined_df = side_df.withColumn("_key", F.struct(*keys)).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined_df.drop("_key").fillna({"_slices": 1})

    # Salting by input partition id spreads even identical rows and, unlike a random salt, is stable on task retries.
    salt = F.pmod(F.xxhash64("_origin"), F.col("_slices"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    left = with_salt_count(df.withColumn("_origin", F.spark_partition_id())).withColumn(
        "_salt", salt
    )
    right = with_salt_count(table).withColumn("_salt", all_salts).drop("_slices")
    return (
        left.drop("_origin", "_slices")
        .join(right.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )
