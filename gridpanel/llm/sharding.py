"""Shard rows by jump consistent hashing (Lamping and Veach, 2014), using built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridpanel.llm.ranks import ranked

# The multiplier of the paper's linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

# A key needs about ln(num_shards) jumps. The probability that any 64-bit key exceeds this limit is below 1e-30.
_MAX_JUMPS = 128
_LOW_32_BITS_MASK = 2**32 - 1


def compute_shard_id(df: DataFrame, key: str, num_shards: int) -> Column:
    """Return the zero-based shard id for each row's ``key``. Adding a shard moves only that shard's share of the keys.

    Integer keys are used directly as the seed, as in the paper. Other keys are hashed with XXH64, and nulls use 0.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")
    key_col = F.col(key)
    seed = (
        key_col.cast("long")
        if isinstance(df.schema[key].dataType, IntegralType)
        else F.xxhash64(key_col)
    )
    zero = F.lit(0).cast("long")

    def jump(acc: Column, _: Column) -> Column:
        state = _next_lcg_state(acc.state)
        next_shard = F.floor(
            (acc.ahead + 1) * (float(2**31) / (F.shiftrightunsigned(state, 33) + 1))
        )
        return F.when(
            acc.ahead < num_shards, _jump_state_struct(state, acc.ahead, next_shard)
        ).otherwise(acc)

    initial_state = _jump_state_struct(
        F.when(key_col.isNull(), zero).otherwise(seed), zero, zero
    )
    return F.aggregate(
        F.array_repeat(zero, min(num_shards, _MAX_JUMPS)), initial_state, jump
    ).shard.cast("int")


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its zero-based position within the shard in key order.

    Equal keys share a shard, so sharding by text co-locates duplicates; they get consecutive slots in input order.
    Null keys sort first in shard 0. Other columns are not inspected, so nulls and long texts pass through. Existing
    ``shard`` or ``slot`` columns are overwritten, and empty input gives empty output.
    """
    ranked_df, _ = ranked(df, [F.col(key)], compute_shard_id(df, key, num_shards))
    sharded_row = (
        F.col("row").withField("shard", F.col("group")).withField("slot", F.col("rank"))
    )
    return ranked_df.select(sharded_row.alias("row")).select("row.*")


def write_shards(df: DataFrame, key: str, num_shards: int, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by the key.

    Uses a single shuffle, which splits a large shard or a hot key across multiple tasks and files.
    """
    sharded_df = df.withColumn("shard", compute_shard_id(df, key, num_shards)).hint(
        "rebalance", "shard"
    )
    sharded_df.sortWithinPartitions("shard", key).write.partitionBy("shard").parquet(
        output_dir
    )


def find_rows_to_reshard(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when scaling up to ``new_num_shards``, with their new ``shard``. Needs no shuffle."""
    return df.withColumn("shard", compute_shard_id(df, key, new_num_shards)).where(
        F.col("shard") >= num_shards
    )


def _jump_state_struct(state: Column, shard: Column, next_shard: Column) -> Column:
    return F.struct(
        state.alias("state"), shard.alias("shard"), next_shard.alias("ahead")
    )


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * LCG_MULTIPLIER + 1`` mod 2^64 in 16-bit limbs, as direct multiplication raises on overflow."""
    low, high = F.lit(1), F.lit(0)
    for shift in range(0, 64, 16):
        limb = F.shiftrightunsigned(state, shift).bitwiseAND(0xFFFF)
        factor = LCG_MULTIPLIER << shift
        low = low + limb * (factor & _LOW_32_BITS_MASK)
        high = high + limb * (factor >> 32 & _LOW_32_BITS_MASK)
    return F.shiftleft(high + F.shiftright(low, 32), 32).bitwiseOR(
        low.bitwiseAND(_LOW_32_BITS_MASK)
    )
