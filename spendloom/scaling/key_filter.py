"""Shuffle-free pre-filtering of rows against a key set of any size.

Key hashes are stored in a Bloom filter, a table of 64-bit words capped at the broadcast threshold. The false positive
rate grows with the number of keys, but there are no false negatives. Candidate rows still need an exact comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from spendloom import settings
from spendloom.functions.columns import ColumnOrName, or_zero
from spendloom.scaling.lookup import LookupTable

HASH_COLUMN = "_hash"
CANDIDATE_COLUMN = "_suspect"

# Size of one row (a word and its index), as estimated by LookupTable.
_BYTES_PER_WORD = 24

# Each key sets three bits in its word. Their positions are the 6-bit slices of the hash at these offsets.
_BIT_OFFSETS = (58, 52, 46)


def with_hash(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Add :data:`HASH_COLUMN`, a hash of the keys. Equal keys, including nulls, have equal hashes."""
    return df.withColumn(HASH_COLUMN, xxhash64(*keys))


def flag_candidate_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add :data:`CANDIDATE_COLUMN`, which is false only if the row's keys have no match in ``other_df``."""
    cast_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
    return flag_candidate_hashes(with_hash(df, keys), with_hash(other_df, cast_keys))


def flag_candidate_hashes(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Replace :data:`HASH_COLUMN` with :data:`CANDIDATE_COLUMN`, false only if the hash is not in ``build_df``."""
    num_words = (
        settings.get_broadcast_threshold(probe_df.sparkSession) // _BYTES_PER_WORD
    )
    if not num_words:
        return probe_df.withColumn(CANDIDATE_COLUMN, lit(True)).drop(HASH_COLUMN)
    word_index = pmod(HASH_COLUMN, lit(num_words))
    one = lit(1).cast("long")
    bit_positions = (
        (shiftrightunsigned(HASH_COLUMN, offset) % 64).cast("int")
        for offset in _BIT_OFFSETS
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = LookupTable(
        build_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_marks"))
    )
    return (
        bloom_filter.join(probe_df.withColumn("_word", word_index), ["_word"], "left")
        .withColumn(CANDIDATE_COLUMN, or_zero("_marks").bitwiseAND(bitmask) == bitmask)
        .drop(HASH_COLUMN, "_word", "_marks")
    )
