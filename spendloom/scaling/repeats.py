"""Detection of rare duplicates in a large table without shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendloom.functions.columns import ColumnOrName
from spendloom.scaling.groups import apply_with_single_shuffle
from spendloom.scaling.key_filter import HASH_COLUMN, flag_candidate_hashes, with_hash


def flag_candidate_duplicates(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``CANDIDATE_COLUMN``, which is false only if the row's keys are unique under null-safe equality.

    Only the key hashes are shuffled. Collisions can cause false positives, but never false negatives.
    """

    def find_duplicates(hashes_df: DataFrame) -> DataFrame:
        return hashes_df.groupBy(HASH_COLUMN).count().filter(col("count") > 1)

    hashed_df = with_hash(df, keys)
    return flag_candidate_hashes(
        hashed_df,
        apply_with_single_shuffle(
            hashed_df.select(HASH_COLUMN),
            [HASH_COLUMN],
            find_duplicates,
            coalesce=False,
        ),
    )
