"""Deterministic partitioning for reproducible model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 200_000


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition and sort by the unique ``keys``, independently of file layout and cluster configuration.

    MLlib seeds its random number generators per partition, so a seed alone does not make results reproducible.
    """
    return df.repartition(
        num_rows // ROWS_PER_PARTITION + MIN_PARTITIONS, *keys
    ).sortWithinPartitions(*keys)
