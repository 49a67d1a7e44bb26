"""Backfill late-arriving data into selected month partitions, leaving other partitions unchanged."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from paxlake.operators.dedupe import merge_batches
from paxlake.sources.parquet_table import UNKNOWN_MONTH, ParquetTable


def backfill(table: ParquetTable, batch_df: DataFrame, months: Sequence[str]) -> None:
    """Rewrite each of ``months`` as the deduplicated union of its existing rows and the batch's rows for that month.

    Other partitions are neither read nor written.
    """
    for month in months:
        if month != UNKNOWN_MONTH and not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
            raise ValueError(f"expected a month as YYYY-MM, got {month!r}")
    late_df = batch_df.filter(table.months.value.isin(*months))
    table.rewrite(
        lambda existing_df: merge_batches(existing_df, late_df), months, distinct=True
    )
