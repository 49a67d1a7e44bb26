"""Readers for a corpus stored as a directory of ``<name>.parquet`` tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FOLDS, _HELD_OUT_FOLD = 4, 2


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout split used only for evaluation. False for null IDs."""
    return (F.crc32(F.col(id_col).cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def training_labels(self) -> DataFrame:
        """Labels (``doc_id``, ``toxic``), excluding the holdout split."""
        return self._read("labels").filter(~is_held_out())

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (``item_id``, ``text``) that must be excluded from training data."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors (``vec_id``, ``embedding``)."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages (``page_id``, ``url``, ``html``)."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
