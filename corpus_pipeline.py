"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the Spark session, the previous stage's output, and the corpus directory holding the other tables.
All stages but the last preserve the input schema. See each operator for its handling of nulls, ties and duplicates.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from paxlake.llm.corpus import Corpus
from paxlake.llm.decontamination import drop_contaminated
from paxlake.llm.mixing import mix_sources
from paxlake.llm.secret_scan import redact_secrets
from paxlake.llm.simhash import drop_near_duplicates
from paxlake.llm.toxicity import drop_toxic, fit_toxicity
from paxlake.session import build_session
from paxlake.sources.filesystem import Folder
from paxlake.sources.parquet_table import ParquetTable, IdempotencyKey
from paxlake.sources.scratch import scratch_scope, new_scratch_uri


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the training labels and drop the documents it classifies as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, Corpus(spark, sf_dir).training_labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials but keep the document, since the remaining text is still useful for training."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources, returning one row per document occurrence with its position in the training order."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("temperature_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Build the training mixture for a corpus, checkpointing each stage to Parquet for the next stage to read.

    Tables are written under ``output``, or to the shared scratch directory by default. If ``output`` already contains
    completed stages, the run resumes after the last one. Raises ``ValueError`` if they were built from a different
    corpus directory; changes to the files within that directory are not detected.
    """
    output = output or new_scratch_uri(spark, "pipeline")
    docs = Corpus(spark, sf_dir).documents
    idempotency_key = IdempotencyKey("corpus", Folder(spark, sf_dir).qualified_uri)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        table = ParquetTable(spark, f"{output}/{stage_number}_{name}")
        if not table.exists():
            with scratch_scope(spark):
                table.replace(stage(spark, docs, sf_dir), receipt=idempotency_key)
        elif not table.has_stored(idempotency_key):
            raise ValueError(f"{table.uri} was not made from {sf_dir}")
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into a training mixture."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.corpus, options.output)
