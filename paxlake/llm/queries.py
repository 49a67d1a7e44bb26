"""Queries that run each corpus operator on its full table, summarising texts and spans as counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxlake.llm import warc
from paxlake.llm.corpus import Corpus, is_held_out
from paxlake.llm.decontamination import find_leaks
from paxlake.llm.license_scan import find_licenses
from paxlake.llm.mixing import mix_sources
from paxlake.llm.simhash import find_near_duplicate_groups
from paxlake.llm.substring_dedup import remove_repeated_words
from paxlake.llm.suffix_array_dedup import remove_repeated_bytes
from paxlake.llm.tasks import materialize_and_release_shuffles
from paxlake.llm.top_k import quantize, top_k_search
from paxlake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from paxlake.sources.scratch import new_scratch_uri


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus and summarise the result per document."""
    return remove_repeated_bytes(Corpus(spark, folder).documents, min_bytes=200).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        Corpus(spark, folder).documents, shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def temperature_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample order for a training run with rebalanced sources and a token budget of the corpus size."""
    return mix_sources(Corpus(spark, folder).documents, columns=("doc_id", "source"))


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through deduplicated WARC archives, resolving each revisit to the page that stores its payload."""
    archive_uri = new_scratch_uri(spark, "warc")
    warc.write_archives(
        warc.pages_to_captures(Corpus(spark, folder).pages),
        archive_uri,
        min_revisit_bytes=1000,
    )
    headers = warc.read_archives(spark, archive_uri).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
    )
    return warc.resolve_revisits(
        materialize_and_release_shuffles(headers, "headers"),
        inherited=["payload_bytes"],
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a grammar fitted on the training labels, excluding the held-out set."""
    corpus = Corpus(spark, folder)
    return score_toxicity(
        corpus.documents, fit_toxicity(corpus.documents, corpus.training_labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, ranked by the inner product of the quantised vectors."""
    vectors = Corpus(spark, folder).embeddings.select(
        "vec_id", quantize("embedding", scale=64).alias("vector")
    )
    return top_k_search(vectors, is_query=F.col("vec_id") % 20 == 0, k=20)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once in the corpus and summarise the result per document."""
    return remove_repeated_words(Corpus(spark, folder).documents, min_words=35).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and the names of all licences detected in it."""
    best_match = F.get("licenses", 0)
    return find_licenses(Corpus(spark, folder).documents).select(
        "doc_id",
        *(
            best_match[field].alias(field)
            for field in ("license", "category", "coverage")
        ),
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses.license", ",").alias("licenses"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited, and list the matched items."""
    corpus = Corpus(spark, folder)
    item_ids = F.array_distinct("leaks.item_id")
    return find_leaks(corpus.documents, corpus.benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(item_ids).alias("n_items"),
        F.array_min("leaks.edits").alias("min_edits"),
        F.array_join(item_ids.cast("array<string>"), ",").alias("item_ids"),
    )


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
