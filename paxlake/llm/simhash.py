"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from paxlake.graphs.components import connected_components
from paxlake.llm.hamming_join import find_spanning_edges
from paxlake.llm.tasks import map_texts, materialize_and_release_shuffles
from paxlake.llm.text import content_hash
from paxlake.operators.joins import join_summary

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if over half the word shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` is a
    single shingle. A null text or one without words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text, lambda bodies: [_simhash(body, shingle_words) for body in bodies], "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Texts without words form one group. Duplicate rows are preserved.
    Null ids are passed through, and ``component_id`` is null only if every id in the component is null. Other columns
    are ignored.
    """
    fingerprints = materialize_and_release_shuffles(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    with_component_ids = fingerprints.join(
        _min_per_component(fingerprints, F.col("doc_id"), max_distance), "fingerprint"
    )
    return with_component_ids.select(
        "doc_id", "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the row's values, so
    the result does not depend on row order.

    Selection uses only the keys, and the keys of the rows to drop are materialised. If Spark can broadcast them, no
    text is shuffled; otherwise each text is shuffled once. An extra pass is needed only when a selected row has exact
    duplicates.
    """
    keyed_rows = docs.select(F.struct("*").alias("row")).withColumn(
        "row_key", content_hash(F.to_json("row"))
    )
    fingerprints = keyed_rows.select(
        "row.doc_id",
        "row_key",
        fingerprint("row.text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize_and_release_shuffles(fingerprints, "fingerprints")
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    representatives = _min_per_component(fingerprints, sort_key, max_distance)

    flagged_keys = join_summary(
        fingerprints.groupBy("fingerprint", "row_key").count(),
        representatives,
        ["fingerprint"],
    )
    flagged_keys = flagged_keys.withColumn(
        "is_chosen", F.col("row_key") == F.col("least.row_key")
    )
    duplicate_keys = materialize_and_release_shuffles(
        flagged_keys.filter("count > 1 OR NOT is_chosen").select(
            "row_key", "is_chosen"
        ),
        "surplus",
    )
    deduplicated = join_summary(keyed_rows, duplicate_keys, ["row_key"], "anti")
    if not (duplicated_representatives := duplicate_keys.filter("is_chosen")).isEmpty():
        deduplicated = deduplicated.union(
            join_summary(
                keyed_rows, duplicated_representatives, ["row_key"], "semi"
            ).dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``value`` in its connected component, as ``least``."""
    fingerprint_mins = materialize_and_release_shuffles(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least")), "distinct"
    )
    component_labels = connected_components(
        find_spanning_edges(fingerprint_mins, max_distance)
    ).toDF("fingerprint", "leader")
    labelled = fingerprint_mins.join(
        component_labels, "fingerprint", "left"
    ).withColumn("leader", F.coalesce("leader", "fingerprint"))
    labelled = materialize_and_release_shuffles(labelled, "led")
    component_mins = materialize_and_release_shuffles(
        labelled.groupBy("leader").agg(F.min("least").alias("least")), "components"
    )
    return labelled.drop("least").join(component_mins, "leader").drop("leader")


def _simhash(body: bytes, shingle_words: int) -> int:
    words = body.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    digests = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digest_batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        "big",
        signed=True,
    )
