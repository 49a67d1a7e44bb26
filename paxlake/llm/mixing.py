"""Temperature-based source mixing: upsample small sources and downsample large ones within a token budget."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.llm.tasks import materialize_and_release_shuffles
from paxlake.llm.text import WORD_PATTERN
from paxlake.operators.joins import join_summary
from paxlake.operators.ordered import apply_ordered_scan, total
from paxlake.operators.skew import find_skewed_keys

_BISECTION_STEPS = 50


def mix_sources(
    docs: DataFrame,
    *,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    token_budget: int | None = None,
    tokens: Column | None = None,
    columns: Sequence[str] = ("*",),
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Build the training mixture, with the selected ``columns`` and one row each time a document is sampled.

    Each ``source`` gets its budget from :func:`compute_source_budgets`. Its documents are hashed into blocks of about
    ``block_tokens``, the blocks are reshuffled every epoch, and the resulting stream is truncated at the budget.
    Sample counts within a source therefore differ by at most one, and a budget is exceeded by less than one document.

    Adds ``n_tokens`` (the word count by default), the source's ``weight``, the zero-based ``epoch``, the
    ``token_offset`` in the source's stream, and ``position``, that offset as a fraction of the budget. Ordering by
    ``position`` interleaves the sources according to their weights. Input columns with these names are replaced.

    Documents without tokens, including null texts, are dropped. A null source is treated as a separate source.
    Duplicate rows and rows with a null id get no special handling. The result depends only on the rows and ``seed``.
    """
    n_tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    token_counts = docs.select(
        F.struct(*columns).alias("row"),
        "source",
        n_tokens.cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    )
    token_counts = materialize_and_release_shuffles(token_counts, "counted").filter(
        "n_tokens > 0"
    )
    budgets = compute_source_budgets(
        token_counts, target_entropy, max_epochs, token_budget
    )

    block_index = F.pmod("lot", F.ceil(F.col("source_tokens") / block_tokens))
    docs_with_blocks = join_summary(token_counts, budgets, ["source"]).withColumn(
        "block", F.concat_ws(":", block_index, "source")
    )
    block_epochs = _explode_block_epochs(docs_with_blocks, seed)

    block_docs = docs_with_blocks.select("block", "lot", "row", "n_tokens", "weight")
    block_docs = apply_ordered_scan(
        block_docs,
        ["block"],
        lambda df, scan: scan(df, ["lot"], inner_offset=total(F.col("n_tokens"))),
        suspects=bool(find_skewed_keys(block_docs, ["block"])),
    )
    samples = block_docs.join(block_epochs, "block").withColumn(
        "token_offset", F.col("block_offset") + F.col("inner_offset")
    )
    samples = samples.filter("token_offset < budget").withColumn(
        "position", F.col("token_offset") / F.col("budget")
    )

    added_columns = ("n_tokens", "weight", "epoch", "token_offset", "position")
    passthrough_columns = [
        name
        for name in samples.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return samples.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *added_columns,
    )


def compute_source_budgets(
    token_counts: DataFrame,
    target_entropy: float,
    max_epochs: float,
    token_budget: int | None = None,
) -> DataFrame:
    """Compute ``source_tokens``, ``weight`` and ``budget`` per ``source`` from rows with positive ``n_tokens``.

    Weights are the token shares raised to the exponent from :func:`find_mixing_exponent`, then normalised. The total
    budget defaults to the corpus size. Budgets are rounded to whole tokens.
    """
    source_totals = materialize_and_release_shuffles(
        token_counts.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens")),
        "sources",
    )
    # Safe to collect: n tokens allow fewer than sqrt(2n) distinct sizes, regardless of the number of sources.
    histogram = (
        source_totals.groupBy("source_tokens")
        .count()
        .toArrow()
        .sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)

    total_budget = float(sizes @ counts) if token_budget is None else token_budget
    exponent = (
        find_mixing_exponent(sizes, counts, total_budget, target_entropy, max_epochs)
        if len(sizes)
        else 1.0
    )
    weight = F.pow("source_tokens", exponent) / (float(sizes**exponent @ counts) or 1.0)
    capped_budget = F.least(
        F.round(weight * total_budget).cast("long"),
        F.floor(F.col("source_tokens") * max_epochs),
    )
    return source_totals.withColumns({"weight": weight, "budget": capped_budget})


def find_mixing_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: float,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Find the exponent, from 1 (proportional weights) down to 0 (uniform), given ``counts`` sources of each size.

    The exponent is lowered until the normalised entropy of the weights reaches ``target_entropy``, or until lowering
    it further would push a source past ``max_epochs``.
    """
    if not 0 <= target_entropy <= 1:
        raise ValueError(
            "the target entropy is a share of the greatest possible, between 0 and 1"
        )
    if not 0 <= budget <= max_epochs * (sizes @ counts):
        raise ValueError(
            f"{max_epochs} epochs of {sizes @ counts:.0f} tokens cannot fill a budget of {budget:.0f}"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ counts >= target_entropy * np.log(
            counts.sum()
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= max_epochs

    return max(
        _bisect(meets_target_entropy, safe=0.0, wanted=1.0),
        _bisect(is_within_max_epochs, safe=1.0, wanted=0.0),
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies a monotonic predicate, which must hold at ``safe``."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def _explode_block_epochs(docs_with_blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per ``block`` and ``epoch`` whose starting ``block_offset`` is within the ``budget``."""
    blocks = docs_with_blocks.groupBy("source", "source_tokens", "budget", "block").agg(
        F.sum("n_tokens").alias("size")
    )
    last_epoch = F.floor(F.col("budget") / F.col("source_tokens")).cast("int")
    block_epochs = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    block_epochs = apply_ordered_scan(
        block_epochs.withColumn("turn", F.xxhash64(F.lit(seed), "epoch", "block")),
        ["source"],
        lambda df, scan: scan(
            df, ["epoch", "turn", "block"], block_offset=total(F.col("size"))
        ),
    )
    return block_epochs.filter("block_offset < budget").select(
        "block", "epoch", "block_offset", "budget"
    )
