"""Toxicity scoring based on abusive clauses, with a lexicon and calibration that can be fitted to labelled data."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.llm.abuse_grammar import Grammar, tokenize_words
from paxlake.llm.tasks import map_texts, materialize_and_release_shuffles
from paxlake.llm.text import word_codes

TOXICITY_THRESHOLD = 0.3

_STEM_LENGTHS = range(3, 9)
_MIN_STEM_SHARE = 0.01
_MIN_STEM_PRECISION = 0.75
_SKETCH_WORDS = 4
_PRIOR_STRENGTH = 0.1
_FIT_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult ``stems`` and the logistic regression coefficients that map clause weights to log odds.

    The coefficients apply to the intercept, the log of a text's total clause weight, and the log of its weight per
    hundred words. The default model uses only the grammar's English lexicon and needs no labels.
    """

    stems: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 0.6)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and matched ``clauses`` (``number`` and ``weight``).

    The score depends only on the row's full ``text``. Null or empty text scores the same as text with no matches.
    Null ids and duplicate rows are preserved, and extra columns are ignored.
    """
    return docs.select("doc_id", _score_texts(model).alias("found")).select(
        "doc_id", "found.score", "found.clauses"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score_texts(model)["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_stems: int = 2000,
) -> ToxicityModel:
    """Learn stems and coefficients from at most ``max_examples`` labelled documents, sampled by a hash of their id.

    Stems are selected from the ``max_stems`` candidates with the highest support, which bounds the model size.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Labels with a null in either are ignored, and conflicting labels
    resolve to toxic. Returns the default model unless both classes are present.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    class_counts = [row["count"] for row in examples.groupBy("toxic").count().collect()]
    if len(class_counts) < 2:
        return ToxicityModel()
    # Scale the minimum gain with the sample size, since more examples share a stem by chance in larger samples.
    stems = _learn_stems(
        examples, max_stems, min_gain=max(2, round(math.log10(sum(class_counts))))
    )
    features_df = examples.select(
        "toxic", _score_texts(ToxicityModel(stems))["features"].alias("features")
    )
    targets, features = map(np.array, zip(*sorted(features_df.collect())))
    return ToxicityModel(stems, _fit_coefficients(features, targets))


def _score_texts(model: ToxicityModel) -> Column:
    grammar = Grammar(model.stems)
    coefficients = np.array(model.coefficients)

    def score_batch(bodies: list[bytes]) -> Iterator[tuple]:
        for body in bodies:
            clauses = list(grammar.matched_clauses(body.decode(errors="replace")))
            weight = sum(clause.weight for clause in clauses)
            density = 100 * weight / len(body.split()) if clauses else 0.0
            features = [1.0, *np.log1p([weight, density])]
            yield _sigmoid(coefficients @ features), clauses, features

    clauses_type = "array<struct<number: int, weight: double>>"
    return map_texts(
        "text",
        score_batch,
        f"struct<score: double, clauses: {clauses_type}, features: array<double>>",
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return labelled texts, deduplicated by MinHash sketch so that heavily copied texts do not bias the stems."""
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))

    def compute_sketches(bodies: list[bytes]) -> list[bytes]:
        return [
            np.unique(word_codes(body.split()))[:_SKETCH_WORDS].tobytes()
            for body in bodies
        ]

    sketch_groups = texts.withColumn(
        "sketch", map_texts("text", compute_sketches, "binary")
    ).groupBy("sketch", "toxic")
    return materialize_and_release_shuffles(
        sketch_groups.agg(F.min(F.struct("doc_id", "text")).alias("one")).select(
            "toxic", "one.*"
        ),
        "examples",
    )


def _learn_stems(
    examples: DataFrame, max_stems: int, min_gain: int
) -> dict[str, float]:
    """Learn word prefixes that are frequent in toxic texts missed by the seed lexicon, but not in clean texts.

    Uses greedy set cover: each stem must add at least ``min_gain`` uncovered toxic texts, net of its clean matches.
    Stems are weighted by precision.
    """
    stems = map_texts(
        "text", lambda bodies: map(_extract_frequent_stems, bodies), "array<string>"
    )
    false_negatives = examples.filter("toxic = 1").filter(
        F.size(_score_texts(ToxicityModel())["clauses"]) == 0
    )
    training_df = false_negatives.union(examples.filter("toxic = 0"))
    doc_stems = training_df.select("doc_id", "toxic", stems.alias("stems")).withColumn(
        "stem", F.explode("stems")
    )
    stem_stats = doc_stems.groupBy("stem").agg(
        F.collect_list(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("toxic_ids"),
        F.count_if(F.col("toxic") == 0).alias("clean"),
        F.avg("toxic").alias("precision"),
    )
    support = F.size("toxic_ids") - F.col("clean")
    predictive_stems = stem_stats.filter(
        (support >= min_gain) & (F.col("precision") >= _MIN_STEM_PRECISION)
    )
    candidates = {
        row.stem: row
        for row in predictive_stems.orderBy(support.desc(), "stem").take(max_stems)
    }

    stem_weights, uncovered_ids = {}, {
        stem: set(row.toxic_ids) for stem, row in candidates.items()
    }
    while uncovered_ids:
        best_stem = max(
            uncovered_ids,
            key=lambda stem: (
                len(uncovered_ids[stem]) - candidates[stem].clean,
                len(stem),
                stem,
            ),
        )
        stem_weights[best_stem] = candidates[best_stem].precision
        remaining_ids = {
            stem: ids - uncovered_ids[best_stem] for stem, ids in uncovered_ids.items()
        }
        uncovered_ids = {
            stem: ids
            for stem, ids in remaining_ids.items()
            if len(ids) - candidates[stem].clean >= min_gain
        }
    return stem_weights


def _extract_frequent_stems(body: bytes) -> list[str]:
    words = tokenize_words(body.decode(errors="replace"))
    min_count = _MIN_STEM_SHARE * len(words)
    stems = []
    for length in _STEM_LENGTHS:
        counts = Counter([word[:length] for word in words if len(word) >= length])
        stems += [stem for stem, count in counts.items() if count >= min_count]
        words = [word for word in words if counts.get(word[:length], 0) >= min_count]
    return stems


def _fit_coefficients(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the default coefficients."""
    prior = coefficients = np.array(ToxicityModel().coefficients)
    for _ in range(_FIT_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - targets) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
