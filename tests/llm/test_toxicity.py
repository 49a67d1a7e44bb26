"""Test the abuse grammar and toxicity model training. All insults and threats are synthetic test data."""

import zlib
from collections import Counter

import pytest

from paxlake.llm import queries
from paxlake.llm.abuse_grammar import Grammar
from paxlake.llm.corpus import Corpus
from paxlake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from paxlake.llm.transducers import Arc, Transducer
from tests.llm.corpora import collect_by_id, documents, make_df, random_text

GRAMMAR = Grammar()
LABELS_SCHEMA = "doc_id long, toxic int"


def weight(text):
    return sum(clause.weight for clause in GRAMMAR.matched_clauses(text))


def test_composition_multiplies_weights_along_paths_and_sums_across_paths():
    a_to_x_or_y = Transducer(
        0, [Arc(0, "a", "x", 0, 2.0), Arc(0, "a", "y", 0, 3.0)], [0]
    )
    exactly_one_y = Transducer(
        0, [Arc(0, "x", "x", 0), Arc(0, "y", "y", 1, 5.0), Arc(1, "x", "x", 1)], [1]
    )
    assert a_to_x_or_y.compose(exactly_one_y).weigh([{"a": 1.0}] * 3) == 3 * (
        2 * 2 * 3 * 5
    )
    assert a_to_x_or_y.compose(exactly_one_y).weigh([{"b": 1.0}]) == 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("what an idiot", 0.5),
        ("You are an IDIOT", 1.5 + 0.5),
        ("he is an idiot", 0.6 * 1.5 + 0.5),
        ("you are not an idiot", 0.1 * 2),
        ("you aren’t an idiot", 0.1 * 2),
        ("the letter said you are an idiot", 0.25 * 2),
        ("“Listen. You are an idiot.”", 0.25 * 2),
        ('an open " mark\nyou are an idiot', 2),
        ("Thank you. What an idiot", 0.5),
        ("Not now. You are an idiot", 2),
        ("No, you idiot", 2),
        ("You, sir, are an idiot", 2),
        ("not smart but stupid", 0.8 * 0.5),
        ("I said you are an idiot", 2),
        ("I was told you are an idiot", 0.25 * 2),
        ("she wrote: you are an idiot", 0.25 * 2),
        ("she claims I said you are an idiot", 0.25 * 2),
        ("she said hello but you are an idiot", 2),
        ('"Nice, but you are an idiot"', 0.25 * 2),
        ('A 5" disk? You are an idiot', 2),
        ("I will kill you", 2 + 1.5),
        ("I will never kill you", 0.1 * 3.5),
        ("you should die", 2),
        ("I will kill the process", 0),
        ("die Katze scumble stupidly", 0),
    ],
)
def test_clause_weight_depends_on_target_negation_and_reported_speech(text, expected):
    assert weight(text) == pytest.approx(expected)


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("you are an 1d10t", "you are an idiot"),
        ("You id!ot! A$$HOLE", "you idiot! asshole"),
        ("you are stuuuupid", "you are stupid"),
        ("you are a f*ol and a foooool", "you are a fool and a fool"),
        ("you m.o.r.o.n.s", "you morons"),
        ("I will k i l l you", "I will kill you"),
        ("you are not a m0r0n", "you are not a moron"),
        ("you lo\u200bser", "you loser"),
        ("you ｉｄｉｏｔ", "you idiot"),
        ("you m\N{CYRILLIC SMALL LETTER O}ron", "you moron"),
    ],
)
def test_obfuscated_word_has_same_weight_as_plain_word(disguised, plain):
    assert weight(disguised) == weight(plain) > 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("I'll beat you to it", 0),
        ("I will shoot you an email", 0),
        ("You can take out the trash", 0),
        ("you should tune the garbage collector", 0),
        ("you must kill your server", 0),
        ("you will root for a looser fit, 9f00l7", 0),
        ("I'll beat you to death", 0.4 * 3.5),
        ("take out the trash, you idiot", 2),
        ("you trash can go away", 0.6 * 2),
    ],
)
def test_idiom_exempts_only_the_word_it_contains(text, expected):
    assert weight(text) == pytest.approx(expected)


def test_default_model_distinguishes_abuse_from_harmless_mentions(spark):
    abusive = ["You are a pathetic moron.", "I am going to find you and kill you."]
    harmless = [
        "Take out the trash.",
        "You are not stupid.",
        'She said "you idiot" and left.',
        None,
        "",
    ]
    rows_by_id = collect_by_id(score_toxicity(documents(spark, abusive + harmless)))
    assert [rows_by_id[doc_id].score >= TOXICITY_THRESHOLD for doc_id in range(7)] == [
        True
    ] * 2 + [False] * 5
    assert all(0 < row.score < 1 for row in rows_by_id.values())


def test_drop_toxic_scans_full_text_and_keeps_edge_case_rows(spark):
    clean_rows = [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(0, 100_000)),
    ]
    ids, texts = zip(
        *clean_rows,
        (5, random_text(1, 100_000) + " you stupid worthless idiot, I will kill you"),
    )
    clean_df = drop_toxic(documents(spark, texts, ids))
    assert Counter(clean_df.collect()) == Counter(
        documents(spark, texts[:-1], ids[:-1]).collect()
    )


def test_fit_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    def make_toxic_text(seed):
        return f"{random_text(seed, 100)} " + ". ".join(
            f"grob{word[1:]}" for word in random_text(-seed, 3).split()
        )

    near_duplicates = [
        f"{make_toxic_text(1)} garden garden garden {i}" for i in range(40)
    ]
    texts = [
        *map(make_toxic_text, range(1, 21)),
        *near_duplicates,
        *(random_text(seed, 100) for seed in range(100, 300)),
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (70, None),
        (999, 1),
    ]
    model = fit_toxicity(documents(spark, texts), make_df(spark, labels, LABELS_SCHEMA))

    assert list(model.stems) == ["grob"]
    rows_by_id = collect_by_id(
        score_toxicity(
            documents(
                spark, [make_toxic_text(500), random_text(501, 100) + " garden garden"]
            ),
            model,
        )
    )
    assert rows_by_id[0].score > 0.9 and rows_by_id[1].score < 0.05


def test_fit_returns_default_model_without_training_examples(spark):
    assert (
        fit_toxicity(documents(spark, ["a"]), make_df(spark, [], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert (
        fit_toxicity(documents(spark, []), make_df(spark, [(0, 1)], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(documents(spark, [])).collect() == []


def test_meets_precision_and_recall_targets_on_held_out_documents(spark, large_data):
    rows_by_id = collect_by_id(queries.toxicity(spark, large_data))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    assert not any(
        rows_by_id[label.doc_id].held_out
        for label in Corpus(spark, large_data).training_labels.collect()
    )

    labels = spark.read.parquet(f"{large_data}/labels.parquet").collect()
    confusion_matrix = Counter(
        (label.toxic, rows_by_id[label.doc_id].predicted)
        for label in labels
        if rows_by_id[label.doc_id].held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
