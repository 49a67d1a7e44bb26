"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row key body copies home score clauses found leaks secrets masked fingerprint row_key least "
    "lot block budget spans kept licenses payload payload_digest record_id date is_query floor"
).split()


def random_text(seed, num_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random text in which each word is a vocabulary index encoded as letters."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "bakotimusy")
    return " ".join(
        "z" + str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(num_words)
    )


def make_df(spark, rows, schema: str, partitions: int = 3):
    """Create a repartitioned DataFrame with extra columns that expose name collisions and quoting bugs."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    for name in [*COLLIDING_COLUMNS, "odd.name"]:
        if name not in arrow_schema.names:
            table = table.append_column(
                name, pa.array([name] * len(table), pa.string())
            )
    return spark.createDataFrame(table).repartition(partitions)


def documents(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return make_df(
        spark,
        [
            (doc_id, text, "en", "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}
