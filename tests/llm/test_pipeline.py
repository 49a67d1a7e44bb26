"""Test the corpus pipeline and the queries that have reference SQL. All insults and credentials are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import paxlake
from paxlake.catalog import get_reference_sql
from paxlake.llm import queries
from paxlake.llm.tasks import materialize_and_release_shuffles
from tests.compare import assert_matches_sql
from tests.llm.corpora import documents, make_df, random_text

QUESTION = random_text("question", 30)
STORY = random_text("story", 3000)


def write_corpus(spark, data_dir, docs_df) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, [(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    make_df(spark, [(None, None)], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (1, STORY + " You stupid worthless idiot, I will kill you."),
        (2, STORY),
        (3, STORY + " again"),
        (4, f"{random_text(4, 50)} {QUESTION}"),
        (5, f"{random_text(5, 50)} password=hunter2hunter2"),
        (6, random_text(6, 50)),
        (6, random_text(6, 50)),
        (7, None),
        (8, ""),
        (None, random_text(9, 50)),
    ]
    ids, texts = zip(*rows)
    docs_df = input_df = documents(spark, texts, ids).withColumn(
        "tags", F.create_map(F.lit("k"), F.lit(1))
    )
    data_dir = write_corpus(spark, tmp_path, docs_df)
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_and_release_shuffles(
            stage(spark, docs_df, data_dir), name
        )
        assert docs_df.dtypes == input_df.dtypes
        ids_per_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))

    assert ids_per_stage == [
        [0, 2, 3, 4, 5, 6, 6, 7, 8],
        [0, 2, 4, 5, 6, 7],
        [0, 2, 5, 6, 7],
        [0, 2, 5, 6, 7],
    ]
    mixture = {
        row.doc_id: row.text for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert mixture == {
        None: random_text(9, 50),
        2: STORY,
        5: f"{random_text(5, 50)} password=<SECRET>",
        6: random_text(6, 50),
    }


def test_interrupted_run_resumes_from_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def keep_odd_ids(spark, docs_df, data_dir):
        return docs_df.filter("doc_id % 2 = 1")

    def fail(spark, docs_df, data_dir):
        raise InterruptedError

    data_dir = write_corpus(spark, tmp_path / "in", documents(spark, "abcd"))
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_odd_ids), ("second", fail)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", keep_odd_ids)]
    )
    assert sorted(
        row.text for row in corpus_pipeline.run(spark, data_dir, output_dir).collect()
    ) == ["b", "d"]
    assert (
        corpus_pipeline.run(spark, f"{Path(data_dir).as_uri()}/", output_dir).count()
        == 2
    )
    with pytest.raises(ValueError, match="not made from"):
        corpus_pipeline.run(
            spark,
            write_corpus(spark, tmp_path / "other", documents(spark, "wxyz")),
            output_dir,
        )


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "query", [queries.warc_revisits, queries.exact_top_k, queries.substring_dedup]
)
def test_queries_match_reference_sql(spark, medium_data, query):
    assert_matches_sql(query(spark, medium_data), medium_data, get_reference_sql(query))


def test_other_modules_do_not_depend_on_llm_package():
    root = Path(paxlake.__file__).parent
    assert not [
        path
        for path in root.rglob("*.py")
        if root / "llm" not in path.parents and "paxlake.llm" in path.read_text()
    ]
