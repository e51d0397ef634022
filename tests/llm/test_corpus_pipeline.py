"""Test that each stage drops or modifies the expected rows and retains clean documents."""

import random

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from skiprank.plans.scratch import materialize
from tests.llm.prose import apply_random_edits, words
from tests.support import collect_sorted_tuples, write_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, row string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_input_tables(path, **tables):
    for name, schema in SCHEMAS.items():
        write_table(
            path / f"{name}.parquet", tables.get(name, []), StructType.fromDDL(schema)
        )
    return str(path)


@pytest.fixture
def planted(spark, tmp_path):
    """Write a synthetic corpus and return its path.

    It has 100 clean texts (one very long), 30 toxic texts, 2 duplicates, a leaked benchmark item,
    a text containing a date, and edge-case rows.
    """
    rng = random.Random(1)
    item = words(rng, 20)
    texts = [words(rng, 100, 500) for _ in range(100)]
    texts[2] = words(rng, 100_000, 500)
    texts += [words(rng, 30, 500) + ["blarg"] for _ in range(30)]
    texts += [texts[0], apply_random_edits(rng, texts[1], 1), words(rng, 50) + item]
    texts += [[*words(rng, 30), "May 1, 1990"]]
    docs = [
        (n, t, "en", "ab"[n % 9 == 0], len(t), "x")
        for n, t in enumerate(map(" ".join, texts))
    ]
    docs += [docs[5], (None, "no id", *[None] * 4), (200, *[None] * 5)]
    labels = [(n, int(n >= 100)) for n in range(20, 120)]
    return write_input_tables(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, " ".join(item))]
    )


def test_each_stage_produces_expected_rows(spark, planted):
    stage_dfs = [spark.read.parquet(f"{planted}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], planted), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    rows = [collect_sorted_tuples(df, *stage_dfs[0].columns) for df in stage_dfs]
    affected_ids = [
        sorted(row[0] for row in set(old) - set(new))
        for old, new in zip(rows, rows[1:5])
    ]
    assert affected_ids == [list(range(100, 130)), [130, 131], [132], [133]]
    assert len(rows[4]) == len(set(rows[4])) == len(rows[3]) == 103
    assert all(
        n_chars in (None, len(text or "")) for _, text, _, _, n_chars, _ in rows[4]
    )
    assert set(rows[5]) < set(rows[4]) and len(rows[5]) > 50
    assert collect_sorted_tuples(stage_dfs[5], "position") == [
        (n,) for n in range(len(rows[5]))
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, write_input_tables(tmp_path)))
        == []
    )
