"""Tests for the corpus pipeline on a synthetic corpus with one injected test case per stage."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from guestlex import storage
from guestlex.llm.tasks import settle
from guestlex.operators.reports import create_local_table
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, random_text

FOOTER = "this footer is repeated on every page of the site"
TOXIC = range(100, 111)
WITH_FOOTER = range(200, 205)
COPIES = (301, 302)
LEAK = 400


def write_tables(spark, folder, texts, labels, items):
    tables = {
        "documents": documents(spark, texts).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_local_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted_folder(spark, tmp_path_factory):
    rng = random.Random(16)
    benchmark_text = random_text(rng, 25)
    original = random_text(rng, 200)
    texts = [
        *enumerate([*(random_text(rng, 30) for _ in range(50)), *EDGE_CASE_TEXTS]),
        (None, "no id"),
    ]
    texts += [(doc_id, f"{random_text(rng, 30)} vexmonger") for doc_id in TOXIC]
    texts += [(doc_id, f"{random_text(rng, 30)}\n{FOOTER}") for doc_id in WITH_FOOTER]
    texts += [
        (300, original),
        (301, original.upper()),
        (302, apply_random_edits(rng, original, 2)),
    ]
    texts += [
        (LEAK, f"{random_text(rng, 30)} {apply_random_edits(rng, benchmark_text, 3)}"),
        texts[0],
    ]
    labels = [
        *((doc_id, 0) for doc_id in range(50)),
        *((doc_id, 1) for doc_id in TOXIC[:-1]),
    ]
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), texts, labels, [(1, benchmark_text)]
    )


def test_each_stage_removes_only_its_injected_cases(spark, planted_folder):
    docs_df = spark.read.parquet(f"{planted_folder}/documents.parquet")
    expected_dtypes, remaining_ids = docs_df.dtypes, rows(
        docs_df.dropna(subset="doc_id"), "doc_id"
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [TOXIC, (), COPIES, (LEAK,)], strict=True
    ):
        docs_df = settle(stage(spark, docs_df, planted_folder))
        remaining_ids = [row for row in remaining_ids if row[0] not in removed_ids]
        assert (docs_df.dtypes, rows(docs_df, "doc_id")) == (
            expected_dtypes,
            remaining_ids,
        ), name
    assert rows(docs_df.filter(F.col("text").contains(FOOTER)), "doc_id") == [
        (WITH_FOOTER[-1],)
    ]
    assert docs_df.filter(~F.length("text").eqNullSafe(F.col("n_chars"))).isEmpty()
    assert (
        rows(pack_stage(spark, docs_df, planted_folder).filter("start = 0"), "doc_id")
        == remaining_ids
    )


def test_full_run_packs_one_document_per_duplicate_group_and_cleans_up_intermediate_files(
    spark, tmp_path
):
    rng = random.Random(17)
    exact_dup_text, near_dup_text = (
        "\n".join(random_text(rng, 20) for _ in range(10)) for _ in range(2)
    )
    texts = [
        *((doc_id, random_text(rng, 30)) for doc_id in range(50)),
        (50, random_text(rng, 120_000)),
        (51, None),
    ]
    texts += [(doc_id, f"{random_text(rng, 30)} vexmonger") for doc_id in TOXIC]
    texts += [(doc_id, exact_dup_text) for doc_id in range(200, 206)] + [
        (doc_id, apply_random_edits(rng, near_dup_text, 1))
        for doc_id in range(300, 310)
    ]
    labels = [
        *((doc_id, 0) for doc_id in range(50)),
        *((doc_id, 1) for doc_id in TOXIC),
    ]
    folder = write_tables(spark, tmp_path, texts, labels, [(1, random_text(rng, 25))])

    def list_parquet_files():
        return {
            path.name
            for path in Path(storage.get_shared_folder(spark)).rglob("*.parquet")
        }

    files_before = list_parquet_files()
    pieces_df = corpus_pipeline.run(spark, folder)
    assert rows(pieces_df.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in (*range(52), 205, 309)
    ]
    assert pieces_df.filter("doc_id = 50").count() > 120_000 / 1024
    assert list_parquet_files() - files_before == {
        Path(uri).name for uri in pieces_df.inputFiles()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
