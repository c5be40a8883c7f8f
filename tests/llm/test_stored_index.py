"""Tests for saving, loading and appending to a learned-partition index, checked against brute-force search."""

from pathlib import Path

import pytest

from guestlex import storage
from guestlex.llm.learned_partitions import build_index, search
from guestlex.llm.stored_index import add_vectors, load_index, save_index
from tests.helpers import rows
from tests.llm.test_learned_partitions import (
    brute_force,
    generate_clustered_vectors,
    recall,
    make_vectors,
)


def test_add_vectors_recovers_from_failure_and_is_idempotent_and_append_only(
    spark, output, monkeypatch
):
    points = generate_clustered_vectors(1200, 12, seed=6)
    vectors = make_vectors(spark, list(enumerate(points.tolist())))
    save_index(build_index(vectors.filter("vec_id < 700"), n_partitions=12), output)
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(output).rglob("*.parquet")
    }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "write_bytes", lambda *_: 1 / 0)
        add_vectors(vectors, output)
    assert load_index(spark, output).rows.count() == 700

    add_vectors(vectors, output)
    all_files = set(Path(output).rglob("*"))
    index = add_vectors(vectors, output)
    assert set(Path(output).rglob("*")) == all_files
    assert {path: path.stat().st_mtime_ns for path in initial_mtimes} == initial_mtimes
    assert (
        rows(index.rows, "vec_id") == [(vec_id,) for vec_id in range(1200)]
        and index.sizes.sum() == 1200
    )
    assert (
        recall(
            rows(search(index, vectors.filter("vec_id % 7 = 0"), n_probes=2)),
            brute_force(points, 7, 20),
        )
        >= 0.9
    )


def test_empty_index_can_be_saved_and_appended_to_but_not_overwritten(spark, output):
    with pytest.raises(FileNotFoundError, match="holds no index"):
        load_index(spark, output)
    save_index(empty_index := build_index(make_vectors(spark, [])), output)
    with pytest.raises(FileExistsError, match="already holds"):
        save_index(empty_index, output)
    points = [[1.0, 0.0], [2.0, 1.0], [2.0, 1.0]]
    vectors = make_vectors(spark, list(enumerate(points)))
    assert rows(
        search(add_vectors(vectors, output), vectors, n_probes=1)
    ) == brute_force(points, 1, 20)
