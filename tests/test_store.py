from __future__ import annotations

from types import SimpleNamespace

import pytest

from starwright.operators.unions import union_all
from starwright.schema import Table
from starwright.session import get_shared_folder
from starwright.sources import store as store_module
from starwright.sources.store import WriteMode, SchemaMismatchError, Store
from tests.support import collect_sorted_values

NOTES = Table("notes", dict(id="int", note="string"), key=("id",))
COPIES = Table("copies", NOTES.columns)


def make_notes_df(spark, **ids_by_note: int):
    values_sql = ", ".join(
        f"({note_id}, '{note}')" for note, note_id in ids_by_note.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(id, note)")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store")).create([NOTES, COPIES])


def read_committed_rows(store: Store, table: Table = NOTES) -> list:
    return collect_sorted_values(
        Store(store.spark, store.root).read(table), "id", "note"
    )


@pytest.mark.parametrize("mode", WriteMode)
def test_read_in_parts_returns_all_rows_for_each_write_mode(spark, store, mode):
    store.save(NOTES, WriteMode.APPEND, make_notes_df(spark, a=1, b=2))
    previous_snapshot = Store(spark, store.root)
    store.save(NOTES, mode, make_notes_df(spark, z=2))
    store.save(NOTES, WriteMode.APPEND, make_notes_df(spark, c=3))
    parts = store.read_in_parts(NOTES, previous_snapshot)
    assert len(parts) == (2 if mode is WriteMode.APPEND else 1)
    assert collect_sorted_values(union_all(parts), "id", "note") == read_committed_rows(
        store
    )


def test_append_patch_and_replace_write_modes(spark, store):
    assert read_committed_rows(store) == []
    store.save(NOTES, WriteMode.APPEND, make_notes_df(spark, a=1, b=2))
    snapshot_df = store.read(NOTES)
    store.save(NOTES, WriteMode.PATCH, make_notes_df(spark, z=2, y=3))
    store.save(NOTES, WriteMode.PATCH, make_notes_df(spark, c=3))
    store.save(NOTES, WriteMode.APPEND, make_notes_df(spark, d=4))
    assert read_committed_rows(store.create([NOTES])) == [
        (1, "a"),
        (2, "z"),
        (3, "c"),
        (4, "d"),
    ]
    store.save(NOTES, WriteMode.REPLACE, make_notes_df(spark, e=5))
    assert read_committed_rows(store) == [(5, "e")]
    assert len(store.unused_folders()) == 4
    assert collect_sorted_values(snapshot_df, "note") == ["a", "b"]


def test_writes_to_cloned_table_do_not_affect_source_store(spark, store, tmp_path):
    store.save(NOTES, WriteMode.PATCH, make_notes_df(spark, a=1, b=2))
    cloned_store = Store(spark, str(tmp_path / "100% a+b")).create(
        [NOTES], adopt_from=store.root
    )
    cloned_store.save(NOTES, WriteMode.PATCH, make_notes_df(spark, c=2))
    assert read_committed_rows(cloned_store) == [(1, "a"), (2, "c")]
    assert read_committed_rows(store) == [(1, "a"), (2, "b")]


def test_patches_are_compacted_when_limit_is_exceeded(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    for ids_by_note in (dict(a=1, b=2), dict(c=2), dict(d=3)):
        store.save(NOTES, WriteMode.PATCH, make_notes_df(spark, **ids_by_note))
    assert read_committed_rows(store) == [(1, "a"), (2, "c"), (3, "d")]
    assert (
        len({path.rpartition("/")[0] for path in store.read(NOTES).inputFiles()}) == 1
    )


@pytest.mark.parametrize(
    "columns", [["bigint(id) AS id", "note"], ["id"], ["*", "1 AS extra"]]
)
def test_schema_mismatch_aborts_multi_table_commit(spark, store, columns):
    notes_df = make_notes_df(spark, a=1)
    with pytest.raises(SchemaMismatchError):
        store.save_together(
            [
                (NOTES, WriteMode.APPEND, notes_df),
                (COPIES, WriteMode.APPEND, notes_df.selectExpr(*columns)),
            ]
        )
    assert read_committed_rows(store) == read_committed_rows(store, COPIES) == []


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    concurrent_store = Store(spark, store.root)
    store.save(NOTES, WriteMode.APPEND, make_notes_df(spark, a=1))
    with pytest.raises(FileExistsError):
        concurrent_store.save(NOTES, WriteMode.APPEND, make_notes_df(spark, b=2))
    assert read_committed_rows(store) == [(1, "a")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
