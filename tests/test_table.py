"""Tests for atomic table writes, upserts and compaction."""

from pathlib import Path

import pytest

from tests.support import Stop, day, rows
from tidemark.sources import table as table_module
from tidemark.sources.inputs import create_local_dataframe
from tidemark.sources.table import Table

SCHEMA = "market_id INT, run_date DATE, value INT"
PARTITION_COLUMNS = ("run_date", "market_id")


@pytest.fixture
def values(spark):
    return lambda *records: create_local_dataframe(
        spark, [(market, day(run), value) for market, run, value in records], SCHEMA
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: Table(
        spark, tmp_path / "table", ("market_id", "run_date"), SCHEMA, **options
    )


def read_stored_values(table: Table) -> list[int]:
    return [value for (value,) in rows(table.read(), "value")]


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(
    spark, tmp_path, open_table
):
    assert open_table().read().columns == ["market_id", "run_date", "value"]
    assert read_stored_values(open_table()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "other").read()


@pytest.mark.parametrize(
    ("broadcast_rows", "parts"), [(100, ()), (0, ()), (0, PARTITION_COLUMNS)]
)
def test_upsert_replaces_all_rows_for_key_with_any_join_strategy(
    monkeypatch, values, open_table, broadcast_rows, parts
):
    monkeypatch.setattr(table_module, "MAX_BROADCAST_ROWS", broadcast_rows)
    table = open_table(partition_by=parts)
    table.replace(
        values((1, 0, 1), (1, 1, 2), (1, 1, 3), (2, 1, 4), (1, 2, 5), (1, 3, 6))
    )
    table.upsert(values((1, 1, 7), (3, 1, 8)))
    table.upsert(values((3, 1, 9)), cleared=values((1, 2, None), (3, 1, None)))
    assert read_stored_values(table) == [1, 4, 6, 7, 9]


def test_base_data_is_used_until_table_is_replaced(values, open_table):
    table = open_table(base=lambda: values((1, 0, 1), (2, 0, 2)))
    assert read_stored_values(table) == [1, 2]
    table.upsert(values((2, 0, 3)))
    assert read_stored_values(table) == [1, 3]
    table.replace(values((3, 0, 4)))
    assert read_stored_values(table) == [4]


def test_interrupted_write_is_not_visible_to_readers(values, open_table, stopping_at):
    open_table().replace(values((1, 0, 1)))
    with stopping_at("table"), pytest.raises(Stop):
        open_table().replace(values((1, 0, 2)))
    assert read_stored_values(open_table()) == [1]
    open_table().upsert(values((2, 0, 3)))
    assert read_stored_values(open_table()) == [1, 3]


def test_read_is_isolated_from_later_writes(values, open_table):
    table = open_table()
    before_df = table.replace(values((1, 0, 1)))
    table.replace(values((1, 0, 2)))
    assert rows(before_df, "value") == [(1,)]


def test_compaction_preserves_rows_and_superseded_folders(
    monkeypatch, values, open_table
):
    monkeypatch.setattr(table_module, "MAX_VERSIONS", 2)
    table = open_table()
    for value in range(3):
        table.upsert(values((value % 2, 0, value)))
        table.compact()
    assert read_stored_values(table) == [1, 2]
    assert len(table.folders()) == 1
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True
    ] * 3


@pytest.mark.parametrize("has_base", [False, True])
def test_untouched_partitions_are_neither_rewritten_nor_read(
    monkeypatch, values, open_table, has_base
):
    monkeypatch.setattr(table_module, "MAX_VERSIONS", 0)
    table = open_table(
        partition_by=PARTITION_COLUMNS,
        base=(lambda: values((1, 0, -1), (1, 400, 9))) if has_base else None,
    )
    table.upsert(
        values((1, 0, 1), (1, 40, 2), (5, 0, 3), (5, 40, 4), (9, 0, 5), (9, 40, 6))
    )
    table.compact()
    initial_folders = set(table.folders())
    assert len(initial_folders) == 6

    table.upsert(values((1, 1, 7)), cleared=values((9, 40, None)))
    table.compact()
    assert read_stored_values(table) == [1, 2, 3, 4, 5, 7] + [9] * has_base
    assert (
        len(initial_folders & set(table.folders())) == 4 and len(table.folders()) == 5
    )
    assert initial_folders - set(table.folders()) <= set(table.superseded_folders())
    assert not set(table.folders()) & set(table.superseded_folders())

    pruned_df = table.read(near=values((1, 0, None), (9, 0, None)))
    assert rows(pruned_df, "value") == [(1,), (5,)] and len(pruned_df.inputFiles()) == 2


def test_compaction_is_atomic_and_can_produce_empty_table(
    spark, tmp_path, monkeypatch, values, stopping_at
):
    def reopen_table() -> Table:
        return Table(
            spark, tmp_path / "table", PARTITION_COLUMNS, partition_by=PARTITION_COLUMNS
        )

    monkeypatch.setattr(table_module, "MAX_BROADCAST_ROWS", 0)
    reopen_table().upsert(values((1, 0, 1)))
    with stopping_at(".merged"), pytest.raises(Stop):
        reopen_table().compact(for_lookups=True)
    assert read_stored_values(reopen_table()) == [1]
    reopen_table().upsert(values(), cleared=values((1, 0, None)))
    reopen_table().compact(for_lookups=True)
    assert read_stored_values(reopen_table()) == [] and reopen_table().folders() == []
