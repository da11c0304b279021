"""Tests that rows read per task stay bounded regardless of compression ratio. All quotes and logs are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tests.support import (
    make_market_responses,
    day,
    write_landing_tables,
    make_backfill_logs,
    generate_market_measures,
    make_quote_row,
)
from tidemark.sources import splits, table
from tidemark.sources.inputs import read_table

SPLIT_ROWS = 300

QUERIES = [
    "chain_linked_index",
    "source_row_counts",
    "stream_refresh_index",
    "constituent_changes",
    "coin_rolling_volatility",
    "price_outliers",
    "upsert_snapshots",
    "cap_index_volatility",
    "cap_weighted_index",
]


@pytest.fixture
def folder(tmp_path, monkeypatch) -> str:
    """Write logs and quotes for many markets. Each table is one file with small row groups, spanning several splits."""
    market_runs = [(market, run) for market in range(40) for run in range(35)]
    quote_rows = [
        make_quote_row(
            "a", 5, market + run % 3 + 1 + 99 * (run == 34), run, market=market
        )
        for market, run in market_runs
    ]
    quote_rows += [
        make_quote_row("bc"[run % 2], 2, run + 1, run, market=market)
        for market, run in market_runs
    ]
    write_landing_tables(
        tmp_path,
        coin_quotes=quote_rows,
        **make_backfill_logs(
            {market: generate_market_measures(market, 45) for market in range(40)}
        ),
    )
    for file in list(tmp_path.glob("*/*.parquet")):
        pq.write_table(pq.read_table(file), file, row_group_size=SPLIT_ROWS // 4)
    write_landing_tables(
        tmp_path,
        markets=[(market, f"market-{market}", "spot", day(0)) for market in range(40)],
    )
    monkeypatch.setattr(splits, "ROWS_PER_SPLIT", SPLIT_ROWS)
    monkeypatch.setattr(splits, "SMALL_TABLE_BYTES", 0)
    return write_landing_tables(
        tmp_path,
        feed_payloads=make_market_responses(5),
        history_payloads=[],
        chart_pages=[],
        search_exports=[],
    )


def largest_task(rows: DataFrame) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_splitting_preserves_rows_and_session_config(spark, folder):
    original_conf = spark.conf.getAll
    unsplit_df = spark.read.parquet(str(Path(folder, "coin_quotes.parquet")))
    split_df = read_table(spark, folder, "coin_quotes")
    assert split_df.schema == unsplit_df.schema and sorted(
        split_df.collect()
    ) == sorted(unsplit_df.collect())
    assert largest_task(split_df) <= 2 * SPLIT_ROWS < largest_task(unsplit_df)
    assert split_df.sparkSession is spark and spark.conf.getAll == original_conf


@pytest.mark.parametrize("has_huge_key", [False, True])
def test_large_upsert_is_joined_in_small_partitions(
    spark, tmp_path, monkeypatch, request, has_huge_key
):
    monkeypatch.setattr(table, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(table, "ROWS_PER_SPLIT", SPLIT_ROWS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )

    key_col = greatest(col("id") % 2000, lit(500 * has_huge_key)).alias("key")
    target_table = table.Table(spark, tmp_path, key=["key"])
    target_table.replace(spark.range(6000).select(key_col, lit("old").alias("value")))
    target_table.upsert(
        spark.range(1900, 2100).select(
            col("id").alias("key"), lit("new").alias("value")
        )
    )
    rows = target_table.read()
    assert dict(rows.groupBy("value").count().collect()) == {"old": 5700, "new": 200}
    # A skewed key can only be split when adaptive query execution (AQE) controls the shuffle partitioning.
    assert (rows.rdd.getNumPartitions() >= 6000 // SPLIT_ROWS) != has_huge_key
