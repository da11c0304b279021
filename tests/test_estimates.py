"""Tests for queries with no SQL reference, checked against brute force or synthetic data with known ground truth."""

import math

import numpy as np
import pytest

from tests.support import (
    assert_tables_equal,
    make_timestamp,
    column,
    day,
    create_table_df,
    write_landing_tables,
    lines_of,
    make_backfill_logs,
    generate_market_measures,
    rows,
    run_sql,
    run_reference_query,
)
from tidemark.catalog import MEASURES, STORED_PROXIES
from tidemark.functions import components
from tidemark.operators import breaks, clustering, gaps, rescale, similarity, sketches
from tidemark.operators.reconcile import align_sources, filter_to_market_dates
from tidemark.plans import coins, index, snapshots, sql
from tidemark.sources.inputs import create_local_dataframe

INDEX_SCHEMA = "market_id BIGINT, obs_date DATE, sentiment DOUBLE"
POINT_SCHEMA = "market_id BIGINT, point ARRAY<DOUBLE>"


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward):
    return awkward if request.param == "awkward" else str(data_dir / "sf0.01")


def assert_percentiles(result_df, values_by_day: dict, error: float) -> None:
    actual = result_df.collect()
    assert {row[0] for row in actual} == set(values_by_day)
    for date, count, *percentiles in actual:
        values = np.sort(values_by_day[date])
        assert count == len(values) and percentiles == sorted(percentiles)
        for name, percentile in zip(result_df.columns[2:], percentiles):
            fraction = int(name[1:]) / 100
            allowed = values[
                max(math.floor((fraction - error) * count), 1)
                - 1 : math.ceil((fraction + error) * count)
            ]
            assert np.isclose(allowed, percentile).any()


def query_lists_by_key(folder: str, statement: str) -> dict:
    return dict(zip(*run_sql(folder, statement).to_pydict().values()))


def test_approx_cap_quantiles_are_within_rank_error(spark, folder):
    caps_sql = f"SELECT run_date, list(market_cap) FROM ({sql.load_statement('day_quotes')}) WHERE market_cap > 0 GROUP BY ALL"
    assert_percentiles(
        coins.approx_cap_quantiles(spark, folder),
        query_lists_by_key(folder, caps_sql),
        error=0.001,
    )


def test_percentiles_stay_accurate_after_sketch_compression(spark):
    large_df = spark.range(300_000).selectExpr(
        f"DATE'{day(0)}' AS obs_date", "double(id * 7919 % 300000) AS sentiment"
    )
    assert_percentiles(
        sketches.compute_sentiment_bands(large_df),
        {day(0): np.arange(300_000)},
        error=0.001,
    )


def test_approx_distinct_coins_are_close_to_exact_counts(spark, folder):
    exact_counts_sql = """
        WITH seen AS (
            SELECT DISTINCT coalesce(segment_name, 'unknown') AS segment, coin_id,
                date_trunc('week', run_date)::DATE AS week
            FROM coin_quotes LEFT JOIN markets USING (market_id)
        )
        SELECT segment, week, count(*), (
            SELECT count(DISTINCT coin_id) FROM seen AS past
            WHERE past.segment = seen.segment AND past.week <= seen.week
        )
        FROM seen GROUP BY segment, week
    """
    expected_rows = sorted(
        tuple(row.values()) for row in run_sql(folder, exact_counts_sql).to_pylist()
    )
    for actual, expected in zip(
        rows(coins.approx_distinct_coins(spark, folder)), expected_rows, strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.03
        )


def test_distinct_counts_stay_accurate_at_high_cardinality(spark):
    large_df = spark.range(400_000).selectExpr(
        "id % 9 AS market_id",
        "string(id % 300000) AS coin_id",
        f"date_add('{day(0)}', int(id DIV 200000) * 7) AS run_date",
    )
    counts = rows(
        sketches.count_distinct_coins(large_df, create_table_df(spark, "markets", [])),
        "coins_to_date",
        "coins_in_week",
    )
    assert np.array(counts) == pytest.approx(
        np.array([[200_000, 200_000], [300_000, 200_000]]), rel=0.03
    )


def compute_recall(result_df, sentiment_pdf) -> float:
    """Return the recall@5 of ``result_df``, asserting that its cosine similarities are correct and in rank order."""
    matrix = sentiment_pdf.pivot(
        index="market_id", columns="obs_date", values="sentiment"
    ).fillna(0.0)
    matrix = matrix[matrix.any(axis=1)]
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    recalls = []
    for market, neighbors in (
        result_df.toPandas().sort_values("neighbor_rank").groupby("market_id")
    ):
        exact_similarities = cosines[market].drop(market)
        assert list(neighbors.similarity) == pytest.approx(
            list(exact_similarities[neighbors.neighbor_id]), abs=1e-9
        )
        assert list(neighbors.neighbor_rank) == list(
            range(1, neighbors.neighbor_id.nunique() + 1)
        )
        assert neighbors.similarity.is_monotonic_decreasing
        recalls.append(
            exact_similarities.round(9)
            .nlargest(5)
            .index.isin(neighbors.neighbor_id)
            .mean()
        )
    return sum(recalls) / len(matrix)


@pytest.mark.parametrize("shared_movement", [0, 2])
def test_similar_markets_handles_noise_duplicates_and_dense_cells(
    spark, shared_movement
):
    rng = np.random.default_rng(0)
    histories = rng.normal(size=(900, 20)) + shared_movement * rng.normal(
        size=(9, 20)
    ).repeat(100, axis=0)
    histories[::3] = histories[0]
    histories[1] = 0
    records = [
        (market, day(offset), value)
        for (market, offset), value in np.ndenumerate(histories)
    ]
    df = create_local_dataframe(spark, records, INDEX_SCHEMA).repartition(4)
    assert (
        compute_recall(
            similarity.find_similar_markets(df, block_rows=40), df.toPandas()
        )
        >= 0.93
    )


def generate_latent_factor_histories(spark, num_markets: int):
    """Generate 24-day sentiment histories from three latent factors plus a small amount of noise."""
    rng = np.random.default_rng(0)
    factors = rng.normal(size=(3, 24))
    histories = rng.normal(size=(num_markets, 3)) @ factors + rng.normal(
        0, 0.02, (num_markets, 24)
    )
    records = [
        (market, day(offset), value)
        for (market, offset), value in np.ndenumerate(histories)
    ]
    return create_local_dataframe(spark, records, INDEX_SCHEMA).repartition(4)


def test_comparisons_per_market_scale_with_sqrt_of_market_count(spark):
    avg_comparisons = {}
    for num_markets in (400, 6400):
        df = generate_latent_factor_histories(spark, num_markets)
        counter = spark.sparkContext.accumulator(0)
        neighbors_df = similarity.find_similar_markets(df, comparisons=counter).where(
            "market_id % 16 = 0"
        )
        avg_comparisons[num_markets] = counter.value / num_markets
        assert 16 * compute_recall(neighbors_df, df.toPandas()) >= 0.93
    assert (
        avg_comparisons[6400] < 4.5 * avg_comparisons[400]
        and avg_comparisons[6400] < 6400 / 5
    )


def test_neighbors_are_unchanged_when_centroids_exceed_broadcast_limit(
    spark, monkeypatch
):
    df = generate_latent_factor_histories(spark, 60)
    expected = similarity.find_similar_markets(df, passes=1)
    monkeypatch.setattr(similarity, "BROADCAST_CELLS", 0)
    assert_tables_equal(
        similarity.find_similar_markets(df.repartition(3), passes=1, block_rows=5),
        expected,
    )


def assert_kmeans_converged(result_df, points: dict, k: int) -> None:
    markets, labels, sizes, distances = map(np.array, zip(*rows(result_df)))
    assert list(markets) == sorted(points) and list(dict.fromkeys(labels)) == list(
        range(1, k + 1)
    )
    matrix = np.array([points[market] for market in markets])
    centroids = np.array(
        [matrix[labels == label].mean(axis=0) for label in range(1, k + 1)]
    )
    centroid_distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assert list(sizes) == list(np.bincount(labels)[labels])
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(matrix)), labels - 1], abs=1e-8
    )
    assert (centroid_distances.argmin(axis=1) == labels - 1).mean() >= 0.99


def test_clustering_converges_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    points = dict(
        enumerate(
            (rng.normal(size=(600, 2)) + 3 * rng.integers(3, size=(600, 1))).tolist()
        )
    )
    df = create_local_dataframe(spark, list(points.items()), POINT_SCHEMA)
    first_df, second_df = (
        clustering.cluster_markets(df.repartition(num_partitions), k=3)
        for num_partitions in (2, 7)
    )
    assert_kmeans_converged(first_df, points, 3)
    assert_tables_equal(first_df, second_df)
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        clustering.cluster_markets(df, tolerance=0, max_passes=1, trial_passes=0)


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    points = {market: [0.1 * (market % 2), 1.0] for market in range(10)}
    assert_kmeans_converged(
        clustering.cluster_markets(
            create_local_dataframe(spark, list(points.items()), POINT_SCHEMA)
        ),
        points,
        2,
    )


def test_imputed_values_match_iterative_svd(spark, folder):
    expected = {}
    for market, panel in (
        run_reference_query(folder, "join_sources").to_pandas().groupby("market_id")
    ):
        values = panel.set_index("obs_date")[
            [name for name in STORED_PROXIES if panel[name].nunique() > 1]
        ]
        if values.shape[1] < 2:
            continue
        observed = (values - values.mean()) / values.std(ddof=0)
        filled = observed.fillna(0.0)
        for _ in range(10):
            u, singular_values, vt = np.linalg.svd(filled, full_matrices=False)
            filled = observed.where(
                observed.notna(), singular_values[0] * np.outer(u[:, 0], vt[0])
            )
        estimates = (
            (filled * values.std(ddof=0) + values.mean())
            .where(values.isna())
            .stack()
            .dropna()
        )
        expected |= {(market, *key): value for key, value in estimates.items()}
    actual = {
        row[:3]: row[3] for row in rows(snapshots.impute_panel_gaps(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=1e-7)


def test_imputation_recovers_masked_values_better_than_mean_fill(spark):
    ground_truth = generate_market_measures(1, 200, noise=0.03)
    measures = ground_truth.copy()
    masked_idx = (slice(None, None, 5), MEASURES.index("onchain_usd"))
    measures[masked_idx] = math.nan
    imputed_df = gaps.impute_gaps(
        filter_to_market_dates(
            align_sources(lines_of(spark, **make_backfill_logs({1: measures})))
        )
    )
    errors = [
        value for _, value in rows(imputed_df, "obs_date", "imputed_value")
    ] - ground_truth[masked_idx]
    assert np.abs(errors).mean() < 0.25 * ground_truth[masked_idx].std()


def test_bootstrap_loading_intervals_have_near_nominal_coverage():
    rng = np.random.default_rng(0)
    weights = np.linspace(0.6, 1.6, 7)
    covariance = np.outer(weights, weights) + np.eye(7)
    _, true_loadings = components.leading_component(
        components.to_correlation(covariance, np.ones(7, bool))[1]
    )
    covered = []
    for seed in range(60):
        current = rng.normal(size=(400, 1)) * weights + rng.normal(size=(400, 7))
        features = np.hstack([current, rng.normal(size=(400, 7))])
        bounds = components.bootstrap_intervals(
            features, seed, block_rows=14, resamples=200, level=0.95
        )
        covered.append(
            (bounds["low"] <= true_loadings) & (true_loadings <= bounds["high"])
        )
    assert 0.88 <= np.mean(covered) <= 0.99


@pytest.mark.parametrize(
    ("stored_days", "evidence", "error"),
    [(90, "overlap", 0.02), (0, "continuity", 0.08)],
)
def test_chunk_alignment_recovers_true_search_interest(
    spark, stored_days, evidence, error
):
    ground_truth = 100 * 0.985 ** np.arange(90)
    exports = [
        (
            1,
            True,
            day(89),
            make_timestamp(89),
            chunk_no,
            day(offset),
            round(100 * ground_truth[offset] / ground_truth[start]),
            False,
        )
        for chunk_no, start in enumerate((60, 30, 0), 1)
        for offset in range(start, start + 30)
    ]
    stored_rows = [
        (1, True, day(89), offset, day(offset), ground_truth[offset] / 2)
        for offset in range(stored_days)
    ]
    duplicated_df = create_table_df(spark, "search_exports", exports * 2)
    aligned_df = rescale.align_search_chunks(
        duplicated_df, lines_of(spark, search_log=stored_rows)
    )
    _, values, actual_evidence = zip(
        *rows(aligned_df, "obs_date", "aligned_interest", "evidence")
    )
    assert values == pytest.approx(ground_truth, rel=error)
    assert actual_evidence == (evidence,) * 60 + ("anchor",) * 30


def test_alignment_preserves_all_history_dates_and_peaks_at_100(spark, folder):
    aligned = snapshots.align_search_chunks(spark, folder).toArrow()
    history = run_reference_query(folder, "search_history")
    assert_tables_equal(aligned.select(history.column_names), history)
    assert aligned["aligned_interest"].is_null() == aligned["search_interest"].is_null()
    assert set(
        aligned.to_pandas()
        .groupby("market_id")
        .aligned_interest.max()
        .dropna()
        .round(9)
    ) <= {0, 100}


def test_detects_injected_level_breaks_and_ignores_spike(spark):
    measures = {
        market: 50 * np.exp(np.random.default_rng(market).normal(0, 0.02, (100, 7)))
        for market in (1, 2)
    }
    measures[1][40:, MEASURES.index("active_addresses")] *= 3
    measures[2][40, MEASURES.index("active_addresses")] *= 100
    logs = make_backfill_logs(measures)
    for offset in range(80, 100):
        price, volume, cap, _, _, interest, _ = measures[2][offset].tolist()
        logs["market_log"].append(
            (2, False, day(offset), 1, day(offset), 0.6 * price, volume, cap)
        )
        logs["search_log"].append(
            (2, False, day(99), offset, day(offset), 2 * interest)
        )
    breaks_df = breaks.level_breaks(
        lines_of(spark, **{log: lines * 2 for log, lines in logs.items()})
    )
    assert rows(
        breaks_df, "market_id", "proxy", "break_date", "cause", "method", "jump_factor"
    ) == [
        (
            1,
            "active_addresses",
            day(40),
            "unexplained",
            "step",
            pytest.approx(3, rel=0.1),
        ),
        (2, "price_index", day(80), "backfill_seam", "overlap", pytest.approx(0.6)),
        (2, "search_interest", day(80), "search_rescaled", "overlap", pytest.approx(2)),
    ]


def test_rescaled_index_matches_index_without_level_breaks(spark, tmp_path):
    phases = np.arange(340)[:, None] / 25 + np.linspace(0, 1, len(MEASURES))
    ground_truth = 50 * np.exp(
        0.3 * np.sin(phases) + np.random.default_rng(0).normal(0, 0.002, phases.shape)
    )
    backfill = ground_truth[:321] * [2.5, 0.6, 1, 1, 1, 1, 53]
    # Backfills use 270-day chunks, so for a run on day 320 the older chunk ends on day 50.
    backfill[:51, MEASURES.index("search_interest")] *= 1.8
    logs_with_breaks = make_backfill_logs({1: backfill}, run=320)
    for log, lines in make_backfill_logs(
        {1: ground_truth * [1, 1, 1, 1, 1, 0.7, 1]}
    ).items():
        # The daily prices start where the backfill ends; the other sources overlap it.
        logs_with_breaks[log] += [
            (1, False, day(339), *line[3:])
            for line in lines[321 if log == "market_log" else 310 :]
        ]

    expected = column(
        index.sentiment_index(
            spark,
            write_landing_tables(
                tmp_path / "whole", **make_backfill_logs({1: ground_truth})
            ),
        ),
        "sentiment",
    )
    folder = write_landing_tables(tmp_path / "broken", **logs_with_breaks)
    assert column(
        index.rescaled_sentiment_index(spark, folder), "sentiment"
    ) == pytest.approx(expected, abs=0.1)
    assert column(index.sentiment_index(spark, folder), "sentiment") != pytest.approx(
        expected, abs=1
    )


def test_level_breaks_lie_between_stored_dates_and_meet_min_factor(spark, folder):
    detected_breaks = snapshots.detect_level_breaks(spark, folder).collect()
    lines = run_reference_query(folder, "log_lines").to_pylist()
    stored_keys = {
        (line["market_id"], line["source_name"], line["obs_date"]) for line in lines
    }
    assert len(
        {(row.market_id, row.proxy, row.break_date) for row in detected_breaks}
    ) == len(detected_breaks)
    for row in detected_breaks:
        assert {
            (row.market_id, row.source_name, date)
            for date in (row.previous_date, row.break_date)
        } <= stored_keys
        assert abs(math.log(row.jump_factor)) >= math.log(
            breaks.BreakRules().min_factor
        )
