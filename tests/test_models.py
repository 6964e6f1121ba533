"""Test models and sketches against brute-force results, known effects and held-out data."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthstat.domain import FINISHED, PLACE_KEYS, RENT
from hearthstat.models import clusters, imputation, neighbours
from hearthstat.models.clusters import cluster_paths
from hearthstat.models.fixed_effects import fit_two_way_fixed_effects
from hearthstat.models.forecast import forecast_rents
from hearthstat.models.imputation import estimate_missing_rents
from hearthstat.models.neighbours import find_nearest_paths
from hearthstat.models.paths import rent_paths
from hearthstat.models.permutation import permutation_test
from hearthstat.models.synthetic_control import (
    compute_donor_weights,
    synthetic_controls,
)
from hearthstat.operators.distribution import estimate_reporting_places
from hearthstat.plans import models, rents, supply
from hearthstat.plans.series import read_rates, read_rents, read_yearly
from hearthstat.plans.sql import load_sql
from tests.helpers import assert_rows, run_sql, settings, table

PATHS_SCHEMA = "area string, sub_area string, path array<double>"
YEARLY_SCHEMA = "area string, sub_area string, year int, rent double, finished bigint"
KEY = [*PLACE_KEYS, "year"]

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "messy_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def sql_to_pandas(query_name, data_dir):
    columns, rows = run_sql(load_sql(query_name), data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.mark.parametrize(
    "report",
    [
        models.similar_places_approx,
        models.rent_path_clusters,
        models.repeat_rent_index,
        models.rent_forecast,
        models.outpace_inflation_model,
        models.missing_rent_estimates,
        models.rent_cap_synthetic_control,
        rents.rent_quantiles_approx,
        rents.reporting_places_approx,
        supply.correlation_permutation_test,
        supply.supply_effect_two_way,
    ],
)
def test_output_is_finite_on_messy_input_and_empty_on_no_input(
    spark, messy_dir, empty_dir, report
):
    rows = report(spark, messy_dir).collect()
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert_rows(report(spark, empty_dir), [])


def test_paths_are_log_differences_of_complete_series(spark, sample_dir):
    wide_pdf = (
        sql_to_pandas("yearly_rent", sample_dir).set_index(KEY)[RENT].unstack("year")
    )
    log_diffs = np.log(wide_pdf.loc[:, 2005:2023].dropna()).diff(axis=1).iloc[:, 1:]
    paths_df = rent_paths(read_rents(spark, sample_dir))
    flattened_df = paths_df.select(
        *PLACE_KEYS, *(F.col("path")[step] for step in range(18))
    )
    assert_rows(flattened_df, log_diffs.reset_index().itertuples(index=False))


def neighbour_recall(paths_pdf, result_pdf):
    """Validate the result and return recall against the exact five nearest neighbours."""
    hits = []
    peers_by_place = dict(
        list(result_pdf.sort_values("position").groupby(list(PLACE_KEYS)))
    )
    for area, places in paths_pdf.groupby("area"):
        points = pd.DataFrame(np.stack(places["path"]), index=places["sub_area"])
        for place, point in points.iterrows():
            others = points.drop(place)
            exact_distances = pd.Series(
                np.linalg.norm(others - point, axis=1), others.index
            )
            peers = peers_by_place.get((area, place), result_pdf[:0])
            assert list(peers["position"]) == list(
                range(1, min(5, len(exact_distances)) + 1)
            )
            sort_keys = list(zip(peers["distance"], peers["peer"]))
            assert sort_keys == sorted(sort_keys) and peers["peer"].is_unique
            assert np.allclose(
                peers["distance"], exact_distances[peers["peer"]], rtol=1e-12
            )
            hits += list(
                peers["distance"] <= exact_distances.nsmallest(5).max() * (1 + 1e-12)
            )
    return np.mean(hits)


def test_neighbours_are_found_across_many_small_blocks(spark, sample_dir):
    df = rent_paths(read_rents(spark, sample_dir))
    assert (
        neighbour_recall(
            df.toPandas(), find_nearest_paths(df, block_size=24).toPandas()
        )
        > 0.93
    )


@pytest.mark.usefixtures("as_if_large")
def test_neighbour_search_handles_duplicate_paths_and_small_groups(spark):
    rng = np.random.default_rng(0)
    sizes = {"large": 600, "pair": 2, "alone": 1}
    rows = [
        (area, str(i), list(rng.normal(size=6)))
        for area, n in sizes.items()
        for i in range(n)
    ]
    rows += [("large", f"copy {i}", [0.0] * 6) for i in range(300)]
    df = table(spark, PATHS_SCHEMA, rows)
    assert (
        neighbour_recall(
            df.toPandas(), find_nearest_paths(df, block_size=64).toPandas()
        )
        > 0.93
    )


def best_kmeans_cost(points, n_init=60):
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_converged_deterministic_and_near_optimal(spark, sample_dir):
    paths_df = rent_paths(read_rents(spark, sample_dir))
    result_df = cluster_paths(paths_df)
    assert_rows(cluster_paths(paths_df.repartition(3)), result_df)

    joined_pdf = result_df.join(paths_df, list(PLACE_KEYS)).toPandas()
    points = np.stack(joined_pdf["path"])
    labels = joined_pdf["cluster"].to_numpy()
    assert len(joined_pdf) == paths_df.count() and set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        joined_pdf["distance"], distances[np.arange(len(points)), labels], rtol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (joined_pdf["distance"] ** 2).sum() <= 1.1 * best_kmeans_cost(points)


@pytest.mark.parametrize("different", [1, 3, 5])
def test_rare_paths_get_separate_clusters_despite_many_duplicates(spark, different):
    rows = [
        ("105", str(i), [float(i if i < different else 0), 1.0]) for i in range(3000)
    ]
    result_df = cluster_paths(table(spark, PATHS_SCHEMA, rows))
    assert_rows(
        result_df.agg(F.count_distinct("cluster"), F.max("distance")),
        [(different, 0.0)],
    )


@pytest.mark.parametrize(
    ("module", "passes", "fit"),
    [
        (clusters, 7, lambda rents_df: cluster_paths(rent_paths(rents_df))),
        (
            neighbours,
            1,
            lambda rents_df: find_nearest_paths(rent_paths(rents_df), block_size=12),
        ),
        (imputation, 2, estimate_missing_rents),
    ],
)
def test_fit_raises_when_not_converged(spark, monkeypatch, module, passes, fit):
    rng = np.random.default_rng(0)
    keys = [*itertools.product(map(str, range(300)), range(2005, 2024))]
    rows = [
        ("105", *key, rng.uniform(400, 600), 0) for key in keys if rng.random() > 0.02
    ]
    monkeypatch.setattr(module, "_MAX_PASSES", passes)
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit(table(spark, YEARLY_SCHEMA, rows))


def test_forecast_outperforms_inflation_baseline(spark, sample_dir):
    forecast = models.rent_forecast(spark, sample_dir).toPandas()
    expected = sql_to_pandas("yearly_growth", sample_dir).merge(
        sql_to_pandas("yearly_rate", sample_dir)
    )
    expected = expected[expected["year"].between(2010, 2023)]
    merged = forecast.merge(expected, on=[*KEY, RENT], validate="1:1")
    assert len(merged) == len(forecast) == len(expected)
    assert np.allclose(
        merged["baseline"], merged["previous"] * (1 + merged["rate"] / 100), rtol=1e-12
    )
    mape = (
        merged[["predicted", "baseline"]].div(merged[RENT], axis=0).sub(1).abs().mean()
    )
    assert mape["predicted"] < 0.95 * mape["baseline"]


def test_forecast_has_no_leakage_from_target_or_later_years(spark, sample_dir):
    yearly_df = read_yearly(spark, sample_dir, RENT, FINISHED)
    rates_df = read_rates(spark, sample_dir)
    year = F.col("year")

    def triple_from_year(start_year, column):
        return F.when(year >= start_year, 3 * F.col(column)).otherwise(F.col(column))

    perturbed_df = forecast_rents(
        yearly_df.withColumns(
            {name: triple_from_year(2016, name) for name in (RENT, FINISHED)}
        ),
        rates_df.withColumn("rate", triple_from_year(2017, "rate")),
    )
    forecasts = (perturbed_df, forecast_rents(yearly_df, rates_df))
    assert_rows(*(df.where(year <= 2016).select(*KEY, "predicted") for df in forecasts))


@parametrize_data_dirs
def test_logistic_regression_converges_to_optimum(spark, data_dir):
    yearly = sql_to_pandas("yearly_growth", data_dir).merge(
        sql_to_pandas("yearly_rate", data_dir)
    )
    yearly["excess"] = 100 * (yearly["growth"] - 1) - yearly["rate"]
    expected = yearly
    for lag in (1, 2):
        lagged = yearly[[*KEY, "excess"]].assign(year=yearly["year"] + lag)
        expected = expected.merge(lagged, on=KEY, suffixes=("", f"_{lag}"))
    result = models.outpace_inflation_model(spark, data_dir).toPandas()
    merged = result.merge(expected, on=KEY, validate="1:1")
    assert len(merged) == len(result) == len(expected)
    assert merged["outpaced"].equals(merged["excess"] > 1e-6)
    assert merged["held_out"].equals(merged["year"] >= 2019)

    # The gradient is zero at the optimum, so the weights equal features.T @ training residuals.
    features = np.column_stack(
        [np.ones(len(merged)), merged[["excess_1", "excess_2"]].clip(-20, 20)]
    )
    weights = features.T @ (
        (merged["outpaced"] - merged["probability"]) * ~merged["held_out"]
    )
    assert np.allclose(
        merged["probability"], 1 / (1 + np.exp(-features @ weights)), atol=1e-7
    )


def test_imputation_recovers_held_out_rents_despite_outliers(spark, sample_dir):
    observed_df = read_rents(spark, sample_dir).where(F.col("year").between(2005, 2023))
    bucket = F.pmod(F.hash(*KEY), F.lit(100))
    rent_with_outliers = F.col(RENT) * F.when(bucket == 99, 10).otherwise(1)
    train_df = observed_df.where(bucket >= 10).withColumn(RENT, rent_with_outliers)
    estimates_df = estimate_missing_rents(train_df)

    eligible_places_df = train_df.groupBy(*PLACE_KEYS).count().where("count >= 3")
    assert (
        estimates_df.count()
        == eligible_places_df.agg(F.sum(19 - F.col("count"))).first()[0]
    )
    assert estimates_df.join(train_df, KEY).isEmpty()
    mape = F.avg(F.abs(F.col("estimate") / F.col(RENT) - 1))
    assert estimates_df.join(observed_df, KEY).agg(mape).first()[0] < 0.02


@parametrize_data_dirs
def test_two_way_effect_matches_dummy_variable_ols(spark, data_dir):
    panel = sql_to_pandas("yearly_rent", data_dir).merge(
        sql_to_pandas("yearly_finished", data_dir)
    )
    expected = []
    for area, group in panel[(panel["year"] >= 2005) & (panel[FINISHED] >= 0)].groupby(
        "area"
    ):
        dummies = pd.get_dummies(group[["sub_area", "year"]].astype(str)).to_numpy(
            float
        )
        log_homes = np.log1p(group[FINISHED].to_numpy())
        resid = log_homes - dummies @ np.linalg.lstsq(dummies, log_homes)[0]
        effect = (
            float(resid @ np.log(group[RENT]) / (resid @ resid))
            if resid @ resid > 1e-6
            else None
        )
        expected.append((area, len(group), group["sub_area"].nunique(), effect))
    assert_rows(supply.supply_effect_two_way(spark, data_dir), expected)


@pytest.mark.parametrize("batch_size", ["1", "10000"])
def test_two_way_effect_requires_variation_but_not_overlapping_years(spark, batch_size):
    rows = []
    for place, year in itertools.product(range(6), range(3)):
        homes = (place * year) % 5
        year = 2005 + year + 10 * (place % 2)
        rows.append(
            (
                "split",
                str(place),
                year,
                (1 + place) * year * (1 + homes) ** -0.25,
                homes,
            )
        )
        rows.append(("flat", str(place), year, 500.0 + homes, place))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        result_df = fit_two_way_fixed_effects(table(spark, YEARLY_SCHEMA, rows))
        assert_rows(result_df, [("split", 18, 6, -0.25), ("flat", 18, 6, None)])


@pytest.mark.parametrize(("nudge", "fits"), [(1.001, False), (1.002, True)])
def test_two_way_threshold_does_not_scale_with_row_count(spark, nudge, fits):
    # Fixed effects explain all but one value, so the residual sum of squares is ln(nudge)^2 / 2.
    homes_expr = f"bigint(id % 2 * if(id = 1, 2e9 * {nudge}, 2e9))"
    df = spark.range(40_000).selectExpr(
        "'105' area",
        "string(id div 2) sub_area",
        "int(2005 + id % 2) year",
        f"{homes_expr} finished",
    )
    effect = fit_two_way_fixed_effects(
        df.withColumn(RENT, F.sqrt(1 + F.col(FINISHED)))
    ).first()["effect"]
    assert effect == (pytest.approx(0.5) if fits else None)


def test_permutation_p_values_approximate_exact_test(spark):
    rng = np.random.default_rng(2)
    rows = [("105", "constant", 2005 + i, 500.0, i) for i in range(8)]
    exact = {}
    for place, length in enumerate([4, 5, 6, 7, 8] * 4):
        homes = np.r_[0, 9, rng.integers(0, 3, length - 2)]
        amounts = 500 + 0.1 * homes + rng.normal(size=length)
        rows += [
            ("105", str(place), 2005 + i, amounts[i], int(homes[i]))
            for i in range(length)
        ]
        permuted = np.array(list(itertools.permutations(amounts - amounts.mean())))
        abs_corrs = np.abs(permuted @ homes) / (length * homes.std() * amounts.std())
        if length >= 5:
            exact[str(place)] = (
                length,
                abs_corrs[0],
                np.mean(abs_corrs >= abs_corrs[0] - 1e-9),
            )

    yearly_df = table(spark, YEARLY_SCHEMA, rows)
    result_df = permutation_test(yearly_df)
    assert_rows(permutation_test(yearly_df.repartition(5)), result_df)
    assert result_df.count() == len(exact)
    for row in result_df.collect():
        length, abs_corr, p_value = exact[row["sub_area"]]
        assert (row["n"], abs(row["r"])) == (length, pytest.approx(abs_corr))
        assert row["p_value"] == pytest.approx(p_value, abs=0.04)


@pytest.fixture(scope="module")
def capped_market(spark):
    """Build yearly rents, with per-place trends and missing years, and their rent cap events.

    The series cover 12 years before a three-year cap and 8 years from its start.
    While in force, the cap lowers rent by 10% in half of the treated places.
    """
    rng = np.random.default_rng(4)
    rows = [("105", "new", 2017, 500.0, None), ("105", "lowered 0", 2030, 900.0, None)]
    events = [
        ("105", "new", "rent cap", 2016, None),
        ("105", "unmoved 40", "rent cap", 2022, 2022),
    ]
    for place in range(400):
        cohort = "lowered" if place < 40 else "unmoved" if place < 80 else "uncapped"
        intercept = rng.normal(6, 0.3)
        trend = rng.normal(0.04 if place < 80 else 0.01, 0.02)
        missing_years = rng.choice(range(2004, 2024), 2 if place < 80 else 5)
        for year in sorted(set(range(2004, 2024)) - set(missing_years)):
            rent = math.exp(intercept + trend * (year - 2004) + rng.normal(0, 0.004))
            rent *= 0.9 if cohort == "lowered" and 2016 <= year <= 2018 else 1
            rows.append(("105", f"{cohort} {place}", year, rent, int(rng.poisson(20))))
        if cohort != "uncapped":
            events.append(("105", f"{cohort} {place}", "rent cap", 2016, 2018))
    return table(spark, YEARLY_SCHEMA, rows), table(spark, "place_events", events)


def test_synthetic_controls_recover_known_effect_without_spurious_effects(
    capped_market,
):
    estimates_df = synthetic_controls(*capped_market)
    treated_df = capped_market[0].where(~F.col("sub_area").startswith("uncapped"))
    assert_rows(estimates_df.select(*KEY, RENT), treated_df.drop(FINISHED))

    result = estimates_df.toPandas()
    not_estimable = (result["year"] == 2030) | (result["sub_area"] == "new")
    assert (
        result["synthetic_rent"].isna().equals(not_estimable)
        and (result["donors"] == 320).all()
    )
    in_second_cap = (result["sub_area"] == "unmoved 40") & (result["year"] == 2022)
    assert result["in_force"].equals(result["year"].between(2016, 2018) | in_second_cap)
    assert result.loc[result["year"] > 2018, "effect"].mean() == pytest.approx(
        1.0, abs=0.005
    )

    places = result.groupby("sub_area").first()
    log_effects = (
        np.log(result["effect"]).where(result["in_force"]).groupby(result["sub_area"])
    )
    assert np.allclose(
        places["mean_effect"], np.exp(log_effects.mean()), equal_nan=True
    )
    affected, unaffected = (
        places.filter(like=cohort, axis=0) for cohort in ("lowered", "unmoved")
    )
    assert places["match_error"].max() < 0.01
    assert affected["mean_effect"].mean() == pytest.approx(0.9, abs=0.005)
    assert (affected["p_value"] == 1 / (1 + affected["placebos"])).all()
    assert unaffected["mean_effect"].mean() == pytest.approx(1.0, abs=0.005)
    assert (
        0.35 < unaffected["p_value"].mean() < 0.65 and unaffected["p_value"].max() <= 1
    )


def test_donor_weights_reproduce_synthetic_rents(capped_market):
    yearly_df, events_df = capped_market
    weights_df = compute_donor_weights(yearly_df, events_df, "105", "lowered 7")
    assert weights_df.where(~F.col("sub_area").startswith("uncapped")).isEmpty()
    assert_rows(weights_df.agg(F.count("*"), F.sum("weight")), [(320, 1.0)])
    treated_df = synthetic_controls(yearly_df, events_df).where(
        "sub_area = 'lowered 7'"
    )
    expected_df = (
        weights_df.select("weight", F.explode("rents").alias("year", RENT))
        .groupBy("year")
        .agg(F.exp(F.sum(F.col("weight") * F.ln(RENT))))
        .join(treated_df, "year", "semi")
    )
    assert_rows(treated_df.select("year", "synthetic_rent"), expected_df)


def test_treated_place_without_donors_keeps_its_rows(spark):
    yearly_df = table(
        spark,
        YEARLY_SCHEMA,
        [("105", "1", 2019, 500.0, 3), ("105", "1", 2020, 510.0, None)],
    )
    events_df = table(spark, "place_events", [("105", "1", "rent cap", 2020, None)])
    result_df = synthetic_controls(yearly_df, events_df).select(
        "year", "in_force", "effect", "donors"
    )
    assert_rows(result_df, [(2019, False, None, 0), (2020, True, None, 0)])


@parametrize_data_dirs
def test_repeat_rent_index_matches_ols_on_individual_pairs(spark, data_dir):
    _, places = run_sql(
        "FROM place_names WHERE parent_area || parent_code IS NOT NULL", data_dir
    )
    parents = {
        row[:2]: row[3:]
        for row in sorted(places, key=lambda row: row[3:], reverse=True)
    }
    figures = sql_to_pandas("typed_figures", data_dir).query(
        "dataset == 'rent' and amount > 0"
    )
    figures = figures[figures["quarter"].isin(list("1234"))].dropna(subset="year")
    figures["period"] = (
        figures["year"].astype(int) * 4 + figures["quarter"].astype(int) - 1
    )
    pairs_by_parent = defaultdict(list)
    for place, rows in figures.groupby(list(PLACE_KEYS)):
        series = np.log(rows.groupby("period")["amount"].max()).items()
        for (start, before), (end, after) in itertools.pairwise(
            series if place in parents else []
        ):
            pairs_by_parent[parents[place]].append((start, end, after - before))

    expected = []
    for parent, pairs in pairs_by_parent.items():
        connected, size = {min(pairs)[0]}, 0
        while size < (size := len(connected)):
            connected |= {
                period
                for pair in pairs
                if connected & {*pair[:2]}
                for period in pair[:2]
            }
        periods, (starts, ends, log_diffs) = sorted(connected), map(
            np.array, zip(*pairs)
        )
        design = (ends[:, None] == periods) * 1.0 - (starts[:, None] == periods)
        log_levels = [0.0, *np.linalg.lstsq(design[:, 1:], log_diffs)[0]]
        for period, count, log_level in zip(
            periods, np.abs(design).sum(axis=0), log_levels
        ):
            year, quarter = divmod(period, 4)
            expected.append(
                (*parent, year, quarter + 1, int(count), 100 * math.exp(log_level))
            )
    assert_rows(models.repeat_rent_index(spark, data_dir), expected)


@parametrize_data_dirs
def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    figures = sql_to_pandas("typed_figures", data_dir).query(
        "dataset == 'rent' and amount > 0"
    )
    groups = {
        key: np.sort(rows["amount"]) for key, rows in figures.groupby(["area", "year"])
    }
    result = rents.rent_quantiles_approx(spark, data_dir).collect()
    assert len(result) == len(groups)
    for area, year, n, *estimates in result:
        assert n == len(groups[area, year])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            ranks = np.flatnonzero(groups[area, year] == estimate) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.01 * n + 1


@parametrize_data_dirs
def test_low_cardinality_place_counts_are_exact(spark, data_dir):
    figures = sql_to_pandas("typed_figures", data_dir).dropna(subset=["year", "figure"])
    expected = []
    for dataset, rows in figures.groupby("dataset"):
        places_to_date = set()
        for year, year_rows in rows.groupby("year"):
            places = set(zip(year_rows["area"], year_rows["sub_area"]))
            places_to_date |= places
            expected.append(
                (dataset, int(year), len(year_rows), len(places), len(places_to_date))
            )
    assert_rows(rents.reporting_places_approx(spark, data_dir), expected)


def test_high_cardinality_place_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    df = spark.range(150_000).selectExpr(
        "'105' area",
        "string(id) sub_area",
        "if(id < 20000, '2005', '2006') year",
        "'1' amount",
    )
    estimates_df = estimate_reporting_places({RENT: df}).drop("row_count")
    with_duplicates_df = estimate_reporting_places(
        {RENT: df.union(df).repartition(3)}
    ).drop("row_count")
    assert_rows(with_duplicates_df, estimates_df)
    counts = (
        estimates_df.orderBy("year").toPandas()[["places", "places_to_date"]].to_numpy()
    )
    assert np.allclose(counts, [[20_000, 20_000], [130_000, 150_000]], rtol=0.03)
