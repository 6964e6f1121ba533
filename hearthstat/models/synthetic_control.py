"""Estimate counterfactual rents for rent-capped places using synthetic controls.

The control is a weighted combination of *donors*: all never-capped places with rent data in the
same geographic level. The weights sum to one and minimise the error on all of the place's pre-cap
rents and its housing completions, plus a ridge penalty; they may be negative (Doudchenko and
Imbens, 2016). The fit depends on the donors only through their sums of cross-products, so every
capped place can use the full donor pool without a pairwise join.

A donor's missing rents and outliers are first imputed from the common rent trend and the donor's
own level and trend. A place's *profile* is its feature vector: pre-cap housing completions,
followed by its log rent in each year with donor data.

The placebo test treats each donor as if it had been capped in the same years and fits its control
from the other donors. Only observed rents are matched or compared.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import FINISHED, PLACE_KEYS, RENT, RENT_CAP
from hearthstat.functions.years import collect_distinct_years, values_by_year
from hearthstat.models.imputation import impute_missing, prior_covariance
from hearthstat.models.paths import as_matrix, as_vectors, sum_over_batches
from hearthstat.operators.groups import SkewAwareGroups
from hearthstat.operators.lookups import join_lookup
from hearthstat.operators.panels import all_not_null
from hearthstat.sources.scratch import checkpoint_reliably

# Limited because fitting each row requires a years-by-years matrix.
MAX_YEARS = 200

# Scale housing completions down to carry about the same weight as one rent observation.
_BUILDING_SCALE = 0.02
_TREND_VARIANCE = 0.02**2
_RIDGE_PENALTY = 0.005
_MAX_CELLS_PER_BATCH = 2_000_000
_COHORT_KEYS = ["area", "cap_year"]


def synthetic_controls(yearly: DataFrame, events: DataFrame) -> DataFrame:
    """Return synthetic control estimates, one row per observed rent of each capped place.

    ``yearly`` has the columns ``rent`` and ``finished``. ``in_force`` indicates whether any of the
    place's caps covers the year, and ``effect`` is the rent divided by the ``synthetic_rent``.
    These columns are constant per place: the number of ``donors``; ``match_error``, the RMSE of
    ln(rent) before the first cap; ``mean_effect``, the geometric mean effect over the capped
    years; the number of donors usable as ``placebos``; and ``p_value``, the fraction of the
    placebos and the place itself whose absolute mean gap is at least as large. Estimates are null
    for places without pre-cap rents or donors, and for years in which no donor has a rent.
    """
    members, years = _build_cohorts(yearly, events)
    gaps = F.zip_with(
        "log_rents", "synthetic", lambda actual, synthetic: actual - synthetic
    )
    pre_cap_gaps = F.filter(gaps, lambda _, i: F.get(years, i) < F.col("cap_year"))
    in_force_gaps = F.filter(
        gaps, lambda _, i: F.array_contains("spell", F.get(years, i))
    )
    fitted = checkpoint_reliably(
        _fit_controls(members, years)
        .withColumn("spell", F.explode("spells"))
        .withColumn(
            "match_error",
            F.sqrt(_array_mean(F.transform(pre_cap_gaps, lambda gap: gap * gap))),
        )
        .withColumn("mean_gap", _array_mean(in_force_gaps))
        .where(F.col("is_capped") | all_not_null("mean_gap"))
        .withColumn("gap_size", F.coalesce(F.abs("mean_gap"), F.lit(float("inf"))))
        .withColumn("spell", F.array_join("spell", ","))
        .withColumn(
            "synthetic",
            F.when(F.col("is_capped"), F.map_from_arrays(years, "synthetic")),
        )
        .drop("spells", "log_rents", "profile", "tilt")
    )
    capped = (
        SkewAwareGroups.of(fitted, [*_COHORT_KEYS, "spell"])
        .totals(placebos=F.count_if(~F.col("is_capped")))
        .rank("gap_size", "places_below", "places_level")
        .where(F.col("is_capped"))
        .rank("gap_size", "capped_below", "capped_level")
        .rows()
    )
    num_placebos = F.col("placebos")
    year = F.col("year").cast("int")
    num_as_extreme = num_placebos - (F.col("places_below") - F.col("capped_below"))
    p_value = F.when(
        all_not_null("mean_gap"), (1 + num_as_extreme) / (1 + num_placebos)
    )
    synthetic = F.col("synthetic")[year]
    rents = capped.select("*", F.explode("rents").alias("year", "rent")).where(
        all_not_null("rent")
    )
    return rents.select(
        *PLACE_KEYS,
        "cap_year",
        year,
        _is_cap_in_force(year).alias("in_force"),
        "rent",
        F.exp(synthetic).alias("synthetic_rent"),
        F.exp(F.ln("rent") - synthetic).alias("effect"),
        "donors",
        "match_error",
        F.exp("mean_gap").alias("mean_effect"),
        num_placebos,
        p_value.alias("p_value"),
    )


def compute_donor_weights(
    yearly: DataFrame, events: DataFrame, area: str, sub_area: str
) -> DataFrame:
    """Return each donor's ``weight`` in one capped place's control, and its imputed ``rents``."""
    members, years = _build_cohorts(yearly, events)
    members = members.where(F.col("area") == area)
    is_target = F.col("is_capped") & (F.col("sub_area") == sub_area)
    target = _fit_controls(members, years).where(is_target).first()
    if target is None:
        raise ValueError(f"The place ({area}, {sub_area}) has no rent cap or no rents")
    donors = members.where(
        ~F.col("is_capped") & (F.col("cap_year") == target["cap_year"])
    )
    weight_adjustment = sum(
        F.col("profile")[i] * coef for i, coef in enumerate(target["tilt"])
    )
    base_weight = donors.agg(
        F.try_divide(1 - F.sum(weight_adjustment), F.count("*"))
    ).scalar()
    rents = F.transform(years, lambda _, i: F.exp(F.col("profile")[i + 1]))
    return donors.select(
        *PLACE_KEYS,
        (base_weight + weight_adjustment).alias("weight"),
        F.map_from_arrays(years, rents).alias("rents"),
    )


def _build_cohorts(yearly: DataFrame, events: DataFrame) -> tuple[DataFrame, Column]:
    """Return the capped places and donors per level and first cap year, and the donor data years.

    A member's ``spells`` are the sets of capped years over which its mean gap is computed. A capped
    place has only its own spell; a donor has every spell in the cohort.
    """
    caps = (
        events.where(
            (F.col("label") == RENT_CAP) & all_not_null(*PLACE_KEYS, "first_year")
        )
        .groupBy(*PLACE_KEYS)
        .agg(
            F.min("first_year").alias("cap_year"),
            F.collect_set(F.struct("first_year", "last_year")).alias("caps"),
        )
    )
    rents, completions = (values_by_year(F.col(name)) for name in (RENT, FINISHED))
    places = checkpoint_reliably(
        yearly.groupBy(*PLACE_KEYS)
        .agg(rents.alias("rents"), completions.alias("homes"))
        .where(F.exists(F.map_values("rents"), F.isnotnull))
        .join(caps, list(PLACE_KEYS), "left")
        .withColumn("is_capped", all_not_null("cap_year"))
    )
    is_capped = F.col("is_capped")
    donor_rents = places.where(~is_capped).select(
        F.explode("rents").alias("year", "rent")
    )
    donor_years = collect_distinct_years(
        donor_rents.where(all_not_null("rent")), MAX_YEARS
    )
    years = F.lit(np.array(donor_years, np.int32))
    places = places.withColumn(
        "log_rents", F.transform(years, lambda y: F.ln(F.col("rents")[y]))
    )

    capped_years = F.filter(years, _is_cap_in_force)
    capped_columns = {"spells": F.array(capped_years), "filled": F.col("log_rents")}
    capped = places.where(is_capped).withColumns(capped_columns)
    cohorts = capped.groupBy(*_COHORT_KEYS).agg(
        F.collect_set(capped_years).alias("spells")
    )
    donors = places.where(~is_capped).select(
        *PLACE_KEYS, "is_capped", "homes", "log_rents"
    )
    donors = join_lookup(_impute_donor_rents(donors, donor_years), cohorts, ["area"])
    pre_cap_completions = F.map_values(
        F.map_filter("homes", lambda year, _: year < F.col("cap_year"))
    )
    members = checkpoint_reliably(
        capped.unionByName(donors, allowMissingColumns=True)
        .withColumn(
            "building", F.log1p(_array_mean(pre_cap_completions)) * _BUILDING_SCALE
        )
        .drop("homes")
    )
    cohort_means = members.groupBy(*_COHORT_KEYS).agg(
        F.zeroifnull(F.avg("building")).alias("usual")
    )
    profile = F.array_prepend("filled", F.coalesce("building", "usual"))
    member_profiles = join_lookup(members, cohort_means, _COHORT_KEYS).withColumn(
        "profile", profile
    )
    return member_profiles.drop("filled", "usual"), years


def _impute_donor_rents(donors: DataFrame, years: Sequence[int]) -> DataFrame:
    """Add a ``filled`` column containing the log rents with missing values imputed."""
    if not years:
        return donors.withColumn("filled", F.col("log_rents"))

    def count_and_sum_changes(batch: pa.RecordBatch) -> np.ndarray:
        log_rents = as_matrix(batch["log_rents"])
        changes = np.diff(log_rents, axis=1, prepend=log_rents[:, :1])
        return np.stack([np.isfinite(changes).sum(axis=0), np.nansum(changes, axis=0)])

    counts, sums = sum_over_batches(
        donors.select("log_rents"), count_and_sum_changes, (2, len(years))
    )
    common_trend = np.cumsum(sums / np.maximum(counts, 1))
    covariance = prior_covariance(len(years), _TREND_VARIANCE)

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            log_rents, _ = impute_missing(
                as_matrix(batch["log_rents"]), common_trend, covariance
            )
            yield batch.append_column("filled", as_vectors(log_rents))

    return donors.mapInArrow(
        impute_batches, f"{donors.schema.toDDL()}, filled array<double>"
    )


def _fit_controls(members: DataFrame, years: Column) -> DataFrame:
    """Add each member's number of ``donors``, ``synthetic`` log rents and ``tilt`` coefficients."""
    partial_sums = members.select(
        *_COHORT_KEYS, "is_capped", "log_rents", "profile"
    ).mapInArrow(
        _aggregate_donor_moments, "area string, cap_year int, sums array<double>"
    )
    cohort_moments = (
        partial_sums.select(*_COHORT_KEYS, F.posexplode("sums").alias("cell", "value"))
        .groupBy(*_COHORT_KEYS, "cell")
        .agg(F.sum("value").alias("value"))
        .groupBy(*_COHORT_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "value")))["value"].alias(
                "sums"
            )
        )
    )
    pre_cap_log_rents = F.zip_with(
        years, "log_rents", lambda year, x: F.when(year < F.col("cap_year"), x)
    )
    fit_inputs = (
        join_lookup(members, cohort_moments, _COHORT_KEYS, row_weight=MAX_YEARS)
        .withColumn("target", F.array_prepend(pre_cap_log_rents, F.col("building")))
        .withColumn("donors", F.col("sums")[0].cast("long"))
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            synthetic, coefficients = _fit_control_batch(batch)
            batch = batch.drop_columns(["sums", "target"])
            batch = batch.append_column("synthetic", as_vectors(synthetic))
            yield batch.append_column("tilt", as_vectors(coefficients))

    passthrough_schema = fit_inputs.drop("sums", "target").schema.toDDL()
    return fit_inputs.mapInArrow(
        fit_batches,
        f"{passthrough_schema}, synthetic array<double>, tilt array<double>",
    )


def _donor_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's (1, profile) vector and observed-year mask, both zeroed for capped rows."""
    is_donor = ~batch["is_capped"].to_numpy(zero_copy_only=False)[:, None]
    terms = np.column_stack(
        [np.ones(len(batch)), np.nan_to_num(as_matrix(batch["profile"]))]
    )
    return terms * is_donor, np.isfinite(as_matrix(batch["log_rents"])) & is_donor


def _aggregate_donor_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield donor cross-product sums followed by yearly observation counts, per batch and cohort."""
    for batch in batches:
        terms, observed = _donor_terms(batch)
        for row_idx in (
            batch.select(_COHORT_KEYS)
            .to_pandas()
            .groupby(_COHORT_KEYS)
            .indices.values()
        ):
            sums = np.append(
                terms[row_idx].T @ terms[row_idx], observed[row_idx].sum(axis=0)
            )
            yield batch.select(_COHORT_KEYS).take(row_idx[:1]).append_column(
                "sums", as_vectors(sums[None])
            )


def _fit_control_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's synthetic log rents and ridge coefficients, fitting donors leave-one-out.

    A donor's weight is 1 / donors + dot(coefficients, its profile - the donors' mean profile).
    """
    terms, observed = _donor_terms(batch)
    num_terms = terms.shape[1]
    cross_products, observed_counts = np.split(
        as_matrix(batch["sums"]), [num_terms * num_terms], axis=1
    )
    moments = (
        cross_products.reshape(-1, num_terms, num_terms)
        - terms[:, :, None] * terms[:, None, :]
    )
    means = moments[:, 0, 1:] / np.maximum(moments[:, 0, :1], 1)
    scatter = moments[:, 1:, 1:] - moments[:, 0, 1:, None] * means[:, None, :]

    target = as_matrix(batch["target"])
    has_donor_data = observed_counts - observed > 0
    feature_mask = np.isfinite(target)
    feature_mask[:, 1:] &= has_donor_data
    ridge_matrix = scatter * (
        feature_mask[:, :, None] & feature_mask[:, None, :]
    ) + _RIDGE_PENALTY * np.eye(num_terms - 1)
    coefficients = np.linalg.solve(
        ridge_matrix, np.where(feature_mask, target - means, 0.0)[:, :, None]
    )
    synthetic = (means + (scatter @ coefficients)[:, :, 0])[:, 1:]
    can_estimate = has_donor_data & feature_mask[:, 1:].any(axis=1, keepdims=True)
    return np.where(can_estimate, synthetic, np.nan), coefficients[:, :, 0]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that their per-row matrices fit in memory."""
    for batch in batches:
        max_rows = _MAX_CELLS_PER_BATCH // (len(batch["log_rents"][0]) + 2) ** 2
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def _is_cap_in_force(year: Column) -> Column:
    """Return whether any of the row's ``caps`` is in force in ``year``."""
    return F.exists(
        "caps",
        lambda cap: year.between(cap["first_year"], F.coalesce(cap["last_year"], year)),
    )


def _array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null values, or null if there are none."""
    non_null_values = F.array_compact(values)
    total = F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(non_null_values))
