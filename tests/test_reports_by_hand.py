"""Test each report against hand-computed results, covering ties, nulls and boundary values.

All places, URLs and response bodies are synthetic test data.
"""

import json
import math
from datetime import datetime

import pytest

from hearthstat.plans.catalog import JOBS
from tests import messy_tables
from tests.helpers import assert_rows

CITY = ("105", "1")
TOWN = ("105", "2")
VILLAGE = ("105", "3")


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables, leaving all other inputs empty."""
    return lambda name, **tables: JOBS[name](
        spark, messy_tables.write(tmp_path, tables)
    )


def make_annual_rows(first_year, *values, place=CITY):
    """Build annual rows for consecutive years. A None value skips that year."""
    years = enumerate(values, start=first_year)
    return [
        (*place, str(year), "-1", str(value))
        for year, value in years
        if value is not None
    ]


def make_quarterly_rows(year, *values, place=CITY):
    """Build quarterly rows for one year. A None value skips that quarter."""
    quarters = enumerate(values, start=1)
    return [
        (*place, str(year), str(n), str(value))
        for n, value in quarters
        if value is not None
    ]


def make_december_rows(first_year, *rates):
    return [(year, 12, rate) for year, rate in enumerate(rates, start=first_year)]


def with_city_key(*rows):
    return [(*CITY, *row) for row in rows]


def day(day_of_month, month=1):
    return datetime(2025, month, day_of_month)


def make_download_row(download_id, body, url="x://a", kind="rent", on=None):
    text = body if isinstance(body, str) else json.dumps(body)
    return (download_id, url, kind, day(on or download_id), 200, text)


def make_rates_body(*entries):
    return {
        "Data": [dict(zip(("Anyo", "FK_Periodo", "Valor"), entry)) for entry in entries]
    }


def update(update_id, figure, year="2020", published=None, received=None):
    published = published or day(update_id)
    key = ("rent", *CITY, year, "-1")
    return (update_id, *key, figure, figure is None, published, received or published)


def test_homes_started_vs_finished(report):
    started = (
        make_annual_rows(2006, 50, 9)
        + make_quarterly_rows(2006, 1, 1)
        + make_quarterly_rows(2008, 4, 5)
        + make_annual_rows(2010, 3)
    )
    finished = (
        make_annual_rows(2005, 10, 20, 1000, 6, "..")
        + make_annual_rows(2006, 30)
        + make_quarterly_rows(2009, 8)
    )
    finished += [(*CITY, "2011", None, "5"), *make_annual_rows(2007, 4, place=TOWN)]
    totals = [
        (2005, None, 10, None),
        (2006, 50, 30, 20),
        (2007, 9, 1000, -991),
        (2008, 9, 6, 3),
    ]
    totals += [(2009, None, None, None), (2010, 3, None, None)]
    assert_rows(
        report(
            "homes_started_vs_finished", homes_started=started, homes_finished=finished
        ),
        [(*CITY, *row, 20.0, 6.0) for row in totals]
        + [(*TOWN, 2007, None, 4, None, None, None)],
    )


def test_homes_timeline(report):
    started = (
        make_annual_rows(2006, -1, "..")
        + make_annual_rows(2022, 5, 0)
        + [(*CITY, "2008p", "-1", "1")]
    )
    finished = make_annual_rows(2020, 7) + make_quarterly_rows(2020, 3, 3)
    result = report("homes_timeline", homes_started=started, homes_finished=finished)
    labelled = [
        (2006, -1, None),
        (2007, None, "crisis"),
        (2022, 5, "pandemic"),
        (2023, 0, None),
    ]
    expected = [("started", *CITY, *row) for row in labelled]
    assert_rows(
        result, expected + [("finished", *CITY, 2020, n, "pandemic") for n in (6, 7)]
    )


def test_annual_total_conflicts(report):
    started = (
        make_annual_rows(2010, 10, 7, "..")
        + make_annual_rows(2010, 9)
        + make_quarterly_rows(2010, 3, "..", 2)
    )
    started += (
        make_quarterly_rows(2010, 3)
        + make_quarterly_rows(2011, 3, 4)
        + make_quarterly_rows(2012, 1)
    )
    result = report("annual_total_conflicts", homes_started=started)
    assert_rows(result, [("started", *CITY, 2010, 10, 8, 2, 3, 2)])


def test_best_break_year_breaks_ties_by_earliest_year(report):
    homes = make_annual_rows(2000, 10, 10, 10, 10, 2, 2, 2, 2) + make_annual_rows(
        2000, *range(6), place=TOWN
    )
    assert_rows(
        report("best_break_year", homes_finished=homes),
        with_city_key((2003, 10.0, 2.0)),
    )


def test_child_parent_reconciliation(report):
    names = [(*CITY, "", "103", "9"), (*CITY, "", "103", "10"), (*CITY, "", None, "0")]
    names += [
        (*TOWN, "", "103", "10"),
        (*VILLAGE, "", "103", "10"),
        ("107", "1", "", *CITY),
    ]
    homes = make_annual_rows(2010, 4, 5) + make_annual_rows(2010, 3, "..", place=TOWN)
    homes += make_annual_rows(2010, 9, None, 1, place=("103", "10")) + make_annual_rows(
        2011, 6, place=("107", "1")
    )
    county = [
        ("103", "10", 2010, 3, 2, 7, 9, 2),
        ("103", "10", 2011, 3, 1, 5, None, None),
    ]
    result = report(
        "child_parent_reconciliation", homes_finished=homes, place_names=names
    )
    assert_rows(result, county + with_city_key((2011, 1, 1, 6, 5, -1)))


def test_completion_lag_breaks_ties_by_shortest_lag(report):
    years = range(2010, 2016)
    started = [row for year in years for row in make_quarterly_rows(year, 1, 5, 2, 9)]
    finished = [
        row for year in years for row in make_quarterly_rows(year, 4, 18, 2, 10)
    ]
    constant = [
        row
        for year in years
        for row in make_quarterly_rows(year, 3, 3, 3, 3, place=TOWN)
    ]
    tables = {
        "homes_started": started + constant,
        "homes_finished": finished + constant,
    }
    assert_rows(report("completion_lag", **tables), with_city_key((2, 22, 1.0)))


def test_completion_lag_uses_max_valid_value_per_quarter(report):
    started = [
        row
        for year in range(2010, 2015)
        for row in make_quarterly_rows(year, 1, 5, 2, 9)
    ]
    finished = [
        row
        for year in range(2010, 2016)
        for row in make_quarterly_rows(year, 4, 18, 2, 10)
    ]
    started += make_quarterly_rows(2015, -1, "..") + make_quarterly_rows(
        " 2011.0", 0, -7, 2, 3
    )
    periods = [
        (None, "1"),
        ("2012", None),
        ("2012", "-1"),
        ("2012", "01"),
        ("2147483647", "4"),
    ]
    edge_cases = [(*CITY, *period, "99") for period in periods] + [
        (*CITY, "2012", "1", None)
    ]
    tables = {
        name: rows * 2 + edge_cases + [("105", None, *row[2:]) for row in rows]
        for name, rows in {"homes_started": started, "homes_finished": finished}.items()
    }
    assert_rows(report("completion_lag", **tables), with_city_key((2, 20, 1.0)))


def test_construction_backlog(report):
    started = make_annual_rows(2010, 0, 10, 99, 6)
    finished = make_annual_rows(2010, 2, 3, "..", 7)
    result = report(
        "construction_backlog", homes_started=started, homes_finished=finished
    )
    balances = (2010, 0, 2, -2, None), (2011, 10, 5, 5, 0.5), (2013, 16, 12, 4, 0.75)
    assert_rows(result, with_city_key(*balances))


def test_homes_county_totals(report):
    names = [(*CITY, "", "103", "9"), (*CITY, "", "103", "10"), (*TOWN, "", "105", "1")]
    homes = make_annual_rows(2010, 1, 2) + make_annual_rows(2010, 4, "..", place=TOWN)
    homes += make_annual_rows(2010, 50, place=("107", "1"))
    county_years = [("10", 2010, 1, 1), ("10", 2011, 2, 1), ("unknown", 2010, 4, 1)]
    subtotals = [
        ("10", None, 3, 1),
        ("unknown", None, 4, 1),
        (None, 2010, 5, 2),
        (None, 2011, 2, 1),
    ]
    result = report("homes_county_totals", homes_finished=homes, place_names=names)
    assert_rows(result, [*county_years, *subtotals, (None, None, 7, 2)])


def test_homes_moving_average(report):
    result = report(
        "homes_moving_average",
        homes_finished=make_annual_rows(2010, 8, 2, None, "..", 8, 11),
    )
    before_gap = (2010, 8, 8.0, 1, 8, 2010), (2011, 2, 5.0, 2, 8, 2010)
    assert_rows(
        result,
        with_city_key(
            *before_gap, (2014, 8, 6.0, 3, 8, 2010), (2015, 11, 7.0, 3, 11, 2015)
        ),
    )


def test_quarterly_seasonality(report):
    started = (
        make_quarterly_rows(2010, 1, 3, 1, 0)
        + make_quarterly_rows(2011, 1, 1, 3, 0)
        + make_quarterly_rows(2012, 9, 9, 9, -1)
    )
    tables = {
        "homes_started": started,
        "homes_finished": make_quarterly_rows(2010, 0, 0, 0, 0),
    }
    assert_rows(
        report("quarterly_seasonality", **tables),
        [
            ("started", *CITY, 2, 0.2, 0.4, 0.4, 0.0, 2),
            ("finished", *CITY, 1, *[None] * 4, 1),
        ],
    )


def test_quarters_scaled_to_annual(report):
    homes = (
        make_annual_rows(2010, 7, 5, 5)
        + make_quarterly_rows(2010, 1, 1, 2, 1)
        + make_quarterly_rows(2011, 0, 0, 0, 0)
    )
    result = report(
        "quarters_scaled_to_annual",
        homes_finished=homes + make_quarterly_rows(2012, 1, 1, 1),
    )
    assert_rows(
        result,
        with_city_key(
            (2010, 1, 1, 2), (2010, 2, 1, 1), (2010, 3, 2, 3), (2010, 4, 1, 1)
        ),
    )


def test_adjusted_rent_timeline(report):
    rents = make_annual_rows(2018, 100, 999, 200, 0, 300) + make_annual_rows(2020, 150)
    index = make_december_rows(2018, 1.0, None, 10.0, 1.0, -50.0) + [(2020, 12, 4.0)]
    labelled = (2020, 200.0, 110.0, "intervention")
    assert_rows(
        report("adjusted_rent_timeline", rent_prices=rents, consumer_index=index),
        with_city_key((2018, 100.0, None, None), labelled, (2022, 300.0, 100.0, None)),
    )


def test_event_rent_impact(report):
    rents = make_annual_rows(2009, 100, None, 150) + make_annual_rows(
        2009, 300, None, 330, place=TOWN
    )
    year_ranges = [(2010, 2011), (2010, 2011), (2010, None), (2011, 2011), (2012, 2009)]
    events = [(*CITY, "flood", *year_range) for year_range in year_ranges]
    result = report("event_rent_impact", rent_prices=rents, place_events=events)
    assert_rows(result, with_city_key(("flood", 2010, 2011, 1.5, 1.2, 1.25)))


def test_inflation_capped_rent(report):
    rents = make_annual_rows(2010, 100, 200, 200, 50, 400, None, 500)
    index = make_december_rows(2010, 0.0, 10.0, -50.0, 10.0, None, 1.0, 1.0)
    result = report("inflation_capped_rent", rent_prices=rents, consumer_index=index)
    capped = [
        (2010, 100.0, 2010),
        (2011, 110.0, 2010),
        (2012, 55.0, 2010),
        (2013, 50.0, 2010),
    ]
    assert_rows(
        result.drop("rent"),
        with_city_key(*capped, (2014, 400.0, 2014), (2016, 500.0, 2016)),
    )


def test_inflation_tracking(report):
    rents = make_annual_rows(2010, 100, 200, 400, 440, 880, 1760, 1) + make_annual_rows(
        2012, 100, 55, place=TOWN
    )
    index = make_december_rows(2011, 0.0, 0.0, 10.0, 0.0, 0.0, -100.0)
    result = report("inflation_tracking", rent_prices=rents, consumer_index=index)
    assert_rows(result, [(*CITY, 5, 4, 1.8, 2, 2011), (*TOWN, 1, 0, 0.5, 0, None)])


def test_interpolated_rent_fills_gaps_of_at_most_five_years(report):
    rents = (
        make_annual_rows(2000, 100, 0)
        + make_quarterly_rows(2000, 999)
        + make_quarterly_rows(2006, 150, 170, -5)
    )
    result = report(
        "interpolated_rent", rent_prices=rents + make_annual_rows(2013, 300)
    )
    interpolated = [(2000 + n, 100.0 + 10 * n, "interpolated") for n in range(1, 6)]
    observed = (
        (2000, 100.0, "reported"),
        (2006, 160.0, "quarters"),
        (2013, 300.0, "reported"),
    )
    assert_rows(result, with_city_key(*observed, *interpolated))


def test_label_place_events(report):
    events = with_city_key(
        ("flood", 2011, 2011), ("flood", 2011, 2011), ("Zoning", 2011, None)
    )
    events += with_city_key((None, 2010, 2012), ("x", None, 2012), ("y", 2012, 2010))
    result = report(
        "label_place_events",
        rent_prices=make_annual_rows(2010, 1, 2, 3),
        place_events=events,
    )
    labelled = (
        (2010, 1.0, 0, None),
        (2011, 2.0, 2, "Zoning|flood"),
        (2012, 3.0, 1, "Zoning"),
    )
    assert_rows(result, with_city_key(*labelled))


def test_lagged_supply_rent_correlation(report):
    rents = make_annual_rows(2003, 9, 100, 100, 200, 600)
    homes = make_annual_rows(2003, 1, 3, 2, 2, 2)
    result = report(
        "lagged_supply_rent_correlation", rent_prices=rents, homes_finished=homes
    )
    assert_rows(
        result, with_city_key((0, 3, None), (1, 3, -math.sqrt(3) / 2), (2, 3, 0.5))
    )


@pytest.fixture
def neighbourhoods():
    rents = make_annual_rows(2010, 200) + make_annual_rows(2011, 50, place=("107", "a"))
    for code, rent in zip("abcdz", (100, 300, 300, 200, 999)):
        rents += make_annual_rows(2010, rent, place=("107", code))
    names = [("107", code, "", *CITY) for code in "abcd"] + [("107", "a", "", *TOWN)]
    return {"rent_prices": rents, "place_names": names}


def test_neighbourhood_rent_premium(report, neighbourhoods):
    ranked = [("a", 100.0, 0.5, 4), ("b", 300.0, 1.5, 1), ("c", 300.0, 1.5, 1)]
    ranked += [("d", 200.0, 1.0, 3)]
    expected = [(code, 2010, "1", *rest) for code, *rest in ranked]
    result = report("neighbourhood_rent_premium", **neighbourhoods)
    assert_rows(result, [*expected, ("a", 2011, "1", 50.0, None, 1)])


def test_rent_inequality(report, neighbourhoods):
    result = report("rent_inequality", **neighbourhoods)
    assert_rows(result, [("1", 2010, 4, 250.0, 3.0, 700 / 3600)])


def test_real_rent(report):
    rents = make_annual_rows(2004, 1, 100, None, 330, 400, 500)
    index = make_december_rows(2006, 10.0, 50.0, None, 1.0)
    deflated = (2005, 100.0, 1.0, 100.0, 100.0), (2007, 330.0, 1.65, 200.0, 200.0)
    assert_rows(
        report("real_rent", rent_prices=rents, consumer_index=index),
        with_city_key(
            *deflated, (2008, 400.0, None, None, None), (2009, 500.0, None, None, None)
        ),
    )


def test_rent_cap_effect(report):
    rents = make_annual_rows(2019, 100, 100, 100, None, None, 100) + make_annual_rows(
        2019, 100, 100, place=TOWN
    )
    rents += make_annual_rows(2019, 100, 400, None, None, None, 100, place=VILLAGE)
    events = with_city_key(("rent cap", 2020, 2020), ("rent cap", 2022, None))
    events += [(*TOWN, "Rent cap", 2020, None)]
    result = report("rent_cap_effect", rent_prices=rents, place_events=events)
    assert_rows(result, [("105", 2020, 0, 1, 2, 0.5)])


def test_rent_outliers(report):
    rents = (
        make_quarterly_rows(2010, 24, 25, 100, 200)
        + make_annual_rows(2010, 400)
        + [(*CITY, "2010", None, "401")]
    )
    result = report(
        "rent_outliers", rent_prices=rents + make_quarterly_rows(2011, 1, 999, -3)
    )
    assert_rows(
        result, with_city_key((2010, "1", 24.0, 100.0), (2010, None, 401.0, 100.0))
    )


def test_rent_quintile_moves(report):
    rents = make_annual_rows(2005, 1, place=("105", "only then"))
    for place, start_rent, end_rent in [
        (CITY, 100, 400),
        (TOWN, 100, 200),
        (VILLAGE, 300, 300),
    ]:
        rents += make_annual_rows(2005, start_rent, place=place) + make_annual_rows(
            2023, end_rent, place=place
        )
    transitions = [(1, 4, 1, 0.5, 4.0), (1, 1, 1, 0.5, 2.0), (4, 2, 1, 1.0, 1.0)]
    assert_rows(
        report("rent_quintile_moves", rent_prices=rents),
        [("105", *t) for t in transitions],
    )


def test_repeat_rent_index_ignores_sample_composition_and_excludes_unlinked_quarters(
    report,
):
    series = {
        "a": (100, 110),
        "b": (None, 9000, None, 18000),
        "c": (10, 44),
        "d": (None, None, 5),
    }
    rents = make_quarterly_rows(2011, 7, 8, place=("107", "e")) + make_annual_rows(
        2010, 1, place=("107", "a")
    )
    for code, values in series.items():
        rents += make_quarterly_rows(2010, *values, place=("107", code))
    names = [("107", code, "", *CITY) for code in "abcde"]
    result = report("repeat_rent_index", rent_prices=rents, place_names=names)
    assert_rows(
        result,
        with_city_key((2010, 1, 2, 100.0), (2010, 2, 3, 220.0), (2010, 4, 1, 440.0)),
    )


def test_supply_rent_rank_correlation(report):
    rents, homes = [], []
    for place, finished, rent in [(CITY, 5, 130), (TOWN, 5, 120), (VILLAGE, 900, 110)]:
        rents += make_annual_rows(2009, 100, rent, rent, place=place)
        homes += make_annual_rows(2009, finished, finished, finished, place=place)
    result = report(
        "supply_rent_rank_correlation", rent_prices=rents, homes_finished=homes
    )
    assert_rows(result, [("105", 2010, 3, -0.866025404), ("105", 2011, 3, None)])


def test_top_rent_rises_breaks_ties_lexicographically_by_code(report):
    rents = [
        row
        for n in range(1, 13)
        for row in make_annual_rows(2010, 100, 50, place=("105", str(n)))
    ]
    rents += make_annual_rows(2011, 200, place=("105", "9"))
    names = [("105", "9", name, None, None) for name in ("b", " c", "B ", None)]
    tied = enumerate(["1", "10", "11", "12", "2", "3", "4", "5", "6"], start=2)
    expected = [("105", 2011, rank, code, None, 50.0, 0.5) for rank, code in tied]
    result = report("top_rent_rises", rent_prices=rents, place_names=names)
    assert_rows(result, [("105", 2011, 1, "9", "B", 200.0, 2.0), *expected])


def test_yearly_place_facts(report):
    result = report(
        "yearly_place_facts",
        rent_prices=make_annual_rows(2010, 500, 0, ".."),
        homes_started=make_quarterly_rows(2011, 1, 2),
        consumer_index=[
            (2010, 12, 1.0),
            (2010, 12, 2.0),
            (2010, 12, math.inf),
            (2011, 11, 3.0),
        ],
        place_names=with_city_key((" Vila ", None, None), ("vila", None, None)),
    )
    facts = (2010, "Vila", 500.0, None, None, 2.0), (2011, "Vila", None, 3, None, None)
    assert_rows(result, with_city_key(*facts))


def test_conflicting_figures(report):
    rents = (
        make_annual_rows(2010, 12, 5)
        + make_annual_rows(2010, " 12.0 ", 5.5)
        + make_annual_rows(2010, "..", 5)
    )
    homes = make_annual_rows(2011, 5) + make_annual_rows(2011, 5.5)
    result = report("conflicting_figures", rent_prices=rents, homes_started=homes)
    assert_rows(result, [("rent", *CITY, 2011, "-1", 3, 2, 5.0, 5.5)])


def test_partitioned_panel_store(report):
    rents = [("0105", "1", "2010", "-1", "5")] * 2 + [("0105", "01", None, "1", None)]
    rents += [("", None, "2010", "-1", ""), (None, "1", "2010", " -1", None)]
    result = report("partitioned_panel_store", rent_prices=rents)
    assert_rows(result, [("rent", "0105", 3, 2, 2, 2), ("rent", None, 2, 1, 1, 1)])


def test_place_code_audit(report):
    started = [
        ("105", code, None, None, None)
        for code in ("1", " 01 ", " 01 ", "000", "02", None)
    ]
    names = [(*place, None, None, None) for place in (CITY, ("105", "0"), ("107", "2"))]
    unlisted = [(" 01 ", 2, "1"), ("000", 1, "0"), ("02", 1, None)]
    assert_rows(
        report("place_code_audit", homes_started=started, place_names=names),
        [("105", code, "unlisted", *rest) for code, *rest in unlisted]
        + [("105", "0", "unused", 0, None), ("107", "2", "unused", 0, None)],
    )


def test_series_gaps(report):
    rows = make_annual_rows(2010, "..", 5, 0, None, 5, 5, "..", 5, "..")
    result = report("series_gaps", rent_prices=rows, homes_started=rows)
    gaps = {"rent": (2012, 2013, 2), "started": (2013, 2013, 1)}
    expected = [
        (name, *CITY, *gap) for name in gaps for gap in (gaps[name], (2016, 2016, 1))
    ]
    assert_rows(result, expected)


def test_validate_panels_reports_first_rejection_reason(report):
    rejected = [
        (None, "1", "x", "x", None, "place"),
        (*CITY, "1e3", "x", None, "year"),
        (*CITY, "2010", " -1", None, "quarter"),
        (*CITY, "2010", "4", " .. ", "missing"),
        (*CITY, "2010", "4", "612,40", "unreadable"),
        (*CITY, "2010", "4", "0", "range"),
    ]
    rents = [row[:-1] for row in rejected] + make_annual_rows(2010, 0.5)
    result = report(
        "validate_panels",
        rent_prices=rents,
        homes_started=make_annual_rows(2010, 0, -1),
    )
    negative = ("started", *CITY, "2011", "-1", "-1", "range")
    assert_rows(result, [negative, *(("rent", *row) for row in rejected)])


def test_figure_history(report):
    updates = [
        update(4, "5.0", published=day(3)),
        update(3, None),
        update(2, "5"),
        update(1, "5"),
    ]
    result = report(
        "figure_history", figure_updates=[*updates, updates[1], update(5, "1", None)]
    )
    versions = [(1, 1, "5", False, day(1), day(3)), (3, 2, None, True, day(3), day(3))]
    key_columns = ("dataset", "area", "sub_area", "year", "quarter")
    assert_rows(
        result.drop(*key_columns), [*versions, (4, 3, "5.0", False, day(3), None)]
    )


def test_figures_as_of(report):
    cutoff = day(1, month=3)
    updates = [update(1, "5", "2020"), update(2, "6", "2020", received=cutoff)]
    updates += [update(3, "7", "2021"), update(4, None, "2021", received=cutoff)]
    updates += [update(6, "8", "2022"), update(5, "9", "2022", received=cutoff)]
    updates += [update(7, None, "2023"), update(8, "1", "2023", received=cutoff)]
    result = report("figures_as_of", figure_updates=updates)
    outcomes = [("5", "6", "revised"), ("7", None, "withdrawn"), ("8", "8", "same")]
    assert_rows(result.select("figure_then", "figure_now", "outcome"), outcomes)


def test_code_lists_all_levels(report):
    def make_body(**names):
        return {"Àmbits": {"107": names, "105": {}}, "valors": []}

    downloads = [
        make_download_row(1, make_body(a="Old", b=None)),
        make_download_row(2, make_body(a="New"), on=1),
    ]
    downloads += [
        make_download_row(3, make_body(a=None)),
        make_download_row(4, {"Àmbits": {"107": {"a": "Broken"}}}),
    ]
    result = report("code_lists_all_levels", indicator_downloads=downloads)
    assert_rows(result, [("107", "a", "New", 2, 3), ("107", "b", None, 0, 1)])


def test_download_health(report):
    valid_body = {"valors": []}
    downloads = [
        make_download_row(1, valid_body),
        make_download_row(2, "<html>"),
        make_download_row(3, {"error": 1}, on=2),
    ]
    downloads += [
        make_download_row(4, "", "x://b"),
        make_download_row(5, valid_body, "x://b", on=4),
    ]
    index_downloads = [make_download_row(1, valid_body, "x://c", "general")]
    assert_rows(
        report(
            "download_health",
            indicator_downloads=downloads,
            index_downloads=index_downloads,
        ),
        [
            ("x://a", 3, 1, 1, day(2), day(1), True),
            ("x://b", 2, 1, 1, day(4), day(4), False),
            ("x://c", 1, 0, 0, day(1), None, True),
        ],
    )


def test_index_rate_revisions(report):
    bodies = [
        make_rates_body((2020, 1, 1.0), (2020, 2, 1.0), (2020, 3, None)),
        make_rates_body((2020, 1, 9.0), (2020, 2, 9.0), (2020, 3, 2.0)),
        make_rates_body(
            (2020, 1, 1.0), (2020, 2, 0.5), (2020, 2, 1.5), (2020, 3, None)
        ),
    ]
    downloads = [
        make_download_row(n, body, kind="general")
        for n, body in enumerate(bodies, start=1)
    ]
    result = report("index_rate_revisions", index_downloads=downloads)
    assert_rows(result, [("general", 2020, 2, 1.0, 1.5, 0.5)])


def test_index_series_yearly(report):
    entries = [
        (2020, 12, 1),
        (2020, 5, 2),
        (2020, 3, 2),
        (2020, 3, 0),
        (2020, 13, 9),
        (2021, 1, 4),
    ]
    bodies = [
        make_rates_body((2019, 1, 1)),
        make_rates_body(*entries, (2021, 12, None)),
        '{"Data": [',
    ]
    downloads = [
        make_download_row(n, body, kind="food")
        for n, body in enumerate(bodies, start=1)
    ]
    result = report("index_series_yearly", index_downloads=downloads)
    assert_rows(
        result, [("food", 2020, 3, 1.666667, 1.0, 3), ("food", 2021, 1, 4.0, None, 1)]
    )


def test_reload_changes(report):
    record = [*CITY, "2020", "-1", "5"]
    null_record = [*CITY, "2021", None, None]
    dict_record = {"area": 105, "sub_area": 1, "year": 2020, "quarter": -1, "amount": 5}
    loads = [
        [],
        [record, null_record, null_record],
        [null_record, dict_record, [*record[:4], "5.0"]],
    ]
    downloads = [
        make_download_row(n, {"valors": records})
        for n, records in enumerate(loads, start=1)
    ]
    downloads += [
        make_download_row(4, "broken"),
        make_download_row(5, {"valors": [record]}, "x://once"),
    ]
    result = report("reload_changes", indicator_downloads=downloads)
    assert_rows(
        result, [("x://a", *null_record, 2, 1), ("x://a", *record[:4], "5.0", 0, 1)]
    )


def test_provisional_annual_homes(report):
    finished = (
        make_quarterly_rows(2018, 6)
        + make_quarterly_rows(2019, 5, 15, 25, 35)
        + make_quarterly_rows(2020, 3, 6, "..", -1)
    )
    finished += (
        make_quarterly_rows(2021, 9)
        + make_annual_rows(2021, 50)
        + make_quarterly_rows(2022, 100, 0, 0, 0)
    )
    finished += (
        make_quarterly_rows(2023, None, None, None, 8)
        + make_annual_rows(2023, "..")
        + make_quarterly_rows(2024, "..")
    )
    started = make_quarterly_rows(2020, 0, 0, 0)
    estimates = [
        (2018, 1, 6, 0.25, 24.0),
        (2020, 2, 9, 0.3, 30.0),
        (2023, 1, 8, 0.2, 40.0),
    ]
    assert_rows(
        report(
            "provisional_annual_homes", homes_finished=finished, homes_started=started
        ),
        [("finished", *CITY, *row) for row in estimates]
        + [("started", *CITY, 2020, 3, 0, 0.75, 0.0)],
    )


def test_rent_slumps(report):
    rents = make_annual_rows(2005, 100, 100, 80, 90, 80, None, 100, 200, 150, "..", 0)
    rents += make_annual_rows(2007, 70) + make_annual_rows(2005, 1, 2, 2, place=TOWN)
    assert_rows(
        report("rent_slumps", rent_prices=rents),
        with_city_key(
            (2006, 100.0, 2007, 80.0, 0.2, 2011), (2012, 200.0, 2013, 150.0, 0.25, None)
        ),
    )


def test_revision_bias(report):
    updates = [
        update(1, "80", received=day(20)),
        update(2, "5"),
        update(3, "100"),
        update(4, None),
    ]
    updates += [
        update(5, "100", " 2020"),
        update(6, "90", " 2020"),
        update(6, "90", " 2020"),
    ]
    updates += [update(7, "0", "2008p"), update(8, "..", "2021")]
    assert_rows(
        report("revision_bias", figure_updates=updates),
        [("rent", 2020, 2, 1, 1, 1, 0.05), ("rent", None, 1, 0, 0, 0, 0.0)],
    )
