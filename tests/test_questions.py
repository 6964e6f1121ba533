"""Test the three housing questions against hand-calculated results for one city."""

import pandas as pd
import pytest
from hearthstat.operators import inflation
from tests.helpers import assert_rows, table

CITY = ("105", "8019")
RENTS = {
    2005: "700",
    2006: "750",
    2007: "800",
    2008: "820",
    2009: "..",
    2010: "780",
    2011: "770",
}
HOMES = {
    2004: {"-1": "400"},
    2005: {"-1": "100", "1": "10", "2": "20", "3": "30", "4": "40"},
    2006: {"1": "50", "2": "50", "3": "50", "4": "50"},
    2007: {"-1": "1000"},
    2008: {"-1": "90", "1": "20", "2": "20", "3": "20", "4": "20"},
    2009: {"1": "15", "2": ".."},
    2010: {"1": ".."},
    2011: {"-1": "60"},
    2012: {None: "7"},
}
DECEMBER_RATES = {
    2004: 3.0,
    2005: 4.0,
    2006: 2.0,
    2008: 1.0,
    2009: -1.0,
    2010: 3.0,
    2011: 2.5,
}


@pytest.fixture
def rent_panel(spark):
    rows = [(*CITY, str(year), "-1", amount) for year, amount in RENTS.items()]
    rows += [(*CITY, "2005", "1", "690"), ("107", "8019", "2005", "-1", "999")]
    return table(spark, "rent_prices", [*rows, ("105", "08019", "2005", "-1", "600")])


@pytest.fixture
def homes_panel(spark):
    rows = [
        (*CITY, str(year), *entry) for year in HOMES for entry in HOMES[year].items()
    ]
    return table(spark, "homes_finished", rows)


@pytest.fixture
def index(spark):
    rows = [(year, 12, rate) for year, rate in DECEMBER_RATES.items()]
    return table(spark, "consumer_index", [*rows, (2006, 11, 9.9), (2007, 11, 3.0)])


def test_year_end_rates_use_december_values(index):
    labels = {2008: "crisis"}
    expected = [
        (year, rate, labels.get(year))
        for year, rate in DECEMBER_RATES.items()
        if year > 2004
    ]
    assert_rows(inflation.year_end_rates(index), expected)
