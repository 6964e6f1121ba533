"""Domain constants for the housing statistics and settings for the housing study."""

from typing import NamedTuple

# A place is identified by a geographic level (``area``) and a code within that level. Codes are
# compared as exact strings.
PLACE_KEYS = ("area", "sub_area")
# A cell is a single value that the statistics office can publish, correct or withdraw.
CELL_KEYS = ("dataset", *PLACE_KEYS, "year", "quarter")

# The three panel datasets and their measure columns.
RENT = "rent"
STARTED = "started"
FINISHED = "finished"
CONSTRUCTION_DATASETS = (STARTED, FINISHED)
DATASETS = (RENT, *CONSTRUCTION_DATASETS)
MEASURES = {RENT: "amount", STARTED: "quantity", FINISHED: "quantity"}
# Dataset name of the monthly consumer price index (CPI) when listed alongside the panels.
INDEX = "index"

# Publisher codes for geographic levels, periods within a year and the CPI series.
COUNTY = "103"
CITY = "105"
NEIGHBOURHOOD = "107"
WHOLE_YEAR = "-1"
QUARTERS = ("1", "2", "3", "4")
DECEMBER = 12
GENERAL_SERIES = "general"


class Period(NamedTuple):
    """A labelled, inclusive range of years."""

    label: str
    first_year: int
    last_year: int


# Study settings: the default city, the year range, the break year for before/after comparisons
# and the events annotated on timelines.
STUDIED_CITY = "8019"
FIRST_YEAR = 2005
LAST_YEAR = 2023
BREAK_YEAR = 2007
CRISIS = Period("crisis", 2007, 2008)
PANDEMIC = Period("pandemic", 2020, 2022)
INTERVENTION = Period("intervention", 2020, 2020)
RENT_CAP = "rent cap"
