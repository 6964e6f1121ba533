"""Generate input tables with frequent data quality issues of every kind.

All data is synthetic, including the URLs and the corrupted documents.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hearthstat.sources.inputs import SCHEMAS
from tests.helpers import arrow_table

SKEWED_PLACE = ("107", "0")
CITIES = [("105", code) for code in ("8019", "1", "2", "3", "4", "5", "6", "7")]
NEIGHBOURHOODS = [("107", str(code)) for code in range(1, 15)]
PLACES = [("103", "1"), ("103", "2"), *CITIES, *NEIGHBOURHOODS]

DIRTY_AREAS = [None, "", "0105", "a/b=c"]
DIRTY_CODES = [None, "", "08019", " 1 ", "000", "é", "😀"]
DIRTY_YEARS = [
    None,
    "",
    " 2010\t",
    "2008.0",
    "2008p",
    "1e3",
    "2147483647",
    "-2147483648",
    "9" * 10,
]
DIRTY_QUARTERS = [None, "", " -1", "T2", "5", "01"]
DIRTY_FIGURES = [
    *(
        None,
        "",
        "..",
        " .. ",
        "612,40",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        "n/a",
    ),
    *(
        "0",
        "-0.0",
        "-7",
        "+8",
        " 12 ",
        "\n12.7",
        ".5",
        "5.",
        "1e3",
        "2147483647",
        "3000000000",
    ),
]
NAMES = [
    None,
    "Gràcia",
    "Gràcia",
    " Gràcia ",
    "gràcia",
    'l\'Est, "vell"',
    "",
    "😀",
    "～",
]
BAD_BODIES = [
    None,
    "",
    " \n",
    "<html>Closed</html>",
    '{"error": "slow"}',
    "[]",
    "null",
    "7",
]


def write(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``output_dir``; those not in ``tables`` are left empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = DirtyDataGenerator(seed)
    indicators = _generate_indicator_downloads(rng)
    indexes = _generate_index_downloads(rng)
    links = [row[1:3] for row in indicators] + [(row[1], "index") for row in indexes]
    return {
        "rent_prices": _generate_panel(rng, lambda: f"{rng.randint(2000, 2040) / 4}"),
        "homes_started": _generate_panel(rng, lambda: str(rng.randint(0, 30))),
        "homes_finished": _generate_panel(rng, lambda: str(rng.randint(0, 9))),
        "consumer_index": _generate_consumer_index(rng),
        "place_names": _generate_place_names(rng),
        "place_events": _generate_place_events(rng),
        "figure_updates": _generate_figure_updates(rng),
        "source_links": [*links, (None, "rent"), ("https://retired.example/", None)],
        "indicator_downloads": indicators,
        "index_downloads": indexes,
        "source_series": [
            *(row[1:3] for row in indexes),
            (indexes[0][1], None),
            (None, "general"),
        ],
        "index_updates": _generate_index_updates(rng),
    }


class DirtyDataGenerator(random.Random):
    """Random generator that injects dirty values and duplicate rows."""

    def mostly(
        self, default: object, alternatives: Sequence, probability: float = 0.04
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def record(
        self, place: tuple[str, str], year: int, quarter: str, figure: str
    ) -> tuple:
        clean_values = (*place, str(year), quarter, figure)
        dirty_values = (
            DIRTY_AREAS,
            DIRTY_CODES,
            DIRTY_YEARS,
            DIRTY_QUARTERS,
            DIRTY_FIGURES,
        )
        return tuple(
            map(self.mostly, clean_values, dirty_values, (0.01, 0.02, 0.03, 0.03, 0.08))
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 12)
        self.shuffle(rows)
        return rows


def _generate_panel(rng: DirtyDataGenerator, generate_figure) -> list[tuple]:
    rows = []
    for place in [*PLACES, *[SKEWED_PLACE] * 10]:
        constant = rng.mostly(None, ["0", "5"], 0.15)
        for year in range(rng.choice([2000, 2003, 2005, 2005, 2021]), 2025):
            quarters = rng.mostly(
                ["-1", "1", "2", "3", "4"], [[], ["-1"], "1234", "12"], 0.2
            )
            rows += [
                rng.record(place, year, q, constant or generate_figure())
                for q in quarters
            ]
    return rng.with_repeats(rows) + [(*SKEWED_PLACE, "2013", "-1", "7")] * 300


def _generate_consumer_index(rng: DirtyDataGenerator) -> list[tuple]:
    years = [year for year in range(2001, 2024) if year not in (2002, 2004, 2021)]
    rows = [
        (year, month, rng.randint(-20, 40) / 10)
        for year in years
        for month in (2, 10, 12)
    ]
    dirty_decembers = [
        (2004, None),
        (2013, 4.4),
        (2013, None),
        (2016, float("inf")),
        (2021, -120.0),
    ]
    dirty_decembers += [(None, 1.0), (2**31 - 1, 2.0), (2**32 + 2010, 9.0)]
    rows += [(year, 12, value) for year, value in dirty_decembers]
    return rng.with_repeats([*rows, (2010, None, 9.0), (2010, 2**32 + 12, 9.0)])


def _generate_place_names(rng: DirtyDataGenerator) -> list[tuple]:
    rows = [
        (*SKEWED_PLACE, "(not stated)", None, None),
        ("105", "99", None, "103", "1"),
    ]
    for area, code in rng.choices(PLACES, k=2 * len(PLACES)):
        parent = (
            rng.mostly(CITIES[0], CITIES, 0.25)
            if area == "107"
            else rng.choice(PLACES[:2])
        )
        parent = rng.mostly(
            parent, [(None, "1"), ("105", None), ("103", "2"), (area, code)], 0.2
        )
        rows.append((area, code, rng.choice(NAMES), *parent))
    return rng.with_repeats(rows)


def _generate_place_events(rng: DirtyDataGenerator) -> list[tuple]:
    rows = [
        (*place, "rent cap", rng.randint(2016, 2019), 2023) for place in PLACES[::3] * 2
    ]
    for _ in range(150):
        area, code = rng.mostly(rng.choice(PLACES), [SKEWED_PLACE, (None, "1")], 0.35)
        label = rng.choice(
            [None, "", "flood", "Flood", "flood ", "rent cap ", "façade", "a|b"]
        )
        first_year = rng.randint(2000, 2023)
        last_year = rng.mostly(
            first_year + rng.randint(-1, 4), [None, 9999, 2**31 - 1], 0.2
        )
        rows.append(
            (
                area,
                code,
                label,
                rng.mostly(first_year, [None, -(2**31)], 0.1),
                last_year,
            )
        )
    return rng.with_repeats([*rows, (*PLACES[4], "rent cap", None, 2020)])


def _generate_figure_updates(rng: DirtyDataGenerator) -> list[tuple]:
    rows = []
    for update_id in rng.sample(range(10_000), 1200):
        place = rng.choice([*PLACES[:6], SKEWED_PLACE])
        period = rng.randint(2019, 2023), rng.choice(["-1", "-1", "1", "2"])
        dataset = rng.mostly(rng.choice(["rent", "started", "finished"]), ["permits"])
        *key, figure = rng.record(
            place, *period, rng.choice(["100", "105", "110", "111", "90"])
        )
        if rng.random() < 0.3:
            dataset, key = "rent", [*CITIES[0], "2022", "-1"]
        withdrawn = rng.random() < 0.15
        published_at = datetime(2025, 2, 24) + timedelta(hours=12 * rng.randint(0, 20))
        received_at = published_at + timedelta(hours=rng.choice([0, 1, 24, 25, 400]))
        figure = rng.mostly(None, [figure], 0.3) if withdrawn else figure
        rows.append(
            (update_id, dataset, *key, figure, withdrawn, published_at, received_at)
        )
    return rng.with_repeats(rows)


def _generate_index_updates(rng: DirtyDataGenerator) -> list[tuple]:
    rows = []
    for update_id in rng.sample(range(10_000), 70):
        series = rng.mostly("general", ["food", "General"], 0.2)
        year = rng.mostly(rng.randint(2001, 2024), [None, 2**31 - 1, 2**32 + 2010], 0.1)
        month = rng.mostly(12, [None, 0, 2, 13], 0.3)
        value = rng.mostly(rng.randint(-20, 40) / 10, [None], 0.1)
        withdrawn = rng.random() < 0.3
        published_at = datetime(2025, 2, rng.randint(1, 5))
        received_at = published_at + timedelta(days=rng.choice([0, 1, 60]))
        rows.append(
            (
                update_id,
                series,
                year,
                month,
                value,
                withdrawn,
                published_at,
                received_at,
            )
        )
    return rng.with_repeats(rows)


def _generate_indicator_downloads(rng: DirtyDataGenerator) -> list[tuple]:
    def generate_element() -> object:
        figure = rng.choice(["700.50", "12", 12, 700.25])
        items = list(
            rng.record(rng.choice(PLACES[:4]), rng.randint(2005, 2009), "-1", figure)
        )
        items[3] = rng.mostly(items[3], [-1, "1", 2], 0.4)
        keys = [
            "area",
            "sub_area",
            "year",
            "quarter",
            rng.choice(["amount", "quantity", "note"]),
        ]
        malformed = [
            items[:4],
            [*items, "p"],
            None,
            "n/a",
            json.dumps(items),
            5,
            [],
            {},
        ]
        return rng.mostly(rng.choice([items, dict(zip(keys, items))]), malformed, 0.15)

    def generate_document() -> dict:
        levels = {
            level: {
                str(rng.randint(1, 6)): rng.choice(NAMES)
                for _ in range(rng.randint(0, 4))
            }
            for level in rng.sample(["103", "105", "107"], 2)
        }
        code_lists = rng.mostly(
            {"Àmbits": levels}, [{}, {"Àmbits": None}, {"Àmbits": 5}], 0.2
        )
        elements = [generate_element() for _ in range(rng.choice([0, 30, 30, 30]))]
        return {
            **code_lists,
            "valors": rng.mostly(elements, [None, "[]", {"a": 1}], 0.1),
        }

    return _generate_downloads(
        rng, ["rent", "started", "finished"] * 4 + ["permits"], generate_document
    )


def _generate_index_downloads(rng: DirtyDataGenerator) -> list[tuple]:
    def generate_entry(year: int, month: int) -> object:
        fields = {
            "Anyo": year,
            "FK_Periodo": month,
            "Valor": rng.choice([2, -0.5, 3.1, 1e-7]),
        }
        fields = {
            key: rng.mostly(fields[key], [None, "12", True, 2.5, [1]]) for key in fields
        }
        return rng.mostly(
            {**fields, "Notas": [{"texto": "early"}]}, [None, {}, "x", [1]], 0.1
        )

    def generate_document() -> dict:
        entries = [
            generate_entry(year, month)
            for year in range(2004, 2010)
            for month in (1, 6, 12, 13)
        ]
        return {"Data": rng.mostly(rng.with_repeats(entries), [None, []], 0.1)}

    return _generate_downloads(
        rng, ["general", "general", "food", "fuel"], generate_document, first_page=-1
    )


def _generate_downloads(
    rng: DirtyDataGenerator,
    sources: Sequence[str],
    generate_document,
    first_page: int = 0,
) -> list[tuple]:
    """Generate download attempts with one URL per source, skewing about a third to the first URL."""
    rows = []
    for download_id in range(8 * len(sources)):
        page = rng.mostly(rng.randrange(len(sources)), [0], 0.3)
        json_options = {
            "ensure_ascii": rng.random() < 0.5,
            "indent": rng.choice([None, 1]),
        }
        body = json.dumps(generate_document(), **json_options)
        body = rng.mostly(
            body, [*BAD_BODIES, body[:-1], body + "x", body * 2, f"[{body}]"], 0.3
        )
        fetched_at = datetime(2025, 1, rng.randint(1, 4))
        status = rng.mostly(200, [None, 500], 0.2)
        url = f"https://data.example/?page={first_page + page}"
        rows.append((download_id, url, sources[page], fetched_at, status, body))
    return rows
