"""Tests for parsing and flattening JSON documents. All documents are synthetic."""

import json
import random

from hearthstat.plans.downloads import inspect_documents
from hearthstat.sources import documents
from tests.helpers import assert_rows, table

INDICATOR_JSON = r"""{
  "\u00c0mbits": {"105": {"8019": "City A"}, "107": {"1": "Gràcia", "3": null}, "108": {}, "9": 1},
  "valors": [
    ["105", " 8019", "2005", "-1", "700.5"],
    ["105", 8019, 2006, -1, 750.50],
    {"year": "2007", "area": "105", "amount": 1e3, "quantity": 4, "flag": true},
    ["105", "8019", "2008"],
    null,
    "[\"105\", \"8019\", \"2009\", \"-1\", \"1\"]",
    [null, null, null, null, null]
  ]
}"""


def parse(spark, dataset="rent", body=INDICATOR_JSON):
    schema = "download_id bigint, dataset string, body string"
    return documents.parse_indicator_documents(
        table(spark, schema, [(1, dataset, body)])
    )


def test_records_preserve_raw_text_and_position(spark):
    assert_rows(
        documents.indicator_records(parse(spark)),
        [
            (1, "105", " 8019", "2005", "-1", "700.5"),
            (2, "105", "8019", "2006", "-1", "750.50"),
            (3, "105", None, "2007", None, "1e3"),
            (7, None, None, None, None, None),
        ],
    )


def test_figure_key_depends_on_dataset(spark):
    records = documents.indicator_records(parse(spark, "started"))
    assert_rows(records.where("position = 3").select("figure"), [("4",)])


def test_malformed_elements_are_quarantined(spark):
    malformed = documents.misshapen_elements(parse(spark))
    assert_rows(malformed.select("download_id", "position"), [(1, 4), (1, 5), (1, 6)])
    assert malformed.where("position = 4").first()["element"] == '["105","8019","2008"]'


def test_malformed_level_does_not_affect_other_levels(spark):
    expected = [("105", "8019", "City A"), ("107", "1", "Gràcia"), ("107", "3", None)]
    assert_rows(documents.code_entries(parse(spark)), expected)


def test_duplicate_key_uses_last_value_without_affecting_other_fields(spark):
    duplicate_key_df = parse(
        spark,
        body=INDICATOR_JSON.replace('{"year": "2007"', '{"year": 1, "year": "2007"'),
    )
    for extract in (documents.indicator_records, documents.code_entries):
        assert_rows(extract(duplicate_key_df), extract(parse(spark)))


def generate_malformed_documents(count):
    """Yield the sample with characters deleted, duplicated or inserted, then some edge cases."""
    rng = random.Random(5)
    for _ in range(count):
        start = rng.randrange(len(INDICATOR_JSON))
        end = start + rng.choice([0, 0, 1, 1, 3, 9, -9])
        yield INDICATOR_JSON[:start] + rng.choice(
            ["", "", *"{}[]\",:\\0.e-\n'x"]
        ) + INDICATOR_JSON[end:]
    for value in (
        "1e999",
        "9" * 2000,
        "[" * 200 + "]" * 200,
        r'"\u0000"',
        '{"a":1,"a":2}',
    ):
        yield f'{{"x": {value}, "Àmbits": {value}, "valors": [{value}, {{"x": {value}}}]}}'


def parse_with_python(body):
    """Return the document's parse state and the (position, figure) of each record."""
    try:
        document = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return "corrupt", []
    if not isinstance(document, dict):
        return "corrupt", []
    if not isinstance(document.get("valors"), list):
        return "no_records", []
    return "ok", [
        (position, element[4] if isinstance(element, list) else element.get("amount"))
        for position, element in enumerate(document["valors"], 1)
        if isinstance(element, dict) or isinstance(element, list) and len(element) == 5
    ]


def test_malformed_document_parsing_matches_python(spark):
    expected = {
        body: parse_with_python(body) for body in generate_malformed_documents(3000)
    }
    bodies = table(
        spark, "body string, dataset string", [(body, "rent") for body in expected]
    )
    parsed = documents.parse_indicator_documents(bodies)
    assert_rows(
        parsed.select("body", "state"), [(body, expected[body][0]) for body in expected]
    )
    assert_rows(
        documents.indicator_records(parsed, "body").select(
            "body", "position", "figure"
        ),
        [
            (body, *record)
            for body, (_, records) in expected.items()
            for record in records
        ],
    )
    assert documents.code_entries(parsed).count() > 0


def test_non_numeric_index_fields_become_null(spark):
    body = """{"Data": [
        {"Anyo": 2006, "FK_Periodo": 12, "Secreto": true, "Valor": 2},
        {"Anyo": 2006, "FK_Periodo": 11, "Valor": -0.5, "Notas": [{"texto": "early"}]},
        {"Anyo": "2006", "FK_Periodo": 1.5, "Valor": "3.5"},
        {"Anyo": 2007, "Valor": true}, null, [2008, 1, 1.0], "text"
    ]}"""
    parsed = documents.parse_index_documents(table(spark, "body string", [(body,)]))
    expected = [
        (2006, 12, 2.0),
        (2006, 11, -0.5),
        (None, None, None),
        (2007, None, None),
    ]
    assert_rows(documents.index_entries(parsed), expected)


def test_reads_one_document_per_file_and_preserves_corrupt_text(spark, tmp_path):
    bodies = {
        1: INDICATOR_JSON,
        2: INDICATOR_JSON[:-1],
        3: '{"valors": 5}',
        4: '{"valors": []}',
        5: "[{}]",
    }
    input_dir = tmp_path / "documents"
    input_dir.mkdir()
    for download_id, body in bodies.items():
        (input_dir / f"{download_id}.json").write_text(body, encoding="utf-8")

    assert_rows(
        inspect_documents(spark, str(input_dir), str(tmp_path / "lake")),
        [
            (1, "ok", 7, 3),
            (2, "corrupt", None, None),
            (3, "no_records", None, None),
            (4, "ok", 0, 0),
            (5, "corrupt", None, None),
        ],
    )
    inspected_df = spark.read.parquet(str(tmp_path / "lake" / "inspected"))
    corrupt_df = inspected_df.where("corrupt_text is not null").select(
        "download_id", "corrupt_text"
    )
    assert_rows(corrupt_df, [(2, bodies[2]), (5, bodies[5])])
