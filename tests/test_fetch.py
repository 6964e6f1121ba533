"""Offline tests for fetching documents. All URLs and response bodies are synthetic."""

import hashlib
import io
import json
import ssl
import urllib.request
from urllib.error import HTTPError, URLError

import pytest

from hearthstat.plans.downloads import download_sources
from hearthstat.plans.refresh import refresh_from_sources
from hearthstat.sources.fetch import (
    WEB_SCHEMES,
    fetch_documents,
    fetch_one,
    fetch_outcomes,
)
from hearthstat.sources.inputs import read_input
from hearthstat.sources.tables import TableError
from tests import messy_tables
from tests.helpers import assert_rows, table

URL = "https://data.example/rent"


def test_persists_one_row_per_url_on_success_or_failure(spark, tmp_path):
    bodies = {"sound": '{"a": "À"}'.encode(), "empty": b"", "binary.gz": b"\xff\x00"}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    urls = {name: (tmp_path / name).as_uri() for name in [*bodies, "missing"]}
    links = table(
        spark, "url string", zip([*urls.values(), urls["sound"], None, "no address"])
    )

    fetched = fetch_documents(
        links, str(tmp_path / "fetched"), schemes=["file"], connections=2
    )
    (tmp_path / "sound").write_text("changed after the fetch")

    expected = [(urls["missing"], False, None, None), ("no address", False, None, None)]
    for name, body in bodies.items():
        expected.append((urls[name], True, len(body), hashlib.sha256(body).hexdigest()))
    assert_rows(fetch_outcomes(fetched).drop("error"), expected)


def test_appends_each_attempt_to_its_log_with_a_new_id(spark, tmp_path):
    # The URL scheme is unsupported, so these attempts fail without a network request.
    links = [("x://a/rent", "rent"), ("x://a/rent", "names"), ("x://a/other", None)]
    links += [("x://b/all?n=1", "index"), ("x://b/food?from=a/b", "index")]
    data_dir = messy_tables.write(tmp_path, {"source_links": links})
    log_dir = str(tmp_path / "log")
    for _ in range(2):
        outcomes = download_sources(
            spark, data_dir, log_dir, general_url="x://b/all?n=1"
        )
        assert_rows(outcomes.select("ok"), [(False,)] * 4)

    indicators = read_input(spark, log_dir, "indicator_downloads")
    assert_rows(
        indicators.select("dataset", "body"), [("rent", None), ("unlisted", None)] * 2
    )
    indexes = read_input(spark, log_dir, "index_downloads").dropDuplicates(
        ["download_id"]
    )
    assert_rows(indexes.select("series"), [("general",), ("food",)] * 2)


def test_raises_when_no_index_url_maps_to_general_series(spark, tmp_path):
    tables = {
        "source_links": [("x://b/CODE1", "index"), ("x://b/CODE2", "index")],
        "source_series": [("x://b/CODE1", "General"), ("x://b/retired", "general")],
    }
    with pytest.raises(
        TableError, match="No index address is the general consumer index"
    ):
        download_sources(
            spark, messy_tables.write(tmp_path, tables), str(tmp_path / "log")
        )
    assert not (tmp_path / "log").exists()


def test_routes_every_url_to_bronze_or_rejects(spark, tmp_path):
    def make_panel_document(*figures):
        return {
            "valors": [
                ["105", "1", str(2020 + n), "-1", x] for n, x in enumerate(figures)
            ]
        }

    def make_index_document(rate):
        return {
            "Data": [
                {"Anyo": year, "FK_Periodo": 12, "Valor": rate} for year in (2020, 2021)
            ]
        }

    sources = {
        "x://rent": (["names"], make_panel_document("500", "600")),
        "x://started": (["started", "names"], make_panel_document("7")),
        "x://both": (["rent", "finished"], make_panel_document("8")),
        "x://other": ([None, "permits"], make_panel_document("9")),
        "x://gone": (["finished"], None),
        "x://CODE1": (["index"], make_index_document(10)),
        "x://general": (["index"], make_index_document(50)),
    }
    mirror = tmp_path / "mirror"
    root = tmp_path / "lake"
    mirror.mkdir()
    for url, (_, body) in sources.items():
        if body:
            (mirror / hashlib.sha256(url.encode()).hexdigest()).write_text(
                json.dumps(body)
            )
    tables = {
        "source_links": [
            (url, name) for url, (datasets, _) in sources.items() for name in datasets
        ],
        "source_series": [
            ("x://CODE1", "all"),
            ("x://CODE1", "general"),
            ("x://general", "food"),
        ],
    }
    data_dir = messy_tables.write(tmp_path, tables)

    adjusted = refresh_from_sources(spark, data_dir, str(root), mirror=mirror.as_uri())
    assert_rows(
        adjusted, [("105", "1", 2020, 500.0, None), ("105", "1", 2021, 600.0, 550.0)]
    )
    assert_rows(
        spark.read.parquet(str(root / "bronze/started")).select("quantity"), [("7",)]
    )
    reasons = [("x://both", "several_datasets"), ("x://other", "unknown_dataset")]
    rejects = spark.read.parquet(str(root / "rejects/indicator_downloads"))
    assert_rows(rejects.select("url", "state"), [*reasons, ("x://gone", "corrupt")])


def test_local_files_are_not_read_unless_allowed(tmp_path):
    (tmp_path / "private").write_text("not for a table")
    file_url = (tmp_path / "private").as_uri()
    result = fetch_one(file_url, file_url, WEB_SCHEMES, timeout=1)
    assert "body" not in result and "scheme 'file'" in result["error"]


def test_http_requests_use_timeout_and_default_tls_verification(monkeypatch):
    calls = []

    def fake_urlopen(url, **kwargs):
        calls.append((url, kwargs))
        response = io.BytesIO(b"{}")
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert fetch_one(URL, URL, WEB_SCHEMES, 7) == {
        "url": URL,
        "status": 200,
        "body": b"{}",
    }
    assert calls == [(URL, {"timeout": 7})]


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError(URL, 503, "Closed", {}, None), 503),
        (URLError(ssl.SSLCertVerificationError("untrusted")), None),
        (TimeoutError("timed out"), None),
    ],
)
def test_request_failures_return_error_rows(monkeypatch, failure, status):
    def fake_urlopen(url, **kwargs):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    result = fetch_one(URL, URL, WEB_SCHEMES, 7)
    assert result["error"] and "body" not in result and result.get("status") == status
