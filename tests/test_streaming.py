"""Test streaming jobs on late, duplicate and withdrawn updates, restarting after each delivery."""

import dataclasses
import json
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthstat.plans import feeds
from hearthstat.sources.inputs import SCHEMAS, input_path
from hearthstat.streaming import figures
from hearthstat.streaming.downloads import record_history
from hearthstat.streaming.index import index_revisions
from hearthstat.streaming.job import read_arrivals
from tests.helpers import arrow_table, assert_rows, table

CITY = ("105", "1")


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


def update(update_id, figure, dataset="rent", year="2020", quarter="-1", hours_late=0):
    """Build an update row published on day ``update_id``. A None figure marks a withdrawal."""
    received = day(update_id) + timedelta(hours=hours_late)
    return (
        update_id,
        dataset,
        *CITY,
        year,
        quarter,
        figure,
        figure is None,
        day(update_id),
        received,
    )


class FeedHarness:
    """Write rows to a landing directory and run a new job instance for each delivery."""

    def __init__(self, spark, base_dir, make_job, table_name="figure_updates"):
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.schema = SCHEMAS[table_name]
        read_stream = partial(
            read_arrivals, spark, str(self.landing), table_name, files_per_batch=1
        )
        self.job = lambda: make_job(read_stream(), str(base_dir / "job"))

    def land(self, *rows):
        file_index = len(list(self.landing.iterdir()))
        pq.write_table(
            arrow_table(rows, self.schema), self.landing / f"{file_index}.parquet"
        )

    def deliver(self, *rows):
        self.land(*rows)
        return self.job().catch_up()

    def deliver_and_crash(self, *rows):
        """Fail after the batch is written but before its checkpoint is committed, then restart."""
        self.land(*rows)
        job = self.job()

        def store_and_fail(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise InterruptedError

        with pytest.raises(StreamingQueryException):
            dataclasses.replace(job, store=store_and_fail).catch_up()
        return self.job().catch_up()


def test_only_newer_update_restores_withdrawn_figure(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, figures.current_figures)
    initial_df = feed.deliver(update(1, "500"), update(9, "1", year=None))
    assert_rows(initial_df.select("figure"), [("500",)])
    assert_rows(feed.deliver_and_crash(update(3, None)), [])
    assert_rows(feed.deliver(update(2, "510"), update(1, "500")), [])
    assert_rows(
        feed.deliver(update(4, "520")),
        [("rent", *CITY, "2020", "-1", "520", 4, day(4))],
    )


def test_annual_total_overrides_quarterly_sum_until_withdrawn(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, figures.annual_homes)
    feed.land(update(1, "10", "started", quarter="1"), update(2, "4", "finished"))
    quarterly_sum_df = feed.deliver(
        update(3, "5", "started", year=" 2020", quarter="2")
    )
    assert_rows(quarterly_sum_df, [(*CITY, 2020, 15, 4, 11)])
    assert_rows(
        feed.deliver_and_crash(update(4, "20", "started")), [(*CITY, 2020, 20, 4, 16)]
    )
    withdrawn_df = feed.deliver(update(5, None, "started"), update(6, None, "finished"))
    assert_rows(withdrawn_df, [(*CITY, 2020, 15, None, None)])


def test_rent_revision_recomputes_following_year(spark, tmp_path):
    index_df = table(
        spark, "consumer_index", [(2019, 12, 1.0), (2020, 12, 2.0), (2021, 12, 10.0)]
    )
    feed = FeedHarness(spark, tmp_path, partial(figures.adjusted_rent, index=index_df))
    initial_df = feed.deliver(update(1, "500"), update(2, "600", year="2021"))
    assert_rows(initial_df, [(*CITY, 2020, 500.0, None), (*CITY, 2021, 600.0, 550.0)])
    revised_df = feed.deliver_and_crash(update(3, "400"))
    assert_rows(revised_df, [(*CITY, 2020, 400.0, None), (*CITY, 2021, 600.0, 440.0)])
    assert_rows(feed.deliver(update(4, None), update(5, None, year="2021")), [])


def test_daily_counts_deduplicate_updates_regardless_of_delay(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, figures.daily_update_counts)
    on_time = update(1, "500", hours_late=24)
    late = update(30, None, hours_late=25)
    feed.deliver(late, late)
    assert_rows(
        feed.deliver_and_crash(on_time, late),
        [
            ("rent", date(2025, 1, 1), 1, 0, 0, on_time[-1]),
            ("rent", date(2025, 1, 30), 1, 1, 1, late[-1]),
        ],
    )


@pytest.mark.parametrize("dataset", ["started", "rent"])
def test_single_place_update_reads_one_bucket(spark, tmp_path, buckets_read, dataset):
    index_df = table(spark, "consumer_index", [(2020, 12, 2.0)])
    jobs = {
        "started": figures.annual_homes,
        "rent": partial(figures.adjusted_rent, index=index_df),
    }
    feed = FeedHarness(spark, tmp_path, jobs[dataset])
    template = update(1, "5", dataset)
    feed.deliver(*((n, dataset, "105", str(n), *template[4:]) for n in range(100)))
    assert len(buckets_read) > 90
    buckets_read.clear()
    feed.land((100, *update(2, "6", dataset)[1:]))
    feed.job().start(availableNow=True).awaitTermination()
    assert len(buckets_read) == 1


def test_daily_counts_look_up_ids_only_for_dates_in_batch(
    spark, tmp_path, buckets_read
):
    feed = FeedHarness(spark, tmp_path, figures.daily_update_counts)
    feed.deliver(*(update(update_id, "1") for update_id in range(1, 21)))
    buckets_read.clear()
    feed.land(*[update(7, "1")] * 1000)
    query = feed.job().start(availableNow=True)
    query.awaitTermination()
    assert len(buckets_read) == 1
    assert not query.lastProgress["stateOperators"]
    assert_rows(feed.job().read().select("updates"), [(1,)] * 20)


def test_adding_or_withdrawing_december_rate_recomputes_next_year_pair(spark, tmp_path):
    def rate_update(update_id, year, value, month=12, series="general"):
        return (
            update_id,
            series,
            year,
            month,
            value,
            value is None,
            day(update_id),
            day(update_id),
        )

    def assert_adjusted_rents(result, *expected):
        assert_rows(result.select("year", "rate", "adjusted_price"), expected)

    rent_by_year = {2018: 100.0, 2019: 200.0, 2020: 300.0, 2021: 400.0}
    schema = "area string, sub_area string, year int, amount double"
    rents_df = table(spark, schema, [(*CITY, *pair) for pair in rent_by_year.items()])
    december_rates = [
        (2018, 12, 1.0),
        (2019, 12, 2.0),
        (2021, 12, 10.0),
        (2021, 12, 20.0),
    ]
    job = partial(
        index_revisions,
        rents=rents_df,
        index=table(spark, "consumer_index", december_rates),
    )
    feed = FeedHarness(spark, tmp_path, job, "index_updates")
    first_row = (2018, 1.0, None)

    unchanged_df = feed.deliver(
        rate_update(1, 2019, 9.0, month=11), rate_update(2, 2019, 9.0, series="food")
    )
    assert_adjusted_rents(
        unchanged_df,
        first_row,
        (2019, 2.0, 102.0),
        (2021, 10.0, 220.0),
        (2021, 20.0, 480.0),
    )
    revised_df = feed.deliver_and_crash(rate_update(5, 2021, 50.0))
    assert_adjusted_rents(
        revised_df, first_row, (2019, 2.0, 102.0), (2021, 50.0, 300.0)
    )
    changes_df = spark.read.parquet(
        str(max((tmp_path / "job/table").glob("*-changes")))
    )
    assert_rows(changes_df.select("year").distinct(), [(2021,)])
    withdrawn_df = feed.deliver(rate_update(6, 2019, None), rate_update(3, 2021, 7.0))
    assert_adjusted_rents(withdrawn_df, first_row, (2021, 50.0, 150.0))
    inserted_df = feed.deliver_and_crash(
        rate_update(7, 2020, 5.0), rate_update(4, 2019, 8.0)
    )
    assert_adjusted_rents(
        inserted_df, first_row, (2020, 5.0, 105.0), (2021, 50.0, 450.0)
    )


def test_late_first_release_clears_alert(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, figures.revision_alerts)
    assert_rows(feed.deliver(update(2, "100"), update(3, "110")), [])
    alerts_df = feed.deliver(update(4, "111"), update(5, ".."), update(6, None))
    assert_rows(alerts_df, [("rent", *CITY, "2020", "-1", 100.0, 111.0, day(4))])
    assert_rows(feed.deliver_and_crash(update(1, "105")), [])


def test_history_keeps_superseded_records_once_and_quarantines_corrupt_downloads(
    spark, tmp_path
):
    # The URL and the truncated body are synthetic test data.
    def make_download_row(download_id, body):
        return (
            download_id,
            "https://data.example/rent",
            "rent",
            day(download_id),
            200,
            body,
        )

    record = [*CITY, "2020", "-1", "500"]
    feed = FeedHarness(spark, tmp_path, record_history, "indicator_downloads")
    assert_rows(feed.job().catch_up(), [])
    feed.deliver(make_download_row(1, json.dumps({"valors": [record]})))
    history_df = feed.deliver_and_crash(
        make_download_row(2, json.dumps({"valors": [None, record]})),
        make_download_row(3, '{"valors": ['),
    )
    assert_rows(history_df, [(1, 1, "rent", *record), (2, 2, "rent", *record)])
    rejects_df = spark.read.parquet(str(tmp_path / "job" / "rejects"))
    assert_rows(rejects_df.select("download_id", "state"), [(3, "corrupt")])


@pytest.mark.parametrize(
    ("run", "source"),
    [
        (feeds.update_record_history, "indicator_downloads"),
        (feeds.update_current_figures, "figure_updates"),
        (feeds.update_annual_homes, "figure_updates"),
        (feeds.update_adjusted_rent, "figure_updates"),
        (feeds.update_index_revisions, "index_updates"),
        (feeds.update_daily_counts, "figure_updates"),
        (feeds.update_revision_alerts, "figure_updates"),
    ],
)
def test_incremental_runs_match_single_full_run(
    spark, messy_dir, tmp_path, run, source
):
    if run in (feeds.update_adjusted_rent, feeds.update_index_revisions):
        run = partial(run, data_dir=messy_dir)
    rows = pq.read_table(input_path(messy_dir, source))
    landing = tmp_path / "landing"
    landing.mkdir()
    for offset in (0, 1):
        pq.write_table(rows[offset::2], landing / f"{offset}.parquet")
        incremental_df = run(spark, str(landing), str(tmp_path / "in_steps"))
    assert not incremental_df.isEmpty()
    assert_rows(incremental_df, run(spark, str(landing), str(tmp_path / "at_once")))
