"""Table merges are order-independent and idempotent."""

import datetime as dt

from comparing import normalised_rows
from gridworks.plans.tables import load_price_files, update_stations, update_weather
from gridworks.sources.exports import new_version, read_current
from gridworks.plans.stations import page_stations, parse_pages, merge_catalog, upsert_catalog

UTC = dt.timezone.utc
WX = "market string, obs_hour timestamp_ntz, temp_c double, load_mw double, received_at timestamp"


def test_station_catalog_upsert_keeps_newer_fetch(spark):
    schema = "page_id long, fetched_at timestamp, country_code string, body string"
    old = spark.createDataFrame([(1, dt.datetime(2024, 2, 1, tzinfo=UTC), "US",
                                  '[{"ID": 1, "AddressInfo": {"Title": "new", "Latitude": 1.0, "Longitude": 1.0}}]')], schema)
    older = spark.createDataFrame([(2, dt.datetime(2024, 1, 1, tzinfo=UTC), "US",
                                    '[{"ID": 1, "AddressInfo": {"Title": "stale"}}, {"ID": 2}]')], schema)
    table = merge_catalog(page_stations(parse_pages(old)))
    merged = upsert_catalog(table, older)
    got = {r.station_id: r.title for r in merged.collect()}
    assert got == {1: "new", 2: None}
    again = upsert_catalog(merged, older)
    assert normalised_rows(again.collect()) == normalised_rows(merged.collect())


def test_tables_keep_newer_rows_over_many_runs(spark, scratch):
    hour, at = dt.datetime(2022, 6, 1, 10), lambda h: dt.datetime(2022, 6, 1, h, tzinfo=UTC)
    new = spark.createDataFrame([("M", hour, 20.0, None, at(13))], WX)
    old = spark.createDataFrame([("M", hour, 5.0, 1.0, at(11)), ("N", hour, 7.0, 1.0, at(11))], WX)
    path = f"{scratch}/weather"
    for batch in (new, old, old, new):
        table = update_weather(batch, path)
    assert {r.market: r.temp_c for r in table.collect()} == {"M": 20.0, "N": 7.0}


def test_price_load_reports_every_row(spark, scratch):
    rows = [("M", "a", 2, "2022-06-01T00:00:00+02:00", "1,5"), ("M", "a", 3, "2022-06-01T00:00:00+02:00", "2,5"), ("M", "a", 4, "x", "1,0"),
            ("M", "b", 2, "2022-05-31T22:00:00+00:00", "9,0"), ("M", "b", 3, "2022-06-01T00:15:00+02:00", "n/a"), ("M", "b", 4, "2022-06-01T00:30:00+02:00", "1.x")]
    table = spark.createDataFrame(rows, "market string, file_name string, row_no int, time_text string, price_text string")
    report = {r.file_name: tuple(r)[1:7] for r in load_price_files(table, f"{scratch}/load").collect()}
    assert report == {"a": (3, 1, 0, 1, 0, 1), "b": (3, 1, 1, 0, 1, 1)}
    assert sorted((r.market, r.price_eur_mwh) for r in read_current(spark, f"{scratch}/load/prices").collect() if r.price_eur_mwh) == [("M", 1.5)]
    again = {r.file_name: tuple(r)[1:7] for r in load_price_files(table.repartition(3), f"{scratch}/load").collect()}
    assert again == report and read_current(spark, f"{scratch}/load/prices").count() == 2 and read_current(spark, f"{scratch}/load/rejected").count() == 4


def test_merge_goes_on_after_a_killed_run(spark, scratch):
    row = lambda market: spark.createDataFrame([(market, dt.datetime(2022, 6, 1, 10), 20.0, None, dt.datetime(2022, 6, 1, 13, tzinfo=UTC))], WX)
    update_weather(row("M"), f"{scratch}/weather")
    # What a run leaves that was killed while it wrote.
    row("X").write.parquet(new_version(f"{scratch}/weather"))
    assert {r.market for r in update_weather(row("N"), f"{scratch}/weather").collect()} == {"M", "N"}


def test_stations_among_other_array_elements(spark, scratch):
    schema = "page_id long, fetched_at timestamp, country_code string, body string"
    at = dt.datetime(2024, 2, 1, tzinfo=UTC)
    bodies = ['[{"ID": 2}, 7, {"ID": 3, "AddressInfo": {"Title": "a \\"b\\" \\u00e9"}}]', '["x", null, [1], {"ID": 4, "AddressInfo": 5}, true, {}]', '[{"ID": 5}', "7"]
    found = update_stations(spark.createDataFrame([(i, at, "US", b) for i, b in enumerate(bodies)], schema), f"{scratch}/stations")
    assert {r.station_id: r.title for r in found.collect()} == {2: None, 3: 'a "b" é', 4: None}
