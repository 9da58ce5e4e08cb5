"""Sources and sinks round-trip through fresh folders."""

import datetime as dt
import os

from pyspark.sql import functions as F

from comparing import normalised_rows
from gridworks.plans.frequency import clean_deviations, impute_hz, run_frequency_pipeline
from gridworks.plans.measurements import load_measurements
from gridworks.plans.prices import ingest_prices
from gridworks.plans.stations import merge_catalog, page_stations, parse_pages
from gridworks.sources.archives import (read_monthly_archives, read_series_csv,
                                        write_monthly_archives, write_series_csv)
from gridworks.sources.exports import read_current, read_months, read_price_csv, read_station_pages, write_table
from gridworks.sources.frequency_text import read_frequency_files
from gridworks.sources.text_lines import read_lines

# Made-up frequency export for the tests (Latin-1, CRLF line ends, a repeated
# timestamp, an empty value and a footer).
TEXT = ("Relevé fréquence\r\nDate;Fréquence;\r\n2020-01-31 23:59:40;50,012;\r\n2020-01-31 23:59:50;49,987;\r\n"
        "2020-01-31 23:59:50;49,990;\r\n2020-02-01 00:00:00;;\r\n2020-02-01 00:00:10;50,25;\r\nFin du fichier\r\n")


def _write_text_files(root):
    for rec in ("101", "102"):
        folder = os.path.join(root, "FR", rec)
        os.makedirs(folder)
        with open(os.path.join(folder, "2020_01.txt"), "wb") as fh:
            fh.write(TEXT.encode("latin-1"))


def test_text_files_archives_and_series(spark, scratch):
    _write_text_files(os.path.join(scratch, "raw"))
    lines = read_frequency_files(spark, os.path.join(scratch, "raw"))
    assert lines.count() == 16
    clean = clean_deviations(lines)
    assert clean.count() == 8
    write_monthly_archives(clean, os.path.join(scratch, "archive"))
    files = [f for _, _, fs in os.walk(os.path.join(scratch, "archive")) for f in fs if f.endswith(".csv.gz")]
    assert len(files) == 4  # two recorders x two months
    back = read_monthly_archives(spark, os.path.join(scratch, "archive"))
    want = {(r.recorder_id, r.ts, None if r.deviation_mhz is None else round(r.deviation_mhz, 1))
            for r in clean.collect()}
    assert {(r.recorder_id, r.ts, r.deviation_mhz) for r in back.collect()} == want
    write_table(clean, os.path.join(scratch, "by_month"), ["year", "month"])
    only_feb = read_months(spark, os.path.join(scratch, "by_month"), years=[2020], months=[2])
    assert only_feb.count() == 4
    assert "PartitionFilters: [isnotnull(year" in only_feb._jdf.queryExecution().executedPlan().toString()
    write_series_csv(impute_hz(back), os.path.join(scratch, "series"))
    series = read_series_csv(spark, os.path.join(scratch, "series"))
    jan = sorted((r.position, r.ts) for r in series.filter("recorder_id = 101 AND month = 1").collect())
    assert [p for p, _ in jan] == [0, 1]


def test_whole_frequency_pipeline(spark, scratch):
    _write_text_files(os.path.join(scratch, "raw"))
    paths = run_frequency_pipeline(read_frequency_files(spark, os.path.join(scratch, "raw")),
                                   os.path.join(scratch, "out"))
    run_frequency_pipeline(read_frequency_files(spark, os.path.join(scratch, "raw")), os.path.join(scratch, "out"))
    report = read_current(spark, os.path.join(scratch, "out", "report"))
    assert normalised_rows(report.collect()) == normalised_rows(spark.read.parquet(paths["report"]).collect())
    assert report.count() == 4 and set(report.columns) >= {"n", "q50", "is_seasonal", "period"}


def test_price_csv_and_station_files(spark, scratch):
    folder = os.path.join(scratch, "prices", "DE")
    os.makedirs(folder)
    with open(os.path.join(folder, "spot.csv"), "w") as fh:
        fh.write("time;price\n2022-10-30T02:30:00+02:00;100,0\n"
                 "2022-10-30T02:00:00+01:00;0,0\n2022-10-30T02:00:00+01:00;5,0\n")
    rows = read_price_csv(spark, os.path.join(scratch, "prices"))
    assert sorted(r.row_no for r in rows.collect()) == [2, 3, 4]
    got = sorted((r.market, r.ts.hour, r.price_eur_mwh) for r in ingest_prices(rows).collect())
    assert got == [("DE", 0, 100.0), ("DE", 1, 0.0)]
    write_table(ingest_prices(rows), os.path.join(scratch, "typed"), ["market"])
    assert os.path.isdir(os.path.join(scratch, "typed", "market=DE"))
    pages = os.path.join(scratch, "pages", "US")
    os.makedirs(pages)
    with open(os.path.join(pages, "p1.json"), "w") as fh:
        fh.write('[{"ID": 5, "AddressInfo": {"Title": "T", "Latitude": 1.0, "Longitude": 2.0, "CountryISO": "US"}}]')
    with open(os.path.join(pages, "p2.json"), "w") as fh:
        fh.write('[{"ID": 6, "Addre')
    parsed = parse_pages(read_station_pages(spark, os.path.join(scratch, "pages")))
    assert [r.station_id for r in merge_catalog(page_stations(parsed)).collect()] == [5]
    assert parsed.filter(F.col("stations").isNull()).count() == 1


def test_line_numbers_across_byte_ranges(spark, scratch):
    """Files cut into many ranges, with carriage returns, blank lines, bytes of Latin-1 and no line feed at the end."""
    files = {"a/1.txt": b"\n".join(b"line %d \xe9\r" % i for i in range(3000)) + b"\n", "a/2.txt": b"one", "b/3.txt": b"\n\nx\n" * 500, "b/4.txt": b"", "b/5.csv": b"no"}
    for name, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(data)
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(key, "1000")
    try:
        lines = read_lines(spark, scratch, "*.txt")
        found = {(r["file_name"][-7:], r["line_no"]): bytes(r["line"]) for r in lines.collect()}
    finally:
        spark.conf.set(key, before)
    assert found == {(name, i): line for name, data in files.items() if name.endswith("txt") and data
                     for i, line in enumerate(data.removesuffix(b"\n").split(b"\n"), 1)}


def test_measurements_keep_their_place(spark, scratch):
    text = "title\r\nDate;x;\r\n2020-01-31 23:59:40;50,012;\r\n\r\nbad;1,5;\r\n 2020-01-31 23:59:40;INVA; \r\nFin\r\n"
    prices = "time;price\n2022-10-30T02:30:00+02:00;100,5\n\n2022-10-30T02:30:00+02:00;n/a\nx\n"
    rows = lambda data: spark.createDataFrame([("f", i, line.encode()) for i, line in enumerate(data.split("\n")[:-1], 1)], "file_name string, line_no bigint, line binary")
    for _ in range(2):
        table = load_measurements(rows(text), rows(prices), f"{scratch}/table")
    at, utc = dt.datetime(2020, 1, 31, 23, 59, 40), dt.datetime(2022, 10, 30, 0, 30)
    assert {tuple(r) for r in table.collect()} == {
        ("frequency", "f", 3, at, 50.012), ("frequency", "f", 5, None, 1.5), ("frequency", "f", 6, at, None),
        ("price", "f", 2, utc, 100.5), ("price", "f", 4, utc, None), ("price", "f", 5, None, None)}
