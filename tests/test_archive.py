"""Files of a folder tree: reading, taking stock of them and completing the price fact; all rows are made up."""

from __future__ import annotations

import datetime as dt

from marketfold.plans import archive, ingest
from marketfold.sources.text import read_text_tree

D, T = dt.date, dt.datetime
HEAD = "<TICKER>,<PER>,<DATE>,<TIME>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>,<OPENINT>"


def bar(day, close):
    return f"X.US,D,{day},000000,1,2,0.5,{close},7,0"


def tree(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def test_lines_of_a_folder_tree(spark, tmp_path):
    files = {
        "a b/1/x+y%20.us.txt": "one\r\ntwo\n\n",
        "ingestion_date=2024-01-01/é.csv": "last line without a break",
        "none.txt": "",
        "blank.txt": "\n",
        "_SUCCESS": "",
    }
    found = sorted(tuple(r) for r in read_text_tree(spark, tree(tmp_path / "up+ load", files)).collect())
    assert found == [
        ("a b/1/x+y%20.us.txt", 1, "one"),
        ("a b/1/x+y%20.us.txt", 2, "two"),
        ("a b/1/x+y%20.us.txt", 3, ""),
        ("blank.txt", 1, ""),
        ("ingestion_date=2024-01-01/é.csv", 1, "last line without a break"),
        ("none.txt", 1, ""),
    ]


def test_inventory(spark, tmp_path):
    bars = {
        "s/good.US.TXT": f"{HEAD}\n{bar(20240103, 1)}\n\n{bar(20240102, 1)}\n{bar(20240230, 1)}\n{bar(20240102, 1)}\n",
        "s/header.us.txt": f"{HEAD}\n \n",
        "s/nothing.us.txt": "",
        "s/wrong.us.txt": f"DATE,OPEN\n{bar(20240102, 1)}\n",
        "s/readme.txt": "not a bar file",
    }
    factors = {
        "f/months.csv": "about\n\n,Mkt-RF\n202401,1,2,3,4\n202413,1,2,3,4\n202402,1,2,3,4\n\n202403,1,2,3,4\n",
        "f/text.csv": "about\n",
    }
    found = archive.file_inventory(read_text_tree(spark, tree(tmp_path / "bars", bars)), read_text_tree(spark, tree(tmp_path / "factors", factors)))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("bars", "s/good.US.TXT", 3, D(2024, 1, 2), D(2024, 1, 3), "ok"),
        ("bars", "s/header.us.txt", 0, None, None, "empty"),
        ("bars", "s/nothing.us.txt", 0, None, None, "empty"),
        ("bars", "s/wrong.us.txt", 0, None, None, "unreadable"),
        ("factors", "f/months.csv", 2, D(2024, 1, 31), D(2024, 2, 29), "ok"),
        ("factors", "f/text.csv", 0, None, None, "unreadable"),
    ]


def test_backfill_adds_only_missing_days(spark, tmp_path):
    text = "\n".join([HEAD, bar(20240101, 8), bar(20240101, 7), bar(20240103, 9), bar("soon", 5), bar(20240104, "NaN")])
    lines = read_text_tree(spark, tree(tmp_path, {"us/abc.us.txt": text}))
    universe = spark.createDataFrame([("ABC",)], "ticker string")
    bars = ingest.parse_vendor_bars(ingest.match_vendor_universe(universe, lines), lines)
    schema = "ticker string, price_date date, open double, high double, low double, close double, volume bigint"
    prices = spark.createDataFrame([("ABC", D(2024, 1, 3), 1.0, 1.0, 1.0, 10.0, 1), ("ABC", D(2024, 1, 5), None, None, None, None, None)], schema)
    once = archive.backfilled_prices(prices, bars)
    rows = once.orderBy("price_date").collect()
    assert [(r.price_date.day, r.close, r.daily_return, r.backfilled) for r in rows] == [(1, 8.0, None, True), (3, 10.0, 0.25, False), (4, None, None, True), (5, None, None, False)]
    assert (rows[0].date_key, rows[0].year, rows[0].volume) == (20240101, 2024, 7)
    again = archive.backfilled_prices(once, bars)
    assert again.count() == 4 and again.where("backfilled").count() == 0
