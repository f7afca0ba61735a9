"""Reading SQLite tables."""

import sqlite3
from datetime import date, datetime

from genomeframe.sources import sqlite
from genomeframe.sources.sqlite import SQLiteReader, read_sqlite, table_schema


def test_dates_and_own_rowid_column(spark, tmp_path):
    path = str(tmp_path / "release.sqlite")
    with sqlite3.connect(path) as connection:
        connection.execute("CREATE TABLE run (rowid TEXT, day DATE, at TIMESTAMP)")
        connection.executemany("INSERT INTO run VALUES (?, ?, ?)", [
            ("a", "2024-08-01", "2024-08-01 12:30:00"), ("b", None, None), (None, "2024-02-29", None)])
    stored = {tuple(row) for row in read_sqlite(spark, path, "run").collect()}
    assert stored == {("a", "2024-08-01", "2024-08-01 12:30:00"), ("b", None, None),
                      (None, "2024-02-29", None)}
    typed = read_sqlite(spark, path, "run", schema="rowid string, day date, at timestamp")
    assert {tuple(row) for row in typed.collect()} == {
        ("a", date(2024, 8, 1), datetime(2024, 8, 1, 12, 30)), ("b", None, None),
        (None, date(2024, 2, 29), None)}


def test_ranges_are_planned_without_reading_the_table(tmp_path, monkeypatch):
    path = str(tmp_path / "release.sqlite")
    with sqlite3.connect(path) as connection:
        connection.execute("CREATE TABLE run (n INTEGER)")
        connection.executemany("INSERT INTO run VALUES (?)", ((n,) for n in range(10_000)))
    reader, connect = SQLiteReader({"path": path, "table": "run"}, table_schema(path, "run")), sqlite._connect

    def limited(path):
        connection = connect(path)
        # Ends a statement after 1000 of SQLite's steps, far fewer than the table has rows.
        connection.set_progress_handler(lambda: 1, 1000)
        return connection

    monkeypatch.setattr(sqlite, "_connect", limited)
    ranges = [(part.low, part.high) for part in reader.partitions()]
    assert ranges == [(low, low + 1249) for low in range(1, 10_001, 1250)]
