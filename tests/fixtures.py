"""Small hand-written inputs with known results.

The records are made up for the tests: invented users, songs and artists.
"""

from __future__ import annotations

import os

EVENTS = [
    '{"page":"NextSong","userId":"1","firstName":"Ada","level":"free","sessionId":10,"song":"Alpha","artist":"Ann","ts":1546214400123,"registration":1540000000000.0}',
    '{"page":"NextSong","userId":"1","firstName":"Ada","level":"paid","sessionId":10,"song":"Beta","artist":"Ann","ts":1546214400999}',
    '{"page":"NextSong","userId":2,"firstName":"Bo","level":"free","sessionId":20,"song":"Gamma","artist":"Bob","ts":1609718399999}',
    '{"page":"NextSong","userId":2,"firstName":"Bo","level":"free","sessionId":21,"song":"gamma","artist":"Bob","ts":1710037800000}',
    '{"page":"NextSong","userId":2,"firstName":"Bo","level":"free","sessionId":21,"song":null,"artist":null,"ts":1710037800500}',
    '{"page":"Home","userId":"","level":"free","sessionId":30,"ts":1582977600000}',
    '{"page":"Home","userId":"3","firstName":"Cy","level":"paid","sessionId":40,"song":"Alpha","artist":"Ann","ts":4102444800999,"extra":true}',
]

SONGS = [
    '{"song_id":"S1","title":"Alpha","duration":200.5,"year":2001,"artist_id":"A1","artist_name":"Ann","artist_latitude":10.5,"artist_longitude":20.25,"artist_location":"Oslo","num_songs":1}',
    '{"song_id":"S1","title":"Alpha","duration":200.5,"year":2001,"artist_id":"A1","artist_name":"Ann","artist_latitude":10.5,"artist_longitude":20.25,"artist_location":"Oslo","num_songs":1}',
    '{"song_id":"S2","title":"Beta","duration":180.0,"year":0,"artist_id":"A1","artist_name":"Ann","artist_location":"","num_songs":1}',
    '{"song_id":"S3","title":"Gamma","duration":90.25,"year":1999,"artist_id":"A2","artist_name":"Bob","num_songs":1}',
    '{"song_id":"S4","title":"Gamma","duration":95.0,"year":2005,"artist_id":"A2","artist_name":"Bob","num_songs":1}',
]

MANIFEST_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                    "length", "level", "location", "method", "page", "registration",
                    "sessionId", "song", "status", "ts", "userAgent", "userId"]


def manifest(spark, columns=MANIFEST_COLUMNS):
    rows = [(i + 1, f"$['{c}']") for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "pos int, jsonpath string")


def lines_frame(spark, lines, file="log_data/2019/01/day.json"):
    rows = [(file, i + 1, b) for i, b in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, body string")


def files_frame(spark, bodies):
    rows = [(f"song_data/A/B/C/TR{i:04d}.json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, body string")


def write_tree(root, files: dict[str, str]) -> None:
    """Write {relative path: text} below root, creating folders."""
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
