"""Jobs without a SQL statement, checked against plain-Python versions.

The Python versions read the small tables whole and apply the rules line
by line; they exist only to test the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from starflow import jobs
from starflow.schemas import EVENT_STG
from tests.conftest import data_root

NUM = re.compile(r"^-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INT_RANGE = {"int": 2**31, "bigint": 2**63}


def _pairs_no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject(name):
    raise ValueError(name)


def strict_object(body):
    """The object if the line is exactly one JSON object, else None."""
    try:
        obj = json.loads(body, object_pairs_hook=_pairs_no_dupes, parse_constant=_reject)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def value_ok(raw, kind):
    if raw is None:
        return True
    if isinstance(raw, bool) or isinstance(raw, (dict, list)):
        return kind == "string"
    if kind == "string":
        return True
    text = raw if isinstance(raw, str) else json.dumps(raw)
    if text == "":
        return True
    if not NUM.match(text):
        return False
    if kind == "double":
        return True
    try:
        d = Decimal(text)
    except InvalidOperation:
        return False
    return d == d.to_integral_value() and -INT_RANGE[kind] <= d < INT_RANGE[kind]


def line_reason(body):
    if body.strip(" \t\r\n") == "":
        return "empty"
    obj = strict_object(body)
    if obj is None:
        return "malformed"
    for f in EVENT_STG.schema.fields:
        kind = "int" if f.name == "userId" else f.dataType.simpleString()   # 32 bits, in a wider column
        if not value_ok(obj.get(f.name), kind):
            return "bad_value"
    return None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quarantine_reasons_match_python(spark, which):
    sf001 = f"{data_root()}/{which}"
    table = pq.read_table(f"{sf001}/log_lines.parquet").to_pylist()
    expect = {(r["file"], r["line_no"]): line_reason(r["body"]) for r in table}
    expect = {k: v for k, v in expect.items() if v not in (None, "empty")}
    got = {(r["file"], r["line_no"]): r["reason"]
           for r in jobs.load_event_staging_quarantine(spark, sf001).collect()}
    assert got == expect


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_raw_key_drift_matches_python(spark, which):
    sf001 = f"{data_root()}/{which}"
    lines = pq.read_table(f"{sf001}/log_lines.parquet").column("body").to_pylist()
    counts, nulls = {}, {}
    for body in lines:
        obj = strict_object(body)
        if obj is None:
            continue
        for k, v in obj.items():
            counts[k] = counts.get(k, 0) + 1
            nulls[k] = nulls.get(k, 0) + (v is None)
    got = {r["key_name"]: (r["lines"], r["null_lines"], r["in_manifest"])
           for r in jobs.raw_key_drift(spark, sf001).collect()}
    assert got == {k: (counts[k], nulls[k], k in EVENT_STG.columns) for k in counts}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_late_lines_match_python(spark, which):
    sf001 = f"{data_root()}/{which}"
    expect = {}
    for r in pq.read_table(f"{sf001}/log_lines.parquet").to_pylist():
        obj = strict_object(r["body"])
        if obj is None or not value_ok(obj.get("ts"), "bigint") or obj.get("ts") in (None, ""):
            continue
        ts = int(Decimal(obj["ts"] if isinstance(obj["ts"], str) else json.dumps(obj["ts"])))
        event_date = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)).date()
        file_date = dt.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", r["file"]).group(0))
        if event_date < file_date:
            expect[(r["file"], r["line_no"])] = (event_date, file_date, (file_date - event_date).days)
    got = {(r["file"], r["line_no"]): (r["event_date"], r["file_date"], r["days_late"])
           for r in jobs.late_log_lines(spark, sf001).collect()}
    assert got == expect


def loose(s):
    return None if s is None else unicodedata.normalize("NFC", s.strip()).casefold()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_unmatched_plays_match_python(spark, which):
    sf001 = f"{data_root()}/{which}"
    events = pq.read_table(f"{sf001}/event_stg.parquet", columns=["page", "song", "artist"]).to_pylist()
    songs = pq.read_table(f"{sf001}/song_stg.parquet", columns=["title", "artist_name"]).to_pylist()
    exact = {(s["title"], s["artist_name"]) for s in songs}
    looser = {(loose(s["title"]), loose(s["artist_name"])) for s in songs
              if s["title"] is not None and s["artist_name"] is not None}
    expect = {}
    for e in events:
        if e["page"] != "NextSong":
            continue
        key = (e["song"], e["artist"])
        if None not in key and key in exact:
            continue
        plays, _ = expect.get(key, (0, None))
        near = None not in key and (loose(key[0]), loose(key[1])) in looser
        expect[key] = (plays + 1, near)
    got = {(r["song"], r["artist"]): (r["plays"], r["near_match"])
           for r in jobs.unmatched_plays(spark, sf001).collect()}
    assert got == expect


def song_file_reason(body):
    if body.strip(" \t\r\n") == "":
        return "empty", []
    dec = json.JSONDecoder(object_pairs_hook=_pairs_no_dupes, parse_constant=_reject)
    i, objs = 0, []
    while True:
        while i < len(body) and body[i] in " \t\r\n":
            i += 1
        if i == len(body):
            break
        try:
            obj, i = dec.raw_decode(body, i)
        except ValueError:
            return "malformed", []
        if not isinstance(obj, dict):
            return "malformed", []
        objs.append(obj)
    kinds = {"int": "int", "double": "double", "float": "double", "string": "string"}
    from starflow.schemas import SONG_STG
    for obj in objs:
        for f in SONG_STG.schema.fields:
            if not value_ok(obj.get(f.name), kinds[f.dataType.simpleString()]):
                return "bad_value", []
    return None, objs


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_song_quarantine_matches_python(spark, which):
    from starflow.plans import pipeline as P
    from starflow.plans.warehouse import Warehouse
    from starflow.schemas import SONG_STG
    from starflow.sources import tables as src

    data = f"{data_root()}/{which}"
    files = pq.read_table(f"{data}/song_files.parquet").to_pylist()
    verdicts = {r["path"]: song_file_reason(r["body"]) for r in files}
    wh = Warehouse.fresh(spark, "t")
    good, bad = P.load_song_files_tolerant(wh, src.song_files(spark, data))
    got = {r["path"]: r["reason"] for r in P.quarantine(wh, P.SONG_QUARANTINE).collect()}
    assert got == {p: v[0] for p, v in verdicts.items() if v[0] is not None}
    assert good == sum(len(v[1]) for v in verdicts.values() if v[0] is None)
    titles = sorted((o.get("song_id"), o.get("title")) for v in verdicts.values() if v[0] is None
                    for o in v[1])
    assert sorted((r["song_id"], r["title"]) for r in wh.read(SONG_STG).collect()) == titles
