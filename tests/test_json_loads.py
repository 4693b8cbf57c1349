"""JSON loading rules on small hand-made lines (all values below are made up for the tests)."""

import json

import pytest

from starmart.plans.loads import classify_event_lines, classify_song_docs, load_event_lines, load_song_docs
from starmart.schema import EVENT_QUARANTINE, SONG_QUARANTINE, STAGING_EVENTS, STAGING_SONGS
from starmart.sources.json_records import BadInput, classify
from starmart.sources.warehouse import Warehouse

KEYS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
        "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
PATHS = [f"$['{k}']" for k in KEYS]


def good(**over):
    rec = {"artist": "A", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 1, "lastName": "Lee",
           "length": 12.5, "level": "free", "location": "X", "method": "PUT", "page": "NextSong",
           "registration": 1.0e12, "sessionId": 7, "song": "S", "status": 200, "ts": 1799000000000,
           "userAgent": "UA", "userId": "39"}
    rec.update(over)
    return json.dumps(rec, ensure_ascii=False)


def lines_df(spark, lines):
    return spark.createDataFrame([("f.json", i + 1, s) for i, s in enumerate(lines)], "object_key string, line_no int, line string")


def paths_df(spark, paths=PATHS):
    return spark.createDataFrame([(i + 1, p) for i, p in enumerate(paths)], "position int, json_path string")


def classified(spark, lines):
    return {r.line_no: r for r in classify_event_lines(lines_df(spark, lines), PATHS).collect()}


def test_values_and_reasons(spark):
    missing_user = json.loads(good())
    del missing_user["userId"]
    rows = classified(
        spark,
        [
            good(),  # 1
            good(userId=39),  # 2: JSON number
            good(userId=""),  # 3: logged out
            good(userId=None),  # 4: JSON null
            json.dumps(missing_user),  # 5: key missing
            good(location=""),  # 6: '' in a string column stays ''
            good(extra="ignored"),  # 7: unknown key
            good(ts="zz"),  # 8: not a number
            good(sessionId=3000046405),  # 9: beyond 32 bits
            good(method="PATCH"),  # 10: 5 bytes, limit 4
            good(gender="é"),  # 11: 2 bytes, limit 1
            good()[:40],  # 12: cut off
            "[1, 2]",  # 13: not an object
            good(userId="u39"),  # 14: not numeric
            good(ts="1799000000001"),  # 15: digit string
            good(page="Submit Registration Form"),  # 16: longer than 20
        ],
    )
    assert rows[1].user_id == 39 and rows[2].user_id == 39 and rows[1]._reason is None
    assert rows[3].user_id is None and rows[4].user_id is None and rows[5].user_id is None
    assert all(rows[i]._reason is None for i in (2, 3, 4, 5, 6, 7, 15))
    assert rows[6].location == ""
    assert rows[15].ts == 1799000000001
    assert {i: rows[i]._reason for i in (8, 9, 10, 11, 12, 13, 14, 16)} == {
        8: "type", 9: "type", 10: "length", 11: "length", 12: "malformed", 13: "malformed", 14: "type", 16: "length",
    }


def test_nested_path_and_length_mismatch(spark):
    from starmart.schema import Col, TableSpec, STRING

    spec = TableSpec("t", (Col("x", STRING),))
    df = spark.createDataFrame([('{"a": {"b": ["p", "q"]}}',)], "doc string")
    assert classify(df, "doc", spec, ["$['a']['b'][1]"]).first().x == "q"
    with pytest.raises(ValueError):
        classify(df, "doc", spec, ["$['a']", "$['b']"])


def test_strict_fails_and_writes_nothing(spark):
    wh = Warehouse.fresh(spark, "strict")
    wh.create([STAGING_EVENTS])
    with pytest.raises(BadInput):
        load_event_lines(wh, lines_df(spark, [good(), good(ts="zz")]), paths_df(spark), strict=True)
    assert wh.read(STAGING_EVENTS).count() == 0
    load_event_lines(wh, lines_df(spark, [good(), good()]), paths_df(spark), strict=True)
    assert wh.read(STAGING_EVENTS).count() == 2


def test_lenient_sets_bad_lines_aside(spark):
    wh = Warehouse.fresh(spark, "lenient")
    wh.create([STAGING_EVENTS, EVENT_QUARANTINE])
    n_good, n_bad = load_event_lines(wh, lines_df(spark, [good(), good(ts="zz"), good()[:10]]), paths_df(spark), strict=False)
    assert (n_good, n_bad) == (1, 2)
    q = sorted((r.line_no, r.reason) for r in wh.read(EVENT_QUARANTINE).collect())
    assert q == [(2, "type"), (3, "malformed")]


def song(**over):
    rec = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
           "artist_location": "", "artist_name": "Ava", "song_id": "SO1", "title": "Alpha", "duration": 200.5, "year": 2001}
    rec.update(over)
    return json.dumps(rec)


def test_song_docs_by_key_name(spark):
    misspelt = json.loads(song())
    misspelt["Title"] = misspelt.pop("title")
    docs = spark.createDataFrame(
        [("a", song()), ("b", json.dumps(misspelt)), ("c", song(year=40000)), ("d", song(duration="n/a")),
         ("e", song(duration="180.25")), ("f", song(artist_id="AR" * 16)), ("g", song()[:30])],
        "object_key string, body string",
    )
    rows = {r.object_key: r for r in classify_song_docs(docs).collect()}
    assert rows["b"]._reason is None and rows["b"].title is None
    assert rows["a"].artist_location == "" and rows["e"].duration == 180.25
    assert {k: rows[k]._reason for k in "cdfg"} == {"c": "type", "d": "type", "f": "length", "g": "malformed"}
    wh = Warehouse.fresh(spark, "songs")
    wh.create([STAGING_SONGS, SONG_QUARANTINE])
    with pytest.raises(BadInput):
        load_song_docs(wh, docs, strict=True)
    assert wh.read(STAGING_SONGS).count() == 0
    assert load_song_docs(wh, docs, strict=False) == (3, 4)


def test_numbers_in_strings_and_text_after_the_object(spark):
    """Whole-number columns take 12.0 and 1e3 as numbers, but only digits as strings."""
    lines = [
        good(sessionId=12.0), good().replace('"sessionId": 7', '"sessionId": 1e3'), good(sessionId="12"),
        good(sessionId="12.0"), good(sessionId="1e3"), good(length="1e3"),
        f'{good()},"end-of-record"', f"{good()},null", f"{good()} x", f'{good()},"end-of-record",null',
    ]
    rows = classified(spark, lines)
    assert [(rows[i].session_id, rows[i]._reason) for i in (1, 2, 3)] == [(12, None), (1000, None), (12, None)]
    assert [rows[i]._reason for i in range(4, 11)] == ["type", "type", None, *["malformed"] * 4]
