"""Damaged JSON, odd numbers, long chains, resets after an interrupted upsert, and rows set aside."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from starmart.functions.text import convert_text
from starmart.operators.graph import connected_components
from starmart.plans.upsert import pending, prepare_upsert, upsert_fact
from starmart.schema import SONGPLAYS, SONGS, STAGING_SONGS
from starmart.sources.json_records import classify, key_paths
from starmart.sources.warehouse import Warehouse

# deliberately damaged documents, made up for the test
DOCUMENTS = {
    '{"title": "a", "year": 1}': None,
    ' {"title": "a", "year": "1"} ': None,
    '{"year": 1.999e3}': None,
    '{"title": "a"}{"title": "b"}': "malformed",
    '{"title": "a"},{"title": "b"}': "malformed",
    '{"title": "a"} xyz': "malformed",
    '{"title": "a"}}': "malformed",
    '{"title": "a"': "malformed",
    "[]": "malformed",
    "": "malformed",
    '{"year": "12d"}': "type",
    '{"year": " 12 "}': "type",
    '{"year": "39\\n"}': "type",
    '{"year": 1.5}': "type",
    '{"duration": "NaN"}': "type",
    '{"duration": "Infinity"}': "type",
}


def test_json_documents(spark):
    rows = spark.createDataFrame([(t,) for t in DOCUMENTS], "body string")
    got = {r["_text"]: r["_reason"] for r in classify(rows, "body", STAGING_SONGS, key_paths(STAGING_SONGS)).collect()}
    assert got == DOCUMENTS


def test_numbers(spark):
    texts = ["1.799e12", "1799000000000", "-5", "5.0", "5.5", "x", "", "1.0000000001", "5.000000000000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(convert_text("t", T.LongType())).collect()
    assert [r[0] for r in rows] == [1799000000000, 1799000000000, -5, 5, None, None, None, None, 5]


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5), (None, 7)], "a int, b int")
    got = {r.node: r.component for r in connected_components(chain, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


@pytest.fixture
def play(spark):
    kinds = {"bigint": 1_790_000_000_000, "int": 7, "string": "x"}
    row = {c.name: kinds[c.dtype.simpleString()] for c in SONGPLAYS.columns if c.name != "songplay_id"}
    schema = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in SONGPLAYS.columns if c.name != "songplay_id")
    return lambda **other: spark.createDataFrame([tuple((row | other).values())], schema)


def test_reset_forgets_prepared_work(spark, play):
    wh = Warehouse.fresh(spark, "reset")
    wh.create([SONGPLAYS])
    upsert_fact(wh, play())
    prepare_upsert(wh, play(session_id=8))
    assert pending(wh)
    wh.reset()
    assert upsert_fact(wh, play(session_id=9)) == 1
    assert [r.session_id for r in wh.read(SONGPLAYS).collect()] == [9]


def test_rows_that_break_a_rule_are_set_aside(spark):
    wh = Warehouse.fresh(spark, "aside")
    wh.create([SONGS])
    rows = spark.createDataFrame([("S1", "t", "A1", 1999, 2.0), ("S2", None, "A1", 1999, 2.0)], "song_id string, title string, artist_id string, year int, duration double")
    wh.append(SONGS, wh.set_aside(SONGS, rows))
    assert [r.song_id for r in wh.read(SONGS).collect()] == ["S1"]
    assert [r.song_id for r in spark.read.parquet(f"{wh.root}/_quarantine/songs").collect()] == ["S2"]
