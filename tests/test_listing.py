"""Source listings: manifest and per-folder counts on a hand-made listing, and a real folder walk."""

import os
import tempfile

from starmart.sources.listing import folder_counts, list_files, manifest


def test_manifest_and_counts(spark):
    rows = [
        ("song_data/A/B/x.json", 10), ("song_data/A/B/y.json", 5), ("song_data/A/", 0), ("song_data/C/", 0),
        ("top.cfg", 7), ("log_data/_SUCCESS", 0),
    ]
    listing = spark.createDataFrame(rows, "object_key string, size_bytes bigint").selectExpr("*", "current_timestamp() AS last_modified")
    m = {r.object_key: (r.folder, r.file_name) for r in manifest(listing).collect()}
    assert m["top.cfg"] == ("", "top.cfg") and m["song_data/A/B/x.json"] == ("song_data/A/B/", "x.json")
    assert "song_data/A/" not in m
    c = {r.folder: (r.n_files, r.total_bytes) for r in folder_counts(listing).collect()}
    assert c == {"song_data/A/B/": (2, 15), "song_data/A/": (0, 0), "song_data/C/": (0, 0), "": (1, 7), "log_data/": (1, 0)}


def test_list_files_walks_a_folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "a", "b"))
    for p, data in (("a/b/one.json", b"{}"), ("two.json", b"[1,2]")):
        with open(os.path.join(root, p), "wb") as f:
            f.write(data)
    got = {r.object_key: r.size_bytes for r in list_files(spark, root).collect()}
    assert got == {"a/b/one.json": 2, "two.json": 5}
