"""Operators over whole corpora against brute force, on texts that the tests build."""

import base64
import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each_group
from starmart.llm.decontamination import find_leaks
from starmart.llm.hashing import split_words
from starmart.llm.lattice import forward, prefix_table, score_texts
from starmart.llm.mixing import BLOCKS, mix_sources
from starmart.llm.near_duplicates import full_sets, near_duplicates, sketches
from starmart.llm.paragraphs import repeated_paragraphs, repeated_text
from starmart.llm.queries import benchmark_leaks
from starmart.llm.repeated_strings import remove_repeated
from starmart.llm.warc import archive_pages, read_records
from starmart.session import new_work_dir

pick = random.Random(5)
WORDS = ["".join(pick.choice("abdeiklnorstué") for _ in range(pick.randint(2, 8))) for _ in range(900)]


def sentence(n):
    return " ".join(pick.choice(WORDS) for _ in range(n))


def variant(text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[pick.randrange(len(words))] = pick.choice(WORDS)
    return " ".join(words)


BASE, LONG = sentence(120), sentence(300)
TEXTS = [None, "", " ", "one", "one two", "One  two", *[sentence(60) for _ in range(6)], BASE, BASE, *[variant(BASE, e) for e in (1, 2, 3, 4, 6, 9)]]
TEXTS += [f"{sentence(8)}\n{LONG}\n{sentence(9)}", f"{LONG}\n{sentence(30)}", variant(LONG, 3), "a" * 399, "a" * 400, "a" * 900, "xy" * 700, LONG[100:900]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string, source string").repartition(3)


def groups(sets, percent):
    leader = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((leader[i], leader[j]))
                leader = [low if x == high else x for x in leader]
    return leader


def test_near_duplicates(spark, docs):
    sets = []
    for t in TEXTS:
        w = split_words(t)
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    want = {(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, groups(sets, 85)))}
    assert {tuple(r) for r in near_duplicates(docs, new_work_dir(spark, "t"), 3, 85).collect()} == want


def test_near_duplicates_far_from_the_common_text(spark):
    """Many variants of one text are too far from it; some of them have close variants, longer or shorter ones too."""
    far = [variant(BASE, 5 + i % 12) for i in range(150)]
    near = [variant(t, i % 3) for i, t in enumerate(far[::5])]
    cut = [" ".join(BASE.split(" ")[: 60 + i]) for i in range(0, 60, 3)]
    texts = [*far, *near, *cut, *[f"{t} {sentence(3)}" for t in far[::10]]]
    words = [split_words(t) for t in texts]
    want = dict(enumerate(groups([{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in words], 85)))
    assert 20 < len(set(want.values())) < len(texts) - 20
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(rows, new_work_dir(spark, "t"), 3, 85).collect()} == want


def test_repeated_paragraphs(spark, docs):
    places = [(i, n, split_words(line)) for i, t in enumerate(TEXTS) for n, line in enumerate((t or "").split("\n")) if len(line.split()) >= 20]
    leader = groups([{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for _, _, w in places], 80)
    size = collections.Counter(leader)
    want = {(*p[:2], *places[g][:2], k != g) for k, (p, g) in enumerate(zip(places, leader)) if size[g] > 1}
    out = repeated_paragraphs(docs, new_work_dir(spark, "t")).collect()
    assert {(r.doc_id, r.paragraph, r.first_doc_id, r.first_paragraph, r.removed) for r in out} == want


def test_wrapped_paragraphs(spark):
    """The same text in short lines that break at other places, below a heading of its own."""
    words = sentence(160).split(" ")
    wrap = lambda n: "\n".join(" ".join(words[i : i + n]) for i in range(0, len(words), n))
    texts = [wrap(11), f"{sentence(25)}\n\n{wrap(16)}\n\n{sentence(4)}", wrap(160)]
    out = repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), new_work_dir(spark, "t"))
    assert {(r.doc_id, r.paragraph, r.n_words, r.first_doc_id, r.removed) for r in out.collect() if r.n_words > 20} == {(0, 0, 160, 0, False), (1, 2, 160, 0, True), (2, 0, 160, 0, True)}


def test_repeated_passages(spark):
    """Shared runs of 50 words inside longer lines, once broken into lines, and a text that repeats itself."""
    run, other = sentence(50), sentence(50)
    texts = [f"{sentence(300)} {run} {sentence(200)}", f"{sentence(90)} {run} {sentence(40)} {other}", f"{sentence(5)}\n{other.replace(' ', chr(10))} {sentence(70)}", "again " * 90, sentence(300)]
    out = repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), new_work_dir(spark, "t")).collect()
    assert {(r.doc_id, r.first_doc_id) for r in out if r.removed} == {(1, 0), (2, 1), (3, 3)}
    for r in out:
        a, b = (texts[d].split()[s : s + r.n_words] for d, s in ((r.doc_id, r.start), (r.first_doc_id, r.first_start)))
        assert a == b and len(a) == 20


def test_repeated_strings(spark, docs):
    data = [(t or "").encode() for t in TEXTS]
    seen = collections.Counter(t[i : i + 400] for t in data for i in range(len(t) - 399))
    for r in remove_repeated(docs, new_work_dir(spark, "t")).collect():
        text, gone = data[r.doc_id], np.zeros(len(data[r.doc_id]), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert r.kept == bytes(b for b, g in zip(text, gone) if not g) and r.n_removed == gone.sum()


def test_leaks_with_other_values(spark):
    item = "In the morning Tom bought 3 apples and Tom paid 12 dollars for all of the fruit in town."
    texts = [f"Some words. {item}", item.replace("Tom", "Ann").replace("12", "31"), item.replace("Tom", "Ann", 1), sentence(50), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    out = {(r.doc_id, r.item_id, r.n_changed > 0, r.consistent) for r in find_leaks(docs, items).collect()}
    assert out == {(0, 7, False, True), (1, 7, True, True), (2, 7, True, False)}


def test_leaks_word_for_word(spark):
    """Items that are short or full of numbers."""
    items = ["What is 12 plus 30?", "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", "Name Oslo"]
    texts = [f"{sentence(9)}: {items[0]} {sentence(9)}", f"so {items[1]}.", "please name Oslo now", "What is 13 plus 30? Add 1 3 5 7 9 11 13 15 17 19 21. Name Rome"]
    tables = [spark.createDataFrame(list(enumerate(t)), f"{key} long, text string") for key, t in (("doc_id", texts), ("item_id", items))]
    assert {(r.doc_id, r.item_id) for r in find_leaks(*tables).where("leaked").collect()} == {(i, i) for i in range(3)}


def test_leaks_of_items_with_a_common_opening(spark):
    """An instruction that many items share is no leak; whoever copies an item's own words has leaked it."""
    opening = "Read the following question with care and then choose the best answer"
    ends = [sentence(20) for _ in range(30)]
    items = [f"{opening} {end}" for end in ends] + [f"{opening} {ends[0]}"]
    texts = [f"{sentence(30)} {opening} {sentence(30)}" for _ in range(20)] + [f"{sentence(9)} {items[i]} {sentence(9)}" for i in range(5)] + [f"{sentence(9)} {ends[7]}", None]
    want = set()
    for d, text in enumerate(texts):
        has = {" ".join((text or "").split()[i : i + 13]) for i in range(len((text or "").split()) - 12)}
        for i, item in enumerate(items):
            w = item.split()
            # 13 words in a row, of which some window of eight holds words of the item's own end
            if any(" ".join(w[k : k + 13]) in has for k in range(len(w) - 12)) and any(" ".join(w[k : k + 8]) in (text or "") for k in range(5, len(w) - 7)):
                want.add((d, i))
    tables = [spark.createDataFrame(list(enumerate(t)), f"{key} long, text string") for key, t in (("doc_id", texts), ("item_id", items))]
    assert {(r.doc_id, r.item_id) for r in find_leaks(*tables).where("leaked").collect()} == want == {(20, 0), (20, 30), *((20 + i, i) for i in range(1, 5)), (25, 7)}


def test_leak_with_one_other_name(spark, tmp_path):
    item = "In the morning Tom bought 3 apples and Tom paid 12 dollars for all of the fruit in town."
    for table, key, text in (("documents", "doc_id", item.replace("Tom", "Ann", 1)), ("benchmark", "item_id", item)):
        spark.createDataFrame([(5, text)], f"{key} long, text string").write.parquet(f"{tmp_path}/{table}.parquet")
    assert [(r.doc_id, r.item_id, r.n_exact) for r in benchmark_leaks(spark, str(tmp_path)).collect()] == [(5, 5, 15)]


def test_pipeline_rows_with_null_and_repeated_ids(spark, tmp_path):
    a, b, c, d, item = (sentence(60) for _ in range(5))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, f"{item} {sentence(9)}"), (4, None), (4, "")]
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = keep_one_of_each_group(spark, docs, str(tmp_path))
    key = lambda r: (r[0] or 0, r[1] or "", r[1] is None)
    assert sorted(map(tuple, one.collect()), key=key) == sorted([rows[i] for i in (0, 2, 4, 6, 7, 8, 9)], key=key)
    left = drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=key) == sorted(rows[:7] + rows[8:], key=key)


def test_archives_round_trip(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x\r\n\r\ny" * 999, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://h/é {i}\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    out = {r.page_id: r for r in read_records(archive_pages(pages, new_work_dir(spark, "t"))).collect()}
    last = {(h or ""): i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        data, original = (h or "").encode(), last[h or ""]
        assert (out[i].payload_bytes, out[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (out[i].record_type, out[i].refers_to) == (("response", None) if i == original else ("revisit", original))
        assert out[i].payload == ((h or "") if i == original else None)


def test_lattice_sums_over_all_segmentations():
    table = prefix_table({p: math.log(q) for p, q in {"\N{LOWER ONE EIGHTH BLOCK}".encode(): 0.5, b"a": 0.2, b"b": 0.1, b"ab": 0.05}.items()})
    assert math.isclose(math.exp(forward(b"ab", table)[-1]), 0.5 * (0.2 * 0.1 + 0.05))


def test_scores(spark, docs):
    out = score_texts(docs, F.col("doc_id") % 5 == 1, new_work_dir(spark, "t"), common_words=50).collect()
    train = collections.Counter(w for i, t in enumerate(TEXTS) if i % 5 != 1 for w in [*split_words(t), "end"])
    total, distinct = sum(train.values()), len(train)
    assert len(out) == len(TEXTS)
    for r in out:
        tokens = [*split_words(TEXTS[r.doc_id]), "end"]
        base = sum(math.log10((train[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(train[w] > 0 for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_mix_reads_everything_within_the_limit(spark):
    rows = [(i, sentence(20), "big" if i < 600 else "small" if i < 800 else None) for i in range(1000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), new_work_dir(spark, "t"), max_repeats=2.0)
    out = mixed.groupBy("source").agg(F.countDistinct("doc_id").alias("docs"), F.count("*").alias("readings")).collect()
    assert {r.source: (r.docs, r.readings) for r in out} == {"big": (600, 600), "small": (200, 400), None: (200, 400)}


def test_rows_with_one_id_are_scored_apart(spark):
    rows = [(1, "one two"), (1, "one two"), (1, "three"), (None, "four"), (None, None)]
    out = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(False), new_work_dir(spark, "t"), common_words=1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in out) == [(0, 1, 1), (0, 2, 2), (1, 2, 2), (1, 3, 3), (1, 3, 3)]


def test_mix_against_plain_python(spark):
    """Weights by brute force over exponents, whole epochs, and blocks that hold the sources in their weights."""
    sizes = {"a": 1500, "b": 500, "c": 125}
    rows = [(i, sentence(10), s, 9, 9) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, full int, cut int")
    once = mix_sources(docs, new_work_dir(spark, "t"), max_repeats=3.0)
    assert once.columns == [*docs.columns, "weight", "copy", "block", "position"]
    out = once.toPandas()
    powers = lambda x: {s: n**x for s, n in sizes.items()}
    ratio = lambda p: max(p[s] / n for s, n in sizes.items()) / min(p[s] / n for s, n in sizes.items())
    best = next(p for p in (powers(k / 10_000) for k in range(10_001)) if ratio(p) <= 3)
    readings = out.groupby("source").size()
    for s, n in sizes.items():
        weight = best[s] / sum(best.values())
        assert math.isclose(out[out.source == s].weight.iloc[0], weight, rel_tol=1e-3)
        assert abs(readings[s] / len(out) - weight) < 0.01
        copies = out[out.source == s].groupby("doc_id")["copy"].agg(lambda c: sorted(c) == list(range(len(c))))
        assert len(copies) == n and copies.all()
    quarters = out.groupby(["source", out.block * 4 // BLOCKS]).size()
    assert all(abs(quarters[s, q] / readings[s] - 0.25) < 0.08 for s in sizes for q in range(4))
    again = mix_sources(once, new_work_dir(spark, "t"), max_repeats=3.0)
    assert again.columns == once.columns and again.count() >= once.count()


def test_full_sets_leave_texts_in_place(spark):
    docs = spark.createDataFrame([(i if i else None, sentence(9)) for i in range(40)], "doc_id long, text string")
    known = sketches(docs, 3).select("doc_id", "digest")
    wanted = known.where("doc_id is null or doc_id % 4 = 0")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were many
    try:
        for most in (100, 3):
            sets = full_sets(docs, wanted, 3, max_broadcast_rows=most)
            assert "SortMergeJoin" not in sets._jdf.queryExecution().executedPlan().toString()
            assert {bytes(r.digest) for r in sets.collect()} == {bytes(r.digest) for r in wanted.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_whole_pipeline(spark, tmp_path):
    """Each stage's decisions take effect, with odd rows and columns named like the stages' own."""
    good, item = [sentence(80) for _ in range(12)], sentence(30)
    secret = "password = hunter2hunter2"  # made up for the test
    texts = [*good, good[0], variant(good[1], 1), f"{sentence(40)} {item} {sentence(40)}", f"{sentence(70)} {secret}", "too short", None, "", "again and again " * 40]
    rows = [(i if i != 3 else None, t, "xy"[i % 2] if i % 5 else None, len(t or ""), i, i, i) for i, t in enumerate(texts)]
    tables = {
        "documents": (rows, "doc_id long, text string, source string, n_chars long, key int, _key int, hash int"),
        "benchmark": ([(0, item), (1, "one"), (2, None)], "item_id long, text string"),
        "labels": ([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "source", "n_chars", "key", "_key", "hash", "weight", "copy", "block", "position"]
    left = {r.key: r for r in out.collect()}
    assert set(left) == {*range(12), 15}
    assert all(left[i].text == good[i] and left[i].n_chars == len(good[i]) for i in range(12))
    assert "hunter2" not in left[15].text and left[15].n_chars == len(left[15].text)
    (tmp_path / "empty").mkdir()
    for name, (_, schema) in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
