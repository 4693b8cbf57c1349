"""Filter audits, vector groups and target resampling against brute force, on rows that the tests build."""

import collections
import hashlib
import math
import random
import re
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.embedding_groups import near_vectors
from starmart.llm.filter_audit import audit_filters, removal_intervals
from starmart.llm.target_resampling import BLOCK_BYTES, resample
from starmart.session import new_work_dir

pick = random.Random(3)


def words(n, distinct=900):
    return " ".join(f"w{pick.randrange(distinct)}" for _ in range(n))


TEXTS = [None, "", " \n", words(30), words(250), words(250, 40), words(260).upper(), words(220) + " $", words(199, 20) + " %É", "A b", words(20), words(19)]
ROWS = [(i, t, s) for i, (t, s) in enumerate((t, s) for t in TEXTS for s in ("web", None, "books"))] + [(3, TEXTS[4], "web"), (None, TEXTS[4], "web"), (None, TEXTS[4], "web")]
ROWS += [(100 + i, TEXTS[4], "web") for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, repeated and null ids, and columns named like the operators' own."""
    rows = [(*r, 0, "x", False) for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mask int, digest string, good boolean").repartition(3)


def test_intervals_cover_every_order_once():
    for mask in range(1, 32):
        step_of = {}
        for step, begin, end in removal_intervals(mask, 5):
            step_of |= {(rank): step for rank in range(begin, end)}
        want = [next(i for i, f in enumerate(order) if mask >> f & 1) for order in permutations(range(5))]
        assert [step_of[r] for r in range(120)] == want
    assert removal_intervals(0, 5) == []


def fails(doc_id, text, first):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(w) < 200,
        "B": 100 * len(set(w)) < 50 * len(w),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and doc_id > first[text],
    }


def test_filter_audit(spark, docs):
    labels = [(0, 1, None), (4, 1, 0), (4, 0, 1), (15, None, 1), (None, 1, 1), (101, 1, 1)]
    first = {}
    for i, t, _ in ROWS:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    judged = [(i, s or "", fails(i, t, first)) for i, t, s in ROWS]
    want, shapley = {}, collections.Counter()
    for part in {s for _, s, _ in judged}:
        for order in permutations("ABCDE"):
            left, gone = [(i, f) for i, s, f in judged if s == part], []
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if f[name]]
                redundant = sum(f[name] for _, f in gone)
                left, gone = [(i, f) for i, f in left if not f[name]], gone + out
                shapley[part, name] += len(out)
                only = sum(f[name] and sum(f.values()) == 1 for _, f in left + gone)
                lost = [sum(i in marked for i, _ in out) for marked in (good, toxic)]
                want[part, "".join(order), step] = (len(left), len(out), redundant, only, *lost)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    out = audit_filters(docs, table, new_work_dir(spark, "t")).collect()
    assert len(out) == len(want) == 3 * 600
    for r in out:
        got = (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost)
        assert got == want[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def resample_by_hand(rows, target, percent=25, min_words=20, seed=7):
    def read(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(w), [crc32(f.encode()) % 10000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    docs = [(i, *read(t)) for i, t in rows]
    s = collections.Counter(b for _, _, f in docs for b in f)
    t = collections.Counter(b for text in target for b in read(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    out = []
    for i, n, f in docs:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = collections.Counter()
    for rank, r in enumerate(order[: percent * len(order) // 100], 1):
        drawn[r[0], rank] += 1
    return collections.Counter((i, n, w, s) for i, _, n, w, s in out), drawn


def test_resampling(spark, docs):
    target = [TEXTS[3], None, "", "W5 w6\x00w7_é日本"]
    weighed, drawn = resample_by_hand([(i, t) for i, t, _ in ROWS], target)
    out = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), new_work_dir(spark, "t")).collect()
    assert collections.Counter((r.doc_id, r.n_features, r.weight, r.score) for r in out) == weighed
    assert collections.Counter((r.doc_id, r.rank) for r in out if r.rank) == drawn and sum(drawn.values()) > 9


def test_resampling_texts_longer_than_a_block(spark):
    long = " ".join(f"long{i % 5000}" for i in range(BLOCK_BYTES // 7))
    rows = [(1, long), (2, words(40)), (3, long)]
    weighed, _ = resample_by_hand(rows, [words(9)])
    out = resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(rows[1][1],)], "text string"), new_work_dir(spark, "t"))
    assert {(r.doc_id, r.n_features) for r in out.collect()} == {(i, n) for i, n, _, _ in weighed}


def groups_by_hand(rows, least=0.9):
    unit = []
    for _, v in rows:
        ok = v and all(c is not None and math.isfinite(c) for c in v) and any(v)
        unit.append(np.array(v, float) / max(map(abs, v)) if ok else None)
        if ok:
            unit[-1] /= np.linalg.norm(unit[-1])
    near = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= least
    links = [[j for j, b in enumerate(unit) if j != i and near(a, b)] for i, a in enumerate(unit)]
    out = []
    for i, (key, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = [j for j in links[todo.pop()] if j not in seen]
            seen |= set(new)
            todo += new
        least_id = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((key, len(links[i]), least_id, key == least_id))
    return out


@pytest.mark.parametrize("block", [4096, 7])
def test_vector_groups(spark, monkeypatch, block):
    """Copies, multiples, close variants, a chain of links, and odd vectors; blocks of a few rows give the same."""
    monkeypatch.setattr("starmart.llm.embedding_groups.BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    close = base[:20].repeat(4, 0) + rng.normal(size=(80, 16)) * 0.15
    chain = [[math.cos(a / 4), math.sin(a / 4)] + [0.0] * 14 for a in range(12)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.1], [1e30] * 16, [3.0] * 16]
    vectors = [*base.tolist(), *close.tolist(), *chain, *odd, *[base[7].tolist()] * 30, (2 * base[7]).tolist()]
    keys = rng.permutation(len(vectors)).tolist()
    rows = [(k, v) for k, v in zip(keys, vectors)] + [(None, base[3].tolist()), (None, None), (keys[0], vectors[0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, digest string, cell int").repartition(3)
    out = near_vectors(table, new_work_dir(spark, "t"), margin=0.4).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, out), key=key) == sorted(groups_by_hand(rows), key=key)


def test_vector_groups_across_cells(spark):
    """Most links between vectors of different cells are found too."""
    rng = np.random.default_rng(9)
    base = rng.normal(size=(3000, 32))
    near = base + rng.normal(size=base.shape) * 0.4
    rows = spark.createDataFrame(list(enumerate([*base.tolist(), *near.tolist()])), "vec_id long, embedding array<double>")
    found = near_vectors(rows, new_work_dir(spark, "t")).agg(F.sum("n_links")).first()[0]
    unit = np.concatenate([base, near])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    wanted = (unit @ unit.T >= 0.9).sum() - len(unit)
    assert 0.9 * wanted <= found <= wanted


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels, new_work_dir(spark, "t")).collect() == []
    assert resample(docs, docs, new_work_dir(spark, "t")).collect() == []
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), new_work_dir(spark, "t")).collect() == []
