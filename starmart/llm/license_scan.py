"""Find licence statements in texts with ordered signature rules."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.license_rules import Rule, license_rules
from starmart.llm.spans import ascii_lower, computed_once, count_spaces, located

# phrases that are always counted: label and words
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# every phrase and rule has one of these in its text; other texts are not scanned further
STEMS = (
    "licen copyr reserved spdx domain commons gpl wtfpl bsd mulan openrail rail proprietary prohibited disclaimer warrant redistribut"
    " advertising substantial permission endorse modify cc0 attribution"
).split()


def _phrase(words: str) -> str:
    return f"(?<= )(?:{words})(?= )"


def _rule_table(rules: Sequence[Rule]) -> Column:
    rows = [{"label": r.label, "priority": r.priority, "keywords": [f" {k}" for k in r.keyword.split()], "pattern": _phrase(r.pattern), "rank": i} for i, r in enumerate(rules)]
    kind = "array<struct<label:string,priority:int,keywords:array<string>,pattern:string,rank:int>>"
    return F.from_json(F.lit(json.dumps(rows)), kind)


def _strongest(found: Column) -> Column:
    """Drop every detection that lies inside one of equal or higher priority.

    Detections are visited by start, longest first, so whatever can contain one comes before it; the
    furthest end seen so far at each priority decides in constant time.
    """
    kind = "array<struct<start:int,back:int,weak:int,rank:int,label:string>>"
    start = F.struct(*[F.lit(-1).alias(f"end{p}") for p in (1, 2, 3)], F.array().cast(kind).alias("kept"))

    def step(acc: Column, d: Column) -> Column:
        end, priority = -d["back"], -d["weak"]
        reach = F.when(priority == 3, acc["end3"]).when(priority == 2, F.greatest(acc["end3"], acc["end2"]))
        inside = reach.otherwise(F.greatest(acc["end3"], acc["end2"], acc["end1"])) >= end
        ends = [F.when(priority == p, F.greatest(acc[f"end{p}"], end)).otherwise(acc[f"end{p}"]).alias(f"end{p}") for p in (1, 2, 3)]
        return F.struct(*ends, F.when(inside, acc["kept"]).otherwise(F.concat(acc["kept"], F.array(d))).alias("kept"))

    return F.aggregate(F.sort_array(found), start, step, lambda acc: acc["kept"])


def _phrase_places(text: Column, label: str, words: str) -> Column:
    places = F.transform(
        located(text, _phrase(words), count_spaces), lambda m: F.struct(F.lit(label).alias("label"), (m["start"] - 1).alias("start"))
    )
    return F.when(F.contains(text, F.lit(f" {words} ")), places).otherwise(F.array().cast("array<struct<label:string,start:int>>"))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its licence detections.

    Words are runs of letters and digits, numbered from 0, compared in lower case. Returns doc_id,
    n_words, ``phrases`` (places of the fixed phrases: label, start) and ``detections`` (label, priority,
    start, n_words) after suppression. A null or empty text has no words and empty arrays; repeated rows
    give repeated results; other columns are ignored. Nothing is shuffled.
    """
    table = _rule_table(license_rules() if rules is None else rules)
    out = computed_once(docs, ["doc_id"], _whole=F.coalesce("text", F.lit("")), _lower=F.lower("text"))
    whole, lower = F.col("_whole"), F.col("_lower")
    parts = F.split(F.concat(F.lit("-"), whole, F.lit("-")), NOT_WORD + "+", -1)  # begins and ends with an empty part
    gate = reduce(or_, [F.contains(lower, F.lit(stem)) for stem in STEMS]) | lower.rlike(r"cc[^a-z0-9]+by")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(whole, NOT_WORD + "+", " ")), F.lit(" "))
    out = computed_once(out, ["doc_id"], n_words=(F.size(parts) - 2).cast("long"), _text=F.when(gate, ascii_lower(words)).otherwise(""))
    text = F.col("_text")
    phrases = F.concat(*[_phrase_places(text, label, words) for label, words in PHRASES])

    def detect(rule: Column) -> Column:
        return F.transform(
            located(text, rule["pattern"], count_spaces),
            lambda m: F.struct(
                (m["start"] - 1).alias("start"),
                (-(m["start"] + m["size"])).alias("back"),
                (-rule["priority"]).alias("weak"),
                rule["rank"].alias("rank"),
                rule["label"].alias("label"),
            ),
        )

    live = F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(text, k)))
    none = F.array().cast("array<struct<start:int,back:int,weak:int,rank:int,label:string>>")
    found = F.when(text != "", _strongest(F.flatten(F.transform(live, detect)))).otherwise(none)
    shape = lambda d: F.struct(d["label"].alias("label"), (-d["weak"]).alias("priority"), d["start"].alias("start"), (-d["back"] - d["start"]).alias("n_words"))
    return computed_once(out, ["doc_id", "n_words"], phrases=phrases, detections=F.transform(found, shape))


def license_digest(scanned: DataFrame) -> DataFrame:
    """Counts, labels and a score from 0 to 1 (how explicit the clearest statement is) per document."""
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    base = F.transform("phrases", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    clearest = F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("detections", lambda d: d["label"]))).alias("labels"),
        F.greatest(clearest / 3, F.when(F.size("phrases") > 0, 1 / 3).otherwise(0.0)).cast("double").alias("score"),
    )
