"""Find credentials in texts: fixed formats, and strings that are random by a battery of tests."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.spans import computed_once, located

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# inferred encodings, narrowest first: name, pattern of the whole string, alphabet
ENCODINGS = (
    ("hex", r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", r"^[A-Z2-7]+=*$", string.ascii_uppercase + "234567"),
    ("alphanumeric", r"^[A-Za-z0-9]+$", string.ascii_uppercase + string.ascii_lowercase + string.digits),
    ("base64", r"^.+$", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"),
)
# percent of letters a to z in ordinary English text
LETTER_PERCENT = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)


def _text_log_probs() -> list[float]:
    """Natural-log probability of each character of a long ordinary string, in the order of _CHARS.

    Long strings in ordinary text are words, paths and identifiers: 86% lower case, 6% capitals, 5%
    digits and 3% joining characters."""
    total = sum(LETTER_PERCENT)
    lower = [math.log(0.86 * p / total) for p in LETTER_PERCENT]
    upper = [math.log(0.06 * p / total) for p in LETTER_PERCENT]
    return upper + lower + [math.log(0.05 / 10)] * 10 + [math.log(0.03 / 5)] * 5


_CHARS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-="


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution for z >= 0, within about 1% of its value up to z = 4."""
    return 0.5 * F.exp(-0.717 * z - 0.416 * z * z)


def _evidence(hit: Column) -> Column:
    """``struct(random_p, text_p)`` of a candidate string.

    random_p: probability that uniformly random text of the inferred encoding looks as uneven, by the
    smallest of three p-values (times three): chi-squared uniformity over the alphabet, number of runs
    above and below the alphabet's middle, and correlation of neighbouring characters.
    text_p: bound on the probability that ordinary text is as much better explained as random. By
    Markov's inequality the likelihood ratio L has P(1/L <= p) <= p, so long strings can reach small
    values and short ones cannot.
    """
    chars = F.filter(F.split(hit, ""), lambda c: (c != "") & (c != "="))
    alphabet, size = F.lit(ENCODINGS[-1][2]), F.lit(float(len(ENCODINGS[-1][2])))
    folded = F.lit(False)
    for name, pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(hit.rlike(pattern), F.lit(letters)).otherwise(alphabet)
        size = F.when(hit.rlike(pattern), F.lit(float(len(letters)))).otherwise(size)
        folded = F.when(hit.rlike(pattern), F.lit(name == "hex")).otherwise(folded)
    logs = F.split(F.lit(",".join(f"{x:.6f}" for x in _text_log_probs())), ",").cast("array<double>")

    def tests(s: Column) -> Column:
        n, k, at = F.greatest(F.size(s["at"]), F.lit(2)).cast("double"), s["k"], s["at"]  # one letter and padding count as two
        # the sum of squared counts of equal values, from the lengths of equal stretches in sorted order
        squares = F.aggregate(
            F.sort_array(at),
            F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("sum")),
            lambda a, v: F.struct(
                v.alias("last"),
                F.when(v == a["last"], a["run"] + 1).otherwise(1).alias("run"),
                (a["sum"] + F.when(v == a["last"], 2 * a["run"] + 1).otherwise(1)).alias("sum"),
            ),
            lambda a: a["sum"],
        )
        chi = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        middle, mean, var = (k - 1) / 2, (k - 1) / 2, (k * k - 1) / 12
        pairs = F.aggregate(
            at,
            F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("runs"), F.lit(0.0).alias("high"), F.lit(0.0).alias("product")),
            lambda a, v: F.struct(
                v.alias("last"),
                (a["runs"] + F.when((a["last"] < 0) | ((v > middle) != (a["last"] > middle)), 1.0).otherwise(0.0)).alias("runs"),
                (a["high"] + F.when(v > middle, 1.0).otherwise(0.0)).alias("high"),
                (a["product"] + F.when(a["last"] < 0, 0.0).otherwise((v - mean) * (a["last"] - mean))).alias("product"),
            ),
        )
        return F.transform(
            F.array(F.struct(pairs.alias("p"), chi.alias("chi"), n.alias("n"))),
            lambda t: F.array_min(
                F.array(
                    _upper_tail(F.greatest(t["chi"], F.lit(0.0))),
                    2 * _upper_tail(F.abs(t["p"]["runs"] - (t["n"] + 1) / 2) / F.sqrt((t["n"] - 1) / 4)),
                    2 * _upper_tail(F.abs(t["p"]["product"]) / (var * F.sqrt(t["n"] - 1))),
                )
            )
            * 3,
        )[0]

    upper_hex = F.when(folded, F.lower(hit)).otherwise(hit)
    chars_at = F.transform(
        F.filter(F.split(upper_hex, ""), lambda c: (c != "") & (c != "=")), lambda c: F.instr(F.translate(alphabet, "+/", "-_"), F.translate(c, "+/", "-_")) - 1
    )
    ratio = F.aggregate(chars, F.lit(0.0), lambda a, c: a - F.log(size) - F.element_at(logs, F.instr(F.lit(_CHARS), c)))
    made = F.transform(F.array(F.struct(chars_at.alias("at"), size.alias("k"))), tests)[0]
    return F.struct(made.alias("random_p"), F.exp(-F.greatest(ratio, F.lit(0.0))).alias("text_p"))


def scan_secrets(docs: DataFrame, false_rate: float = 0.001, random_level: float = 0.001, with_row: bool = False) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with ``secrets``: kind, start, end.

    Kinds: ``assign`` (a value of 8 or more characters set to a name like password), ``access`` (cloud
    access key ids), ``hex`` (32 or more hexadecimal digits) and ``random``: other strings of 20 or more
    characters that pass for random in their inferred encoding at ``random_level`` and are told from
    ordinary text with false-discovery rate ``false_rate`` among a document's candidates
    (Benjamini-Hochberg). ``random`` leaves out strings without a letter and those that overlap another kind. Positions count code points, ends are exclusive, and
    secrets are in order of start, then kind. A null or empty text has none; repeated rows give
    repeated results. Other columns are ignored, unless ``with_row`` asks for the whole input row as
    ``row``. Nothing is shuffled.
    """
    rows = docs.select((F.struct("*") if with_row else F.lit(0)).alias("row"), "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,size:int,hit:string>>")
    find = lambda pattern, gate: F.when(text.rlike(gate), located(text, pattern)).otherwise(none)
    out = computed_once(
        rows,
        ["row", "doc_id"],
        assign=F.filter(find(ASSIGN, ASSIGN), lambda m: F.length(F.regexp_extract(m["hit"], ASSIGN, 2)) >= 8),
        access=F.filter(find(ACCESS, ACCESS), lambda m: m["size"] >= 16),
        hex=find(HEX, HEX),
        loose=F.filter(find(CANDIDATE, CANDIDATE), lambda m: m["hit"].rlike("[A-Za-z]")),
    )
    span = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("rank"), (m["start"] + m["size"]).alias("end"))
    fixed = F.concat(*[F.transform(name, span(i)) for i, name in enumerate(KINDS[:3])])
    judged = F.transform("loose", lambda m: F.struct(m["start"].alias("start"), m["size"].alias("size"), _evidence(m["hit"]).alias("p")))
    out = computed_once(out, ["row", "doc_id"], fixed=F.sort_array(fixed), judged=judged)

    # Benjamini-Hochberg: the largest p-value that is at most its rank times the rate over the number of candidates
    sorted_p = F.sort_array(F.transform("judged", lambda m: m["p"]["text_p"]))
    limits = F.transform(sorted_p, lambda p, i: F.when(p <= (i + 1) * false_rate / F.size(sorted_p), p))
    out = computed_once(out, ["row", "doc_id", "fixed", "judged"], cut=F.coalesce(F.array_max(limits), F.lit(-1.0)))
    good = F.filter("judged", lambda m: (m["p"]["text_p"] <= F.col("cut")) & (m["p"]["random_p"] >= random_level))
    free = F.filter(good, lambda m: ~F.exists("fixed", lambda f: (f["start"] < m["start"] + m["size"]) & (m["start"] < f["end"])))
    everything = F.sort_array(F.concat("fixed", F.transform(free, span(3))))
    names = F.array(*[F.lit(k) for k in KINDS])
    shaped = F.transform(everything, lambda s: F.struct(names[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return computed_once(out, ["row", "doc_id"] if with_row else ["doc_id"], secrets=shaped)


def secret_digest(scanned: DataFrame) -> DataFrame:
    """Counts per fixed kind, a checksum of the fixed spans, and all spans as text, per document."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def redacted(text: Column, secrets: Column, mark: str = "<secret>") -> Column:
    """``text`` with every span of ``secrets`` replaced by ``mark``; overlapping spans become one mark."""
    done = F.aggregate(
        secrets,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when((s["start"] < a["at"]), a["out"]).otherwise(F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).alias("out"),
        ),
    )
    return F.when(F.size(secrets) == 0, text).otherwise(F.transform(F.array(done), lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))[0])
