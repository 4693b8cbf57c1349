"""Suggest catalogue titles for played titles that the exact lookup misses.

Titles are compared by their sets of three consecutive characters. Two sets that are similar enough share one
of their first few pieces in any common order, so titles meet by these only; with the rarest first, few do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.identity import stable_copy
from starmart.operators.joins import lookup_join
from starmart.plans.catalogue import unmatched
from starmart.sources.tables import EVENT_LOG, SONG_RECORDS, read_table

SIMILAR = 60  # percent
SIZE_STEP = 1.2  # sets whose sizes differ by less are in one class of size


def compared_form(title: str | Column) -> Column:
    """A title in lower case without outer spaces, set between two spaces on each side."""
    return F.concat(F.lit("  "), F.trim(F.lower(title)), F.lit("  "))


def pieces(form: str | Column) -> Column:
    """The distinct runs of three characters."""
    form = F.col(form) if isinstance(form, str) else form
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(form) - 2), lambda i: F.substring(form, i, F.lit(3))))


def rarest_first(forms: DataFrame) -> DataFrame:
    """(form, pieces) of distinct ``forms``, the pieces that fewest forms have first."""
    each = forms.select("form", F.explode(pieces("form")).alias("piece"))
    counts = each.groupBy(F.col("piece").alias("_piece")).agg(F.count(F.lit(1)).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "piece")))
    return lookup_join(each, counts, "piece", "_piece", "inner").groupBy("form").agg(F.transform(ordered, lambda x: x["piece"]).alias("pieces"))


def possible_pairs(wanted: DataFrame, known: DataFrame, ordered: DataFrame, percent: int) -> DataFrame:
    """(wanted, known) of all pairs that can be similar, told by their sizes, first pieces and parities.

    Sets meet by a first piece and the known one's class of size, so a common piece has many short lists. Each
    set has a bit per cell that tells whether it has an odd number of pieces there. Every bit that two sets do
    not share is a piece that only one of them has, so most pairs are told apart without their pieces."""
    size = F.size("pieces")
    odd = "aggregate(pieces, 0L, (bits, x) -> bits ^ if(xxhash64(x) & 3 = {}, shiftleft(1L, cast(shiftright(xxhash64(x), 2) & 63 as int)), 0L))"
    first = F.slice("pieces", 1, size - F.ceil(size * percent / 100).cast("int") + 1)
    marked = ordered.select("form", size.alias("size"), first.alias("first"), *[F.expr(odd.format(i)).alias(f"odd{i}") for i in range(4)])
    side = lambda forms, name: forms.join(marked, "form").select(
        F.col("form").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in marked.columns if c not in ("form", "first")], F.posexplode("first").alias(f"{name}_at", f"{name}_piece")
    )
    size_class = lambda n: F.floor(F.log(n) / math.log(SIZE_STEP)).cast("int")
    a, b = side(wanted, "wanted"), side(known, "known")
    low, high = F.ceil(F.col("wanted_size") * percent / 100), F.floor(F.col("wanted_size") * 100 / percent)
    a = a.withColumn("wanted_class", F.explode(F.sequence(size_class(low), size_class(high))))
    b = b.withColumn("known_class", size_class(F.col("known_size")))
    # the first piece that two sets share has all others behind it
    rest = F.least(F.col("wanted_size") - F.col("wanted_at"), F.col("known_size") - F.col("known_at"))
    both = F.col("wanted_size") + F.col("known_size")
    apart = sum((F.bit_count(F.col(f"wanted_odd{i}").bitwiseXOR(F.col(f"known_odd{i}"))) for i in range(4)), F.lit(0))
    near = ((100 + percent) * rest >= percent * both) & ((100 + percent) * apart <= (100 - percent) * both)
    met = (F.col("wanted_piece") == F.col("known_piece")) & (F.col("wanted_class") == F.col("known_class"))
    return a.join(b, met & near).select("wanted", "known").distinct()


def similar_forms(wanted: DataFrame, known: DataFrame, percent: int = SIMILAR) -> DataFrame:
    """(wanted, known, similarity) of all pairs whose shared pieces are ``percent`` percent of all theirs or more.

    Both inputs have distinct values in ``form``."""
    ordered = stable_copy(rarest_first(wanted.union(known).distinct()))
    pairs = possible_pairs(wanted, known, ordered, percent)
    for name in ("wanted", "known"):
        pairs = pairs.join(ordered.select(F.col("form").alias(name), F.col("pieces").alias(f"{name}_pieces")), name)
    shared = F.size(F.array_intersect("wanted_pieces", "known_pieces"))
    every = F.size("wanted_pieces") + F.size("known_pieces") - shared
    return pairs.where(100 * shared >= percent * every).select("wanted", "known", (shared / every).alias("similarity"))


def suggest_titles(missed: DataFrame, titles: DataFrame) -> DataFrame:
    """(song, title, similarity, plays) for ``missed`` (song, plays) and distinct catalogue ``titles`` (title)."""
    songs = stable_copy(missed.where("song is not null").select("song", "plays", compared_form("song").alias("wanted")))
    titles = stable_copy(titles.select("title", compared_form("title").alias("known")))
    form = lambda table, name: table.select(F.col(name).alias("form")).distinct()
    found = similar_forms(form(songs, "wanted"), form(titles, "known"))
    return found.join(songs, "wanted").join(titles, "known").select("song", "title", "similarity", "plays")


def suggest_song_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    songs = read_table(spark, source_dir, SONG_RECORDS)
    titles = songs.where("title is not null").select("title").distinct()
    return suggest_titles(unmatched(read_table(spark, source_dir, EVENT_LOG), songs), titles)


# Equivalent DuckDB SQL: every missed title against every catalogue title.
SUGGEST_SONG_MATCHES_SQL = """
WITH p AS (SELECT DISTINCT ON (session_id, item_in_session) song FROM event_log WHERE page = 'NextSong'),
m AS (SELECT song, count(*) AS plays FROM p WHERE song IS NOT NULL AND song NOT IN (SELECT title FROM song_records WHERE title IS NOT NULL) GROUP BY song),
t AS (SELECT DISTINCT title FROM song_records WHERE title IS NOT NULL),
a AS (SELECT *, '  ' || trim(lower(song), ' ') || '  ' AS f FROM m),
b AS (SELECT *, '  ' || trim(lower(title), ' ') || '  ' AS f FROM t),
x AS (SELECT song, plays, list_distinct([substr(f, i, 3) FOR i IN range(1, length(f) - 1)]) AS s FROM a),
y AS (SELECT title, list_distinct([substr(f, i, 3) FOR i IN range(1, length(f) - 1)]) AS s FROM b),
z AS (SELECT song, title, plays, len(list_intersect(x.s, y.s)) AS n, len(x.s) + len(y.s) AS total FROM x, y
      WHERE 10 * least(len(x.s), len(y.s)) >= 6 * greatest(len(x.s), len(y.s)))
SELECT song, title, n / (total - n) AS similarity, plays FROM z WHERE 10 * n >= 6 * (total - n)
"""
