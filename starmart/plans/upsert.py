"""Keeping tables current: append to the fact, and replace whole key groups in one commit.

An upsert replaces whole key groups: every stored row whose key occurs in the batch is deleted and the whole
batch is inserted, repeats kept. The fact's key is (session_id, start_time); ``user_id`` is not part of it.
Parquet files cannot be updated in place, so only the partitions that the batch touches are rewritten:

1. **Prepare.** Check the batch before touching the table. Read the touched partitions, take out the batch's
   keys, add the batch and write the result to new folders, which no reader looks at. The manifest that
   will name them is then kept in a ``NEXT`` file.
2. **Publish.** Replace the table's manifest with it, in one step.

Wherever this stops, readers see all of the old table or all of the new one. The next run first publishes a
prepared change if the table has not changed since. The steps assume a single writer per table.
"""

from __future__ import annotations

import json
import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.identity import assign_identity, stable_copy
from starmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_in_place, lookup_join
from starmart.operators.quality import check_rules
from starmart.functions.calendar import utc_date
from starmart.plans.star import ROWS_PER_TASK, latest_events, named_plays, titled_songs
from starmart.schema import BUCKET, CURRENT_USERS, PLAY_DATE, SONG_LISTS, SONGPLAYS, TableSpec
from starmart.sources import files
from starmart.sources.warehouse import Warehouse, row_count, storage_schema, with_storage_columns

log = logging.getLogger(__name__)

KEY = ["session_id", "start_time"]


def delete_matching(target: DataFrame, batch_keys: DataFrame, keys: list[str] = KEY, *, broadcast: bool = False) -> DataFrame:
    """The rows of ``target`` whose key tuple occurs in no row of ``batch_keys`` (NULLs never match)."""
    k = batch_keys.select(*keys).distinct()
    return target.join(F.broadcast(k) if broadcast else k, keys, "left_anti")


def songs_by_title(wh: Warehouse, songs: DataFrame) -> DataFrame:
    """One row per title of ``songs`` (``_title``, ``_song_id``, ``_artist_id``; repeats count).

    A title with one song has it in ``song_id`` and ``artist_id``. The songs of the others are stored as lists, and
    ``song_list`` and ``copies`` name a title's list and its length."""
    place = F.row_number().over(Window.partitionBy("_title").orderBy("_song_id", "_artist_id")) - 1
    songs = stable_copy(songs.withColumn("place", place))
    titles = songs.groupBy("_title").agg(F.count(F.lit(1)).cast("int").alias("copies"), F.max("_song_id").alias("song_id"), F.max("_artist_id").alias("artist_id"))
    wh.create([SONG_LISTS])
    reserve = lambda n: wh.reserve_ids(n, SONG_LISTS, "song_list")
    lists = stable_copy(assign_identity(titles.where("copies > 1").select("_title", "copies"), reserve, "song_list"))
    listed = songs.join(lists.withColumnRenamed("_title", "_of"), F.col("_title") == F.col("_of"))
    wh.append(SONG_LISTS, listed.select("song_list", "place", F.col("_song_id").alias("song_id"), F.col("_artist_id").alias("artist_id")))
    return stable_copy(titles.where("copies = 1").unionByName(lists, allowMissingColumns=True))


def stored_rows(wh: Warehouse, events: DataFrame, songs: DataFrame, *, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The fact rows of ``events`` as the fact stores them: one per play, with its song or the list of its songs.

    Common titles have ever more songs as a catalogue grows; what is stored and moved grows with the plays only.
    The rows are in order of time, for ``append_fact`` and ``upsert_fact`` with ``in_order``."""
    p = named_plays(events)
    played = p.where("song is not null").select("song").distinct()
    found = songs_by_title(wh, titled_songs(songs).join(played, F.col("_title") == F.col("song"), "left_semi"))
    tasks = max(wh.spark.sparkContext.defaultParallelism, math.ceil(p.count() / ROWS_PER_TASK))
    by_time = p.withColumn(PLAY_DATE, utc_date("start_time")).repartitionByRange(tasks, "start_time").sortWithinPartitions(PLAY_DATE, "song")
    rows = lookup_in_place(stable_copy(by_time), found, "song", "_title", max_broadcast_rows=max_broadcast_rows)
    return rows.withColumn("open_title", F.when(F.col("_title").isNull(), F.col("song"))).drop("song", "_title")


def number_batch(wh: Warehouse, rows: DataFrame, *, in_order: bool = False) -> DataFrame:
    """Batch fact rows with new ids above every id the fact has used, plus its storage columns.

    The batch is checkpointed first, unless it is ``in_order``, so its row count and its ids stay fixed; the id
    range is reserved in the warehouse before anything is written.
    """
    numbered = assign_identity(rows, wh.reserve_ids, "songplay_id", stable=in_order, width="copies" if "copies" in rows.columns else None)
    return with_storage_columns(numbered, SONGPLAYS).select(*storage_schema(SONGPLAYS).names)


def append_fact(wh: Warehouse, rows: DataFrame, *, in_order: bool = False) -> int:
    """Append fact rows without deleting anything; new ids continue above the current maximum.

    ``in_order`` is for rows that ``fact_rows`` made with it. An interrupted upsert is finished first, as it
    could not be published after this."""
    resume_pending(wh)
    return wh.append(SONGPLAYS, number_batch(wh, rows, in_order=in_order), cache=False, in_order=in_order)


def rows_kept(old: DataFrame, batch: DataFrame, keys: list[str], n: int, max_broadcast_rows: int) -> DataFrame:
    """The rows of ``old`` whose key is not in ``batch`` (``n`` rows); no key is NULL.

    A batch with many keys often replaces nearly all rows, as a full load does. The keys that stay are then few,
    and are broadcast instead, so that the old rows are not shuffled."""
    if n <= max_broadcast_rows:
        return delete_matching(old, batch, keys, broadcast=True)
    gone = stable_copy(batch.select(*keys).distinct())
    if gone.count() <= max_broadcast_rows:
        return old.join(F.broadcast(gone), keys, "left_anti")
    stay = stable_copy(old.select(*keys).distinct().join(gone, keys, "left_anti"))
    return old.join(F.broadcast(stay) if stay.count() <= max_broadcast_rows else stay, keys, "left_semi")


def prepare_replacement(
    wh: Warehouse,
    spec: TableSpec,
    batch: DataFrame,
    keys: list[str],
    *,
    in_order: bool = False,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> tuple[dict, int] | None:
    """Step 1 for a batch that is stored or checkpointed: the next manifest and the batch's row count.

    None if the batch is empty."""
    (by,) = spec.partition_by
    # one pass checks the rules, counts the rows and lists the touched partitions
    n, seen = check_rules(batch, spec, also={"parts": F.collect_set(F.col(by).cast("string")), "rows": row_count(spec)})
    if n == 0:
        log.info("empty batch; %s is unchanged", spec.name)
        return None
    parts = {f"{by}={value}" for value in seen["parts"]}
    old = wh.read(spec, keep_partitions=True, parts=parts)
    kept = rows_kept(old, batch, keys, n, max_broadcast_rows).select(*old.columns)
    manifest = wh.prepare(spec, kept.unionByName(batch.select(*kept.columns)), replace=parts, in_order=in_order)
    files.write_marker(wh.spark, f"{wh.path(spec)}/NEXT", json.dumps(manifest))
    log.info("prepared %d rows over %d partitions of %s", seen["rows"], len(parts), spec.name)
    return manifest, seen["rows"]


def prepare_upsert(
    wh: Warehouse, rows: DataFrame, *, in_order: bool = False, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> tuple[dict, int] | None:
    """Step 1 for fact rows without ids."""
    batch = number_batch(wh, rows, in_order=in_order)
    return prepare_replacement(wh, SONGPLAYS, batch, KEY, in_order=in_order, max_broadcast_rows=max_broadcast_rows)


def pending(wh: Warehouse, spec: TableSpec = SONGPLAYS) -> dict | None:
    """The manifest of a change that was prepared for the table as it is now, but not published."""
    marker = f"{wh.path(spec)}/NEXT"
    manifest = json.loads(files.read_marker(wh.spark, marker)) if files.exists(wh.spark, marker) else None
    return manifest if manifest and manifest["serial"] == wh.manifest(spec)["serial"] + 1 else None


def resume_pending(wh: Warehouse, spec: TableSpec = SONGPLAYS) -> bool:
    """Publish a change that an interrupted run prepared. Returns whether there was one."""
    manifest = pending(wh, spec)
    if manifest:
        log.info("publishing the prepared change of %s", spec.name)
        wh.publish(spec, manifest)
    return manifest is not None


def upsert_fact(wh: Warehouse, rows: DataFrame, *, in_order: bool = False, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> int:
    """Upsert fact rows by (session_id, start_time), in one commit. Returns the batch row count."""
    resume_pending(wh)
    prepared = prepare_upsert(wh, rows, in_order=in_order, max_broadcast_rows=max_broadcast_rows)
    if prepared is None:
        return 0
    wh.publish(SONGPLAYS, prepared[0])
    return prepared[1]


def withdraw_file(wh: Warehouse, source_file: str) -> int:
    """Take a file of the last upsert back out of the fact, in one commit. Returns how many of its rows go.

    Rows that the upsert replaced come back with their ids, unless another file of the batch delivered the same
    (session_id, start_time). All other rows of these days stay as they are. Doing so again changes nothing.
    Further files of the same upsert can follow; once the table has changed otherwise, or replaced files were
    removed, this raises ``ValueError``."""
    resume_pending(wh)
    manifest = wh.manifest(SONGPLAYS)
    of_file = F.col("source_file").eqNullSafe(source_file)
    gone = wh.read(SONGPLAYS, keep_partitions=True).where(of_file).select("play_date", "copies", *KEY)
    days = {f"play_date={r[0]}": r[1] for r in gone.groupBy(F.col("play_date").cast("string")).agg(row_count(SONGPLAYS)).collect()}  # one row per day at most
    if not days:
        return 0
    replaced = manifest.get("replaced", {})
    before = [f"{day}/{folder}" for day in days for folder in replaced.get(day, [])]
    if not set(days) <= set(replaced) or not all(files.exists(wh.spark, f"{wh.path(SONGPLAYS)}/{name}") for name in before):
        raise ValueError(f"{source_file} did not come with the last upsert, or what that replaced is gone")
    old = wh.read_files(SONGPLAYS, before).drop("_file")
    if not old.where(of_file).isEmpty():
        raise ValueError(f"{source_file} was already in the fact before the last upsert")
    now = wh.read(SONGPLAYS, keep_partitions=True, parts=set(days))
    kept = now.where(~of_file)
    # only keys of the file's plays are compared, so that the other rows of these days are not shuffled
    few = sum(days.values()) <= DEFAULT_MAX_BROADCAST_ROWS
    sent = lambda keys: F.broadcast(keys) if few else keys
    gone = stable_copy(gone.select(*KEY).distinct())
    again = kept.select(*KEY).join(sent(gone), KEY, "left_semi").distinct()
    back = old.join(sent(gone.join(again, KEY, "left_anti")), KEY, "left_semi")
    after = wh.prepare(SONGPLAYS, kept.unionByName(back.select(*kept.columns)), replace=set(days), in_order=True)
    wh.publish(SONGPLAYS, after | {"replaced": replaced})
    return sum(days.values())


def upsert_by_key(wh: Warehouse, spec: TableSpec, rows: DataFrame, *, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> int:
    """Upsert the rows of a table stored in buckets by its key, in one commit. Returns the batch row count.

    Only the buckets of the batch's keys are read and rewritten."""
    resume_pending(wh, spec)
    batch = stable_copy(with_storage_columns(rows.select(*spec.names), spec))
    prepared = prepare_replacement(wh, spec, batch, list(spec.key), max_broadcast_rows=max_broadcast_rows)
    if prepared is None:
        return 0
    wh.publish(spec, prepared[0])
    return prepared[1]


def upsert_users(wh: Warehouse, events: DataFrame) -> int:
    """Keep one row per user, as in their latest event. Returns how many users take their row from ``events``.

    Each stored row knows the place of its event, so this reads only the new events and the buckets of their
    users. An event that came late changes nothing; a new one replaces a stored one of the same place."""
    resume_pending(wh, CURRENT_USERS)
    latest = stable_copy(with_storage_columns(latest_events(events), CURRENT_USERS))
    parts = {f"{BUCKET}={r[0]}" for r in latest.select(BUCKET).distinct().collect()}
    place = F.struct(*[c.name for c in CURRENT_USERS.hidden])
    stored = wh.read(CURRENT_USERS, keep_partitions=True, parts=parts).select(F.col("user_id").alias("_user"), place.alias("_place"))
    newer = latest.join(stored, F.col("user_id") == F.col("_user"), "left").where(F.col("_user").isNull() | (place >= F.col("_place")))
    prepared = prepare_replacement(wh, CURRENT_USERS, stable_copy(newer.drop("_user", "_place")), ["user_id"])
    if prepared is None:
        return 0
    wh.publish(CURRENT_USERS, prepared[0])
    return prepared[1]


def attach_songs(wh: Warehouse, songs: DataFrame) -> int:
    """Give stored plays whose title the catalogue lacked the song and artist of new staged song rows.

    A play gets one row per new song row with its exact title; the first keeps the play's id. All other rows
    stay as they are, and days without such plays are not rewritten. Returns the number of days rewritten.
    """
    resume_pending(wh)
    same_title = Window.partitionBy("_title").orderBy("_song_id", "_artist_id")
    new = stable_copy(titled_songs(songs).withColumn("_copy", F.row_number().over(same_title)))
    waiting = wh.read(SONGPLAYS, keep_partitions=True).where("open_title is not null").select("open_title", "play_date").distinct()
    days = lookup_join(waiting, new.where("_copy = 1"), "open_title", "_title", "left_semi").select(F.col("play_date").cast("string")).distinct()
    parts = {f"play_date={r[0]}" for r in days.collect()}  # one row per day at most
    if not parts:
        return 0
    stored = wh.read(SONGPLAYS, keep_partitions=True, parts=parts)
    plays = lookup_join(stored, new.where("_copy = 1"), "open_title", "_title")
    found = F.col("_title").isNotNull()
    filled = {c: F.when(found, F.col(f"_{c}")).otherwise(F.col(c)) for c in ("song_id", "artist_id")}
    plays = plays.withColumns(filled | {"open_title": F.when(~found, F.col("open_title"))})
    columns = storage_schema(SONGPLAYS).names
    # a play's further songs are one more stored row
    further = songs_by_title(wh, new.where("_copy > 1").drop("_copy"))
    taken = [c for c in columns if c not in ("songplay_id", "open_title", *further.columns)]
    more = lookup_join(stored.select("open_title", *taken), further, "open_title", "_title", "inner")
    more = assign_identity(more.withColumn("open_title", F.lit(None).cast("string")), wh.reserve_ids, "songplay_id", width="copies")
    rows = plays.select(*columns).unionByName(more.select(*columns))
    wh.publish(SONGPLAYS, wh.prepare(SONGPLAYS, rows, replace=parts, in_order=True))
    return len(parts)
