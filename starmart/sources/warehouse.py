"""Parquet tables for the star schema: create, drop, reset, read, checked append and replaced partitions.

A :class:`Warehouse` is a folder holding one folder per table. Every write goes to folders of its own, which
no reader looks at until the table's ``MANIFEST`` names them. That small file lists the live folders of each
partition and is replaced in one step, so a reader sees the table before or after a write, never between, and
a write that stops half-way changes nothing.

Appends first check the table's declared rules over the whole input in one aggregation and write only if all
hold. The fact is partitioned by ``play_date`` (UTC day of ``start_time``), songs and artists by a hash of
their id (``bucket``), so an upsert rewrites only what its batch touches. These columns are hidden on read.

A play whose title has several songs has a fact row for each. It can be stored once, with the list of its songs
and their number; reading the fact gives all its rows.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import utc_date
from starmart.operators.joins import lookup_in_place
from starmart.operators.quality import check_rules, rule_conditions
from starmart.schema import ALL_TABLES, BUCKET, BUCKETS, PLAY_DATE, SONG_LISTS, SONGPLAYS, TableSpec
from starmart.session import new_work_dir, shuffles_removed
from starmart.sources import files

log = logging.getLogger(__name__)

PARTITION_TYPES = {PLAY_DATE: T.DateType(), BUCKET: T.IntegerType()}
WRITE = "write"  # names the folder of one write inside a partition


def storage_schema(spec: TableSpec) -> T.StructType:
    """The declared columns, then the hidden ones and the storage partition columns."""
    hidden = [T.StructField(c.name, c.dtype, True) for c in spec.hidden]
    return T.StructType(spec.schema.fields + hidden + [T.StructField(p, PARTITION_TYPES[p], True) for p in spec.partition_by])


def bucket_of(key: str | Column) -> Column:
    """The storage bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def with_storage_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the storage columns of ``spec`` that ``df`` lacks: hidden ones as NULL, the day of a play, or the
    bucket of the table's key."""
    for c in spec.hidden:
        if c.name not in df.columns:
            df = df.withColumn(c.name, F.lit(None).cast(c.dtype))
    if PLAY_DATE in spec.partition_by and PLAY_DATE not in df.columns:
        df = df.withColumn(PLAY_DATE, utc_date("start_time"))
    if BUCKET in spec.partition_by and BUCKET not in df.columns:
        df = df.withColumn(BUCKET, bucket_of(spec.key[0]))
    return df


def row_count(spec: TableSpec) -> Column:
    """How many rows the stored rows of ``spec`` stand for, as an aggregate."""
    return F.coalesce(F.sum(F.coalesce("copies", F.lit(1))), F.lit(0)) if spec.name == SONGPLAYS.name else F.count(F.lit(1))


def clustered(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Gather the rows of a partition before a write, so that files stay few and a large one has many tasks.

    Fact rows are range-partitioned by day and time; buckets are rebalanced at run time by their size."""
    if PLAY_DATE in spec.partition_by:
        return df.repartitionByRange(PLAY_DATE, "start_time")
    return df.hint("rebalance", BUCKET) if BUCKET in spec.partition_by else df


def _entry(part: str, name: str) -> str:
    """Path of a write folder or file below the table's version; an unpartitioned table has one part, ''."""
    return f"{part}/{name}" if part else name


class Warehouse:
    """A folder of star-schema tables.

    Each table is a folder of versions with a ``CURRENT`` file naming the live one
    (``<root>/<table>/CURRENT`` -> ``<root>/<table>/v-<id>/``). Creating a table starts a new empty
    version; dropping one clears ``CURRENT``. A version is deleted only if this object created it in
    the same run; older versions are left in place, so dropping or resetting never removes data that
    another run wrote. A table has one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()
        self._current: dict[str, str] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> Warehouse:
        """A new, empty warehouse under the session's shared folder."""
        return cls(spark, new_work_dir(spark, name))

    def _pointer(self, name: str) -> str:
        return f"{self.root}/{name}/CURRENT"

    def _version(self, name: str) -> str:
        """Name of the live version folder of table ``name`` ('' when the table does not exist)."""
        if name not in self._current:
            marker = self._pointer(name)
            self._current[name] = files.read_marker(self.spark, marker).strip() if files.exists(self.spark, marker) else ""
        return self._current[name]

    def path(self, table: str | TableSpec) -> str:
        """The folder holding the live rows of ``table``."""
        name = table.name if isinstance(table, TableSpec) else table
        version = self._version(name)
        if not version:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        return f"{self.root}/{name}/{version}"

    def exists(self, spec: TableSpec) -> bool:
        return bool(self._version(spec.name))

    def create(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Create the tables that are missing; existing tables keep their rows."""
        for spec in specs:
            if self.exists(spec):
                continue
            version = f"v-{uuid.uuid4().hex[:12]}"
            # An empty folder is an empty table: reads always pass the declared schema.
            files.make_dirs(self.spark, f"{self.root}/{spec.name}/{version}")
            files.write_marker(self.spark, self._pointer(spec.name), version)
            self._current[spec.name] = version
            self._made.add(f"{spec.name}/{version}")
            log.info("created table %s", spec.name)

    def drop(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Drop tables; missing tables are ignored.

        A version this object created in the same run is deleted; an older one is only detached. The fact's song
        lists go with it.
        """
        specs = list(specs)
        for spec in [*specs, *([SONG_LISTS] if SONGPLAYS in specs else [])]:
            version = self._version(spec.name)
            if not version:
                continue
            files.write_marker(self.spark, self._pointer(spec.name), "")
            self._current[spec.name] = ""
            if f"{spec.name}/{version}" in self._made:
                files.remove_own(self.spark, f"{self.root}/{spec.name}/{version}")
                self._made.discard(f"{spec.name}/{version}")
            log.info("dropped table %s", spec.name)

    def reset(self) -> None:
        """Drop and recreate all seven tables, empty."""
        self.drop(ALL_TABLES)
        self.create(ALL_TABLES)

    def manifest(self, spec: TableSpec) -> dict:
        """``serial``, the number of writes so far, ``parts``, the live write folders of each partition, and
        ``replaced``, the folders of the partitions that the last write replaced."""
        marker = f"{self.path(spec)}/MANIFEST"
        return json.loads(files.read_marker(self.spark, marker)) if files.exists(self.spark, marker) else {"serial": 0, "parts": {}}

    def publish(self, spec: TableSpec, manifest: dict) -> None:
        """Make ``manifest`` the table's content, in one step. Doing so again changes nothing."""
        files.write_marker(self.spark, f"{self.path(spec)}/MANIFEST", json.dumps(manifest))

    def prepare(
        self, spec: TableSpec, rows: DataFrame, replace: Collection[str] = (), without: Collection[str] = (), *, in_order: bool = False
    ) -> dict:
        """Write ``rows`` without showing them, and return the manifest that does.

        ``rows`` has all storage columns. In that manifest they are the whole content of the partitions named in
        ``replace`` (such as ``bucket=3``), and are added to all others. It leaves out the files in ``without``.
        ``in_order`` says that the rows of a partition are in few tasks, as when read from its files; they are then
        written where they are."""
        before, root = self.manifest(spec), self.path(spec)
        folder = f"{WRITE}=w{uuid.uuid4().hex[:12]}"
        rows = (rows if in_order else clustered(rows, spec)).select(*storage_schema(spec).names)
        parts = {part: self._left(root, part, live, without) for part, live in before["parts"].items() if part not in replace}
        if spec.partition_by:
            with shuffles_removed(self.spark):
                rows.withColumn(WRITE, F.lit(folder.split("=")[1])).write.mode("append").option("compression", "zstd").partitionBy(*spec.partition_by, WRITE).parquet(root)
            found = [d.rstrip("/").rsplit("/", 1)[-1] for d in files.list_dirs(self.spark, root)]
            new = [part for part in found if files.exists(self.spark, f"{root}/{part}/{folder}")]
        else:
            with shuffles_removed(self.spark):
                rows.write.parquet(f"{root}/{folder}")
            new = [""]
        self._made |= {f"{spec.name}/{root.rsplit('/', 1)[-1]}/{_entry(part, folder)}" for part in new}
        return {"serial": before["serial"] + 1, "parts": parts | {part: [*parts.get(part, []), folder] for part in new}, "replaced": {part: before["parts"].get(part, []) for part in replace}}

    def _left(self, root: str, part: str, live: list[str], without: Collection[str]) -> list[str]:
        """The live folders and files of a partition without some files; a folder that loses one is listed by file."""
        out = []
        for name in live:
            entry = _entry(part, name)
            if entry in without:
                continue
            if any(f.startswith(f"{entry}/") for f in without):
                out += [f"{name}/{f}" for f in files.data_files(self.spark, f"{root}/{entry}") if f"{entry}/{f}" not in without]
            else:
                out.append(name)
        return out

    def remove_replaced(self, spec: TableSpec) -> int:
        """Delete files that this object wrote and the table no longer names. Returns how many folders and files.

        Readers that began before the last write still need them, so call this when none is left."""
        version = self.path(spec).rsplit("/", 1)[-1]
        live = {f"{spec.name}/{version}/{_entry(part, name)}" for part, names in self.manifest(spec)["parts"].items() for name in names}
        old = []
        for folder in [made for made in self._made if made.startswith(f"{spec.name}/{version}/") and made not in live]:
            if any(name.startswith(f"{folder}/") for name in live):
                old += [f"{folder}/{f}" for f in files.data_files(self.spark, f"{self.root}/{folder}") if f"{folder}/{f}" not in live]
            else:
                old.append(folder)
                self._made.discard(folder)
        for path in old:
            files.remove_own(self.spark, f"{self.root}/{path}")
        return len(old)

    def read(self, spec: TableSpec, *, keep_partitions: bool = False, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its partitions (such as ``play_date=2027-01-11``).

        ``keep_partitions`` keeps all storage columns, and the rows as they are stored."""
        live = self.manifest(spec)["parts"].items()
        df = self.read_files(spec, [_entry(p, name) for p, names in live if parts is None or p in parts for name in names])
        if keep_partitions:
            return df.select(*storage_schema(spec).names)
        return (self.with_songs(df) if spec.name == SONGPLAYS.name else df).select(*spec.names)

    def with_songs(self, stored: DataFrame) -> DataFrame:
        """All fact rows that the stored ones stand for."""
        if not self.exists(SONG_LISTS):
            return stored
        lists = self.read(SONG_LISTS).toDF("_list", "_place", "_song_id", "_artist_id")
        listed = F.col("_list").isNotNull()
        filled = {c: F.when(listed, F.col(f"_{c}")).otherwise(F.col(c)) for c in ("song_id", "artist_id")}
        if "songplay_id" in stored.columns:
            filled["songplay_id"] = F.col("songplay_id") + F.coalesce("_place", F.lit(0))
        return lookup_in_place(stored, lists, "song_list", "_list").withColumns(filled).drop(*lists.columns)

    def read_files(self, spec: TableSpec, names: Collection[str] | None = None) -> DataFrame:
        """The rows of some files or folders of a table, or of all live ones, with their file in ``_file``."""
        root, schema = self.path(spec), storage_schema(spec)
        if names is None:
            names = [_entry(p, name) for p, live in self.manifest(spec)["parts"].items() for name in live]
        if not names:
            return self.spark.createDataFrame([], schema).withColumn("_file", F.lit(None).cast("string"))
        df = self.spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{name}" for name in names])
        file = F.substring_index("_metadata.file_path", f"/{root.rsplit('/', 1)[-1]}/", -1)
        return df.select(*schema.names, file.alias("_file"))

    def append(
        self,
        spec: TableSpec,
        df: DataFrame,
        *,
        unit: str = "bytes",
        extra: Mapping[tuple[str, str], Column] | None = None,
        check: bool = True,
        cache: bool = True,
        by_position: bool = False,
        in_order: bool = False,
    ) -> int:
        """Check ``df`` against the declared rules of ``spec``, then append it. Returns rows appended.

        ``cache`` keeps a computed input between the two passes (check, write); pass False when the
        input is a plain scan or already checkpointed, where reading it twice is cheaper than keeping
        a copy. On a rule violation nothing is written.

        Columns match by name; ``by_position=True`` feeds the i-th column of ``df`` into the i-th
        declared column whatever its name (an ``INSERT INTO t SELECT ...`` without a column list).
        ``in_order`` is that of :meth:`prepare`.
        """
        if by_position:
            if len(df.columns) < len(spec.columns):
                raise ValueError(f"{spec.name}: {len(df.columns)} columns for {len(spec.columns)} declared")
            df = df.toDF(*spec.names, *df.columns[len(spec.columns):])
        df = with_storage_columns(df, spec)
        aux = [c for c in df.columns if c.startswith("_")]  # helper columns used only by ``extra`` rules
        rows = df.select(
            *[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns],
            *[F.col(c) for c in storage_schema(spec).names if c not in spec.names],
            *aux,
        )
        if cache:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = check_rules(rows, spec, unit=unit, extra=extra, also={"rows": row_count(spec)})[1]["rows"] if check else rows.agg(row_count(spec)).first()[0]
            self.publish(spec, self.prepare(spec, rows, in_order=in_order))
        finally:
            if cache:
                rows.unpersist()
        log.info("appended %d rows to %s", n, spec.name)
        return n

    def set_aside(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """The rows of ``df`` that keep the declared rules of ``spec``; the others go to its quarantine."""
        conds = [cond for (column, _), cond in rule_conditions(spec).items() if column in df.columns]
        if not conds:
            return df
        broken = reduce(or_, conds)
        bad = df.where(broken)
        bad = self.with_songs(bad).drop("song_list", "copies") if "song_list" in df.columns else bad
        bad.write.mode("append").parquet(f"{self.root}/_quarantine/{spec.name}")
        return df.where(~broken)

    def counts(self, specs: Iterable[TableSpec] = ALL_TABLES) -> DataFrame:
        """(table_name, n_rows) for each table, as one lazy DataFrame."""
        parts = [
            self.read(s, keep_partitions=True).agg(row_count(s).alias("n_rows")).select(F.lit(s.name).alias("table_name"), "n_rows")
            for s in specs
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def max_id(self, spec: TableSpec = SONGPLAYS, id_col: str = "songplay_id") -> int:
        """Greatest surrogate id in the table, or -1 when it is empty (scans the id column)."""
        v = self.read(spec).agg(F.max(id_col)).first()[0]
        return -1 if v is None else int(v)

    def reserve_ids(self, n: int, spec: TableSpec = SONGPLAYS, id_col: str = "songplay_id") -> int:
        """Reserve ``n`` new surrogate ids and return the first.

        The next free id is kept in ``<table>/NEXT_ID`` and advanced *before* the rows are written,
        so an interrupted write can leave a gap but never reuse an id. Without that file (a table
        written by other means) the id column is scanned once.
        """
        marker = f"{self.root}/{spec.name}/NEXT_ID"
        text = files.read_marker(self.spark, marker).strip() if files.exists(self.spark, marker) else ""
        base = int(text) if text else self.max_id(spec, id_col) + 1
        files.write_marker(self.spark, marker, str(base + n))
        return base
