"""A versioned table store in a shared folder.

Jobs that write (loading the database, ingesting orders and lines, purging,
refreshing the sales snapshot, registering people) never overwrite or delete a
table in place.  Each commit writes its tables to fresh version folders and
then appends one record per table to the store's commit log.  A reader sees a
table only through the log, so a job that dies half-way leaves the previous
version visible and a half-written folder that nobody reads.  Nothing is ever
removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("label", T.StringType(), True),
    T.StructField("mode", T.StringType(), False),
])


class TableStore:
    """Versioned Parquet tables under ``root``, committed through a log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._cached: list | None = None

    # -- commit log -----------------------------------------------------
    def _entries(self) -> list:
        """Every commit record, oldest first.

        A store has one writer at a time; this object reads the log once and
        then keeps it current with its own commits."""
        if self._cached is None:
            self._cached = self._read_log()
        return self._cached

    def _read_log(self) -> list:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted(log.collect(), key=lambda r: (r.version, r.table_name))

    def history(self) -> list[tuple[int, str, str, str | None]]:
        """All commit records (version, table, path, label), oldest first."""
        return [(r.version, r.table_name, r.path, r.label) for r in self._entries()]

    def latest(self, name: str | None = None) -> tuple[int, str | None] | None:
        """The newest (version, label) holding ``name``, or of any table."""
        rows = [r for r in self._entries() if name is None or r.table_name == name]
        return (rows[-1].version, rows[-1].label) if rows else None

    def has(self, name: str) -> bool:
        return self.latest(name) is not None

    # -- reads and writes -----------------------------------------------
    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read the newest committed state of ``name`` (or as of a version).

        The state is the last full version of the table plus every part
        appended after it."""
        entries = [r for r in self._entries() if r.table_name == name
                   and (version is None or r.version <= version)]
        if not entries:
            raise KeyError(f"no table {name!r} in {self.root}")
        last_full = max((i for i, e in enumerate(entries) if e.mode == "replace"), default=0)
        return self.spark.read.parquet(*[e.path for e in entries[last_full:]])

    def parts(self, name: str) -> int:
        """How many folders the current state of ``name`` is read from."""
        entries = [r for r in self._entries() if r.table_name == name]
        full = max((i for i, e in enumerate(entries) if e.mode == "replace"), default=0)
        return len(entries) - full

    def compact(self, name: str, label: str | None = None) -> int:
        """Rewrite the current state of ``name`` as one new full version, so
        later reads list one folder instead of many appended parts.  The old
        folders stay in place."""
        return self.commit({name: self.read(name)}, label=label)

    def adopt(self, paths: dict[str, str], label: str | None = None) -> int:
        """Make existing tables (folders or files that are never changed) the
        starting version of tables in this store, without copying them."""
        return self._log_commit([(name, path, "replace") for name, path in paths.items()],
                                label)

    def _next_version(self) -> int:
        latest = self.latest()
        return 1 if latest is None else latest[0] + 1

    def _log_commit(self, records: list[tuple[str, str, str]], label: str | None,
                    version: int | None = None) -> int:
        version = version or self._next_version()
        rows = [(version, name, path, label, mode) for name, path, mode in records]
        (self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_path))
        if self._cached is not None:
            self._cached = sorted(self._cached + [T.Row(**dict(zip(_LOG_SCHEMA.fieldNames(), r)))
                                                  for r in rows],
                                  key=lambda r: (r.version, r.table_name))
        return version

    def commit(self, tables: dict[str, DataFrame], label: str | None = None,
               append: tuple[str, ...] = ()) -> int:
        """Write ``tables`` as one new version and make them visible together.

        Tables named in ``append`` are added as a new part of the table;
        the others replace it."""
        version = self._next_version()
        token = uuid.uuid4().hex[:8]
        records = []
        for name, df in tables.items():
            path = f"{self.root}/{name}/v{version:08d}-{token}"
            df.write.mode("errorifexists").parquet(path)
            records.append((name, path, "append" if name in append else "replace"))
        return self._log_commit(records, label, version)
