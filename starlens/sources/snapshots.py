"""Sets of tables that change together: versions in a folder, each complete or not there at all.

A version's tables are written to folders that no other version uses. One small
file then names them all, and only with that file does the version exist. Readers
therefore never see half-written tables or tables of two runs, a publication that
stops leaves the last version as it was, and versions outlive the session, since
nothing depends on its catalog.

A table may consist of several parts, so that a version can take over what an
earlier one wrote and only add to it.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from hashlib import sha256
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.sources.sinks import DEFAULT_FORMAT, ensure_namespace, table_location

_RECORD = "version long, note string, name string, schema string, format string, paths array<string>, attempt string"

#: Parts of a table after which the next version writes it anew.
MOST_PARTS = 100


@dataclass
class Version:
    """One complete version: its number, the note it was published with, and its tables."""

    number: int
    note: str
    attempt: str
    tables: dict = field(default_factory=dict)


class Snapshots:
    """The versions of a set of tables, kept in ``folder``. One publication at a time may be under way.

    ``seen`` is a version known to be there, from which the search for the latest one may start.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = DEFAULT_FORMAT, seen: Version | None = None):
        self.spark, self.folder, self.fmt, self.seen = spark, folder.rstrip("/"), fmt, seen

    @classmethod
    def in_namespace(cls, spark: SparkSession, namespace: str, name: str) -> "Snapshots":
        """Those kept as ``name`` beside the tables of a namespace."""
        ensure_namespace(spark, namespace)
        location = table_location(spark, namespace, name)
        if location is None:
            raise ValueError(f"the catalog gives no location for the namespace {namespace!r}")
        return cls(spark, location)

    def _records(self, found: Callable[[DataFrame], DataFrame], number: int | None = None) -> list[Row]:
        """What ``found`` makes of the records of all versions, or of one: only that one's files are opened."""
        records = self.spark.read.schema(_RECORD).option("recursiveFileLookup", True)
        one = "" if number is None else f"/{number:08d}-*"
        try:
            return found(records.json(f"{self.folder}/versions{one}")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def versions(self, number: int | None = None) -> list[Version]:
        """All complete versions, the latest last, or only the one with that number."""
        found: dict[int, Version] = {}
        # Of two attempts at one number the smaller counts, for every reader alike.
        for row in sorted(self._records(lambda records: records, number), key=lambda row: (row["version"], row["attempt"])):
            version = found.setdefault(row["version"], Version(row["version"], row["note"], row["attempt"]))
            if version.attempt == row["attempt"]:
                version.tables[row["name"]] = row
        return list(found.values())

    def latest(self, note: str | None = None) -> Version | None:
        """The latest complete version, or the latest with that note.

        Numbers follow each other, so from a version seen before only later ones are looked for.
        """
        if note is not None:
            return self._newest(lambda records: records.groupBy("version").agg(
                F.min_by("note", "attempt").alias("note")).where(F.col("note") == note))
        if self.seen is None:
            self.seen = self._newest(lambda records: records)
        while self.seen and (later := self.versions(self.seen.number + 1)):
            self.seen = later[0]
        return self.seen

    def _newest(self, chosen: Callable[[DataFrame], DataFrame]) -> Version | None:
        for row in self._records(lambda records: chosen(records).agg(F.max("version").alias("number"))):
            if row["number"] is not None:
                return self.versions(row["number"])[0]
        return None

    def read(self, table: str, version: Version | int | None = None) -> DataFrame:
        """A table as it is in the given version, the latest complete one unless told otherwise."""
        if not isinstance(version, Version):
            version = self.latest() if version is None else next(iter(self.versions(version)))
        held = version.tables[table]
        return self._load(held["schema"], held["format"], held["paths"])

    def _load(self, schema: str, fmt: str, paths: list[str]) -> DataFrame:
        return self.spark.read.format(fmt).schema(T.StructType.fromJson(json.loads(schema))).load(paths)

    def begin(self, note: str = "") -> "Publication":
        """Start the next version."""
        return Publication(self, note)


class Publication:
    """A version being written. It becomes visible with ``commit``, all tables at once."""

    def __init__(self, snapshots: Snapshots, note: str):
        self.snapshots, self.note, self.attempt = snapshots, note, uuid4().hex
        self.tables: dict[str, tuple] = {}

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as ``table``, or as a further part of it, and read the written rows back."""
        path = f"{self.snapshots.folder}/data/{self.attempt}/{table}-{len(self.tables.get(table, ((), ()))[1])}"
        df.write.format(self.snapshots.fmt).save(path)
        _, paths = self.tables.get(table, (None, []))
        self.tables[table] = df.schema.json(), [*paths, path]
        return self.snapshots._load(df.schema.json(), self.snapshots.fmt, [path])

    def carry(self, version: Version, *tables: str) -> None:
        """Take over tables of an earlier version, without copying them unless they have very many parts."""
        for table in tables:
            held = version.tables[table]
            if len(held["paths"]) < MOST_PARTS:
                self.tables[table] = held["schema"], list(held["paths"])
            else:
                self.write(self.snapshots.read(table, version), table)

    def commit(self) -> Version:
        """Make the version visible."""
        last = self.snapshots.latest()
        number = last.number + 1 if last else 1
        rows = [{"version": number, "note": self.note, "name": name, "schema": schema, "format": self.snapshots.fmt,
                 "paths": paths, "attempt": self.attempt} for name, (schema, paths) in self.tables.items()]
        records = F.inline(F.from_json(F.lit(json.dumps(rows)), T.ArrayType(T.StructType.fromDDL(_RECORD))))
        # One task writes one file, which appears under its name when it is complete.
        self.snapshots.spark.range(0, 1, 1, 1).select(records).write.json(
            f"{self.snapshots.folder}/versions/{number:08d}-{self.attempt}")
        found = self.snapshots.versions(number)[0]
        if found.attempt != self.attempt:
            raise RuntimeError(f"version {number} was published by another run at the same time")
        return found


def fingerprint(df: DataFrame) -> str:
    """A digest of the rows of ``df``, the same in any order; repeated rows count.

    Two sums of independent 64-bit hashes, the number of rows and the schema go
    into it. One pass over the data and one row to the driver.
    """
    columns = [F.to_json(F.col(f"`{f.name}`")) if isinstance(f.dataType, (T.MapType, T.VariantType)) else F.col(f"`{f.name}`")
               for f in df.schema.fields]
    # Which columns are NULL is hashed too, as the hash function passes over NULLs.
    missing = F.concat(F.lit(""), *[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), missing, *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    row = df.agg(F.count(F.lit(1)), *sums).first()
    return sha256(f"{df.schema.json()} {[str(value) for value in row]}".encode()).hexdigest()
