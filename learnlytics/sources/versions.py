"""Stored tables that change part by part, and from one version to the next in one step.

The rows of a table are dealt into parts by ranges of its key. A run writes the
parts that change into a folder of its own and then adds a small version file,
which lists the folder, the number of rows and a digest of every part. The
version file appears by a rename, so a reader sees the old table or the new
one, and a run that breaks off before it has changed nothing. Folders that
readers of an older version may still use are left in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Keys in one part, unless the caller says otherwise. A stored table must keep its value.
KEYS_PER_PART = 10_000_000

VERSIONS = "_versions"


@dataclass(frozen=True)
class Part:
    folder: str
    rows: int
    digest: str
    made_from: str | None = None  # the folder that a derived part was computed from
    size: int = 0  # bytes, where parts are merged by size


def part_of(key: str, width: int | None = None) -> Column:
    """Number of the part that a row belongs to; rows without a key are in part -1."""
    return F.coalesce(F.floor(F.col(key) / (width or KEYS_PER_PART)), F.lit(-1)).cast("bigint").alias("part")


def row_digests(columns: Iterable[str]) -> list[Column]:
    """Two 64-bit hashes of a whole row. Hashing skips nulls, so their places are hashed too."""
    columns = list(columns)
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)]


def part_digests(rows: DataFrame) -> dict[int, tuple[int, str]]:
    """Number of rows and a digest of each part, whatever the order of its rows. One small row per part is collected."""
    columns = sorted(c for c in rows.columns if c != "part")
    one, two = row_digests(columns)
    sums = [F.sum(h.cast("decimal(20,0)")).cast("string") for h in (one, two)]
    found = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.concat_ws(":", *sums).alias("digest"))
    return {r["part"]: (r["n"], r["digest"]) for r in found.collect()}


class VersionTaken(RuntimeError):
    """Another run has written the next version first."""


class VersionedTable:
    """The newest version of a stored table when the object was made, and the way to the next one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.number, self.schema, self.parts = 0, None, {}
        fs, folder = self._files(f"{self.path}/{VERSIONS}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(name.removesuffix(".json")) for name in names if name[0].isdigit()]
        if numbers:
            self.number = max(numbers)
            stream = fs.open(self._files(f"{self.path}/{VERSIONS}/{self.number}.json")[1])
            content = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
            self.schema = T.StructType.fromJson(content["schema"])
            self.parts = {int(k): Part(**v) for k, v in content["parts"].items()}

    def _files(self, path: str):
        sc = self.spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts.values())

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The whole table, or the rows of some parts."""
        chosen = self.parts if parts is None else [p for p in parts if p in self.parts]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{self.parts[p].folder}" for p in chosen])

    def write(self, rows: DataFrame, made_from: Mapping[int, str] | None = None) -> dict[int, Part]:
        """Store rows that have a ``part`` column in a new folder; no version has them yet."""
        run = f"run-{uuid.uuid4().hex[:12]}"
        rows.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{self.path}/{run}")
        schema = T.StructType([f for f in rows.schema if f.name != "part"] + [T.StructField("part", T.LongType())])
        written = part_digests(self.spark.read.schema(schema).parquet(f"{self.path}/{run}"))
        return {p: Part(f"{run}/part={p}", n, digest, (made_from or {}).get(p)) for p, (n, digest) in written.items()}

    def switch(self, schema: T.StructType, parts: Mapping[int, Part]) -> VersionedTable:
        """Make a version of these parts the current one, and return it."""
        number = self.number + 1
        content = {"schema": schema.jsonValue(), "parts": {str(k): asdict(v) for k, v in parts.items()}}
        fs, new = self._files(f"{self.path}/{VERSIONS}/{number}.json")
        draft = self._files(f"{self.path}/{VERSIONS}/_{number}-{uuid.uuid4().hex[:12]}")[1]
        stream = fs.create(draft, False)
        stream.write(json.dumps(content).encode())
        stream.close()
        if fs.exists(new) or not fs.rename(draft, new):
            raise VersionTaken(f"another run has written version {number} of {self.path}")
        return VersionedTable(self.spark, self.path)


def has_versions(spark: SparkSession, path: str) -> bool:
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}/{VERSIONS}")
    return bool(folder.getFileSystem(sc._jsc.hadoopConfiguration()).exists(folder))
