"""A stored table that a stream fills batch by batch, and whose small batches are merged into few files.

Every batch and every merge writes a folder of its own and then makes a new
version of the table, which lists the folders that hold its rows. Readers see
one version, so they find each row once, whether a merge is waiting, running or
done. A batch or merge that breaks off before its version exists has changed
nothing and can be repeated.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.sources.versions import VERSIONS, Part, VersionedTable, VersionTaken, has_versions

FILE_BYTES = 128 << 20
DAY = 86_400

Parts = dict[int, Part]

#: Not every file system refuses to rename onto a file that has just appeared, so threads take turns.
_switching = threading.Lock()


class BatchTable:
    """``order`` names the columns by which merged rows are sorted and dealt into files of about ``file_bytes``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, order: tuple[str, ...], file_bytes: int = FILE_BYTES):
        self.spark, self.path, self.schema, self.order, self.file_bytes = spark, path.rstrip("/"), schema, order, file_bytes
        self._written: set[str] = set()
        self._replaced: list[tuple[float, str]] = []
        if not has_versions(spark, self.path) and any(name.endswith(".parquet") for name in self._names("")):
            raise ValueError(f"{self.path} holds plain files; add them to a new table")

    def _newest(self, spark: SparkSession | None = None) -> VersionedTable:
        table = VersionedTable(spark or self.spark, self.path)
        table.schema = table.schema or self.schema
        return table

    def _names(self, folder: str) -> list[str]:
        fs, path = self._newest()._files(f"{self.path}/{folder}")
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """All rows stored by now; batches and merges that follow don't change what is read."""
        return self._newest(spark).read()

    def add(self, rows: DataFrame, per: str | None = None) -> None:
        """Store a batch, or one batch for each value of the column ``per``, in one step.

        Every task writes a file for each batch it has rows of, so ``rows`` should be partitioned by ``per``.
        """
        folder = self._new_folder("batch")
        if per is None:
            rows.write.parquet(f"{self.path}/{folder}")
            folders = [folder]
        else:
            rows.withColumn("batch", F.xxhash64(per)).write.partitionBy("batch").parquet(f"{self.path}/{folder}")
            folders = [f"{folder}/{name}" for name in self._names(folder) if name.startswith("batch=")]
            self._written.update(folders)
        new = self._parts(folders)
        self._switch(lambda parts: parts | _numbered(parts, new))

    def small_parts(self) -> int:
        return len(self._small(self._newest().parts))

    def merge(self) -> bool:
        """Merge all parts smaller than a file should be; False if there are fewer than two, or another merge was first.

        A run rewrites only what has come since the last one, and less than one
        file's worth of older rows. Batches may be added meanwhile.
        """
        table = self._newest()
        small = self._small(table.parts)
        if len(small) < 2:
            return False
        n_files = -(-sum(part.size for part in small.values()) // self.file_bytes)
        folder = self._new_folder("merged")
        rows = table.read(small)
        dealt = rows.repartitionByRange(n_files, *self.order) if n_files > 1 else rows.repartition(1)
        dealt.sortWithinPartitions(*self.order).write.parquet(f"{self.path}/{folder}")
        merged = self._parts([folder])

        def replace(parts: Parts) -> Parts:
            if any(parts.get(number) != part for number, part in small.items()):
                return parts
            return _numbered(parts, merged) | {number: part for number, part in parts.items() if number not in small}

        if not self._switch(replace):
            self._delete([folder])
            return False
        self._outdated(*[part.folder for part in small.values()])
        return True

    def _outdated(self, *names: str) -> None:
        self._replaced += [(time.time(), name) for name in names if name in self._written]

    def _delete(self, names: list[str]) -> None:
        table = self._newest()
        for name in names:
            fs, path = table._files(f"{self.path}/{name}")
            fs.delete(path, True)

    def remove_replaced(self, min_age: float = DAY) -> None:
        """Delete what was replaced at least ``min_age`` seconds ago, so that no reader needs it now.

        Only folders and version files that this object wrote are deleted. Those
        of earlier runs stay, unused, until whoever owns the storage removes them.
        """
        latest = time.time() - min_age
        self._delete([name for when, name in self._replaced if when <= latest])
        self._replaced = [entry for entry in self._replaced if entry[0] > latest]

    def _small(self, parts: Parts) -> Parts:
        return {number: part for number, part in parts.items() if part.size < self.file_bytes}

    def _new_folder(self, kind: str) -> str:
        folder = f"{kind}-{uuid.uuid4().hex[:12]}"
        self._written.add(folder)
        return folder

    def _parts(self, folders: list[str]) -> list[Part]:
        """Stored folders as parts; those without rows are left out."""
        stored = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])
        files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("size"))
        # The folder is taken from each file's path, not from every row's.
        of_folder = F.regexp_extract("file", "([^/]+(/batch=[^/]+)?)/[^/]+$", 1).alias("folder")
        found = files.groupBy(of_folder).agg(F.sum("rows").alias("rows"), F.sum("size").alias("size")).collect()  # a row per batch
        return [Part(f["folder"], f["rows"], "", size=f["size"]) for f in sorted(found)]

    def _switch(self, change: Callable[[Parts], Parts]) -> bool:
        """Apply a change to the newest version, also where another run has just made one; False if nothing changes."""
        while True:
            with _switching:
                table = self._newest()
                parts = change(table.parts)
                if parts == table.parts:
                    return False
                try:
                    number = table.switch(self.schema, parts).number
                except VersionTaken:
                    continue
            self._outdated(f"{VERSIONS}/{table.number}.json")
            self._written.add(f"{VERSIONS}/{number}.json")
            return True


def _numbered(parts: Parts, new: list[Part]) -> Parts:
    first = max(parts, default=-1) + 1
    return dict(enumerate(new, first))
