"""Versioned Parquet tables with one-step publication.

A table lives in a folder of immutable versions, ``v-000001``, ``v-000002``, ... A version
becomes visible only when its marker file ``_published-v-000001`` is created, after all of
its data files are written; readers take the newest published version. So a job that fails
while writing leaves readers on the previous version, a rerun writes a fresh version, and
unpublished folders are never read. File creation is atomic on the Hadoop file systems, so
publication needs no transaction log. One writer per table is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MARK = "_published-"
_VERSION = re.compile(r"^v-(\d{6,})$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._failed: list[str] = []  # versions this instance wrote but could not publish

    # -- listing -------------------------------------------------------------------------
    def _names(self) -> list[str]:
        p = self._Path(self.root)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def published_versions(self) -> list[str]:
        names = self._names()
        return sorted(n[len(_MARK):] for n in names if n.startswith(_MARK) and _VERSION.match(n[len(_MARK):]))

    def current_version(self) -> str | None:
        v = self.published_versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def _next_version(self) -> str:
        nums = [int(m.group(1)) for n in self._names() for m in [_VERSION.match(n)] if m]
        return f"v-{(max(nums) + 1 if nums else 1):06d}"

    # -- reading and writing --------------------------------------------------------------
    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{v}")

    def publish(self, df: DataFrame, before_publish: Callable[[str], None] | None = None,
                sort_within: list[str] | None = None) -> str:
        """Write ``df`` as a new version and publish it; returns the version name.

        ``sort_within`` sorts rows inside each output file (for example by key) so Parquet
        row-group statistics let key lookups skip data. ``before_publish`` is called with the
        written folder just before the marker is created; if it raises, the version is left
        unpublished and invisible to readers.
        """
        version = self._next_version()
        path = f"{self.root}/{version}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.mode("errorifexists").parquet(path)
        if before_publish is not None:
            try:
                before_publish(path)
            except BaseException:
                self._failed.append(version)
                raise
        marker = self._fs.create(self._Path(f"{self.root}/{_MARK}{version}"), False)
        marker.close()
        return version

    def discard_unpublished(self) -> list[str]:
        """Remove the data folders this instance wrote but did not publish; returns their names.

        Only versions written by this object in this run are removed, never another writer's.
        """
        removed = []
        published = set(self.published_versions())
        for version in self._failed:
            if version not in published:
                self._fs.delete(self._Path(f"{self.root}/{version}"), True)
                removed.append(version)
        self._failed = []
        return removed
