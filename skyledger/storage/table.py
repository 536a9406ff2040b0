"""A Parquet table with atomic replace and upsert, for clusters without a table format.

Each write goes to a new version directory and is committed by writing its manifest. The manifest
lists the directories (parts) that make up the table, so readers never see a partial write and a failed
write leaves the previous version intact. Upserts are merge-on-read: each stores only its own rows,
and parts are compacted once enough accumulate. Only one writer at a time is supported; a write
that detects a concurrent commit fails.
"""

import json
import time
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from skyledger.operators.latest import latest_per_key
from skyledger.storage.filesystem import Folder, ManagedFolder

MAX_PARTS = 8
DEFAULT_RETAIN_S = 6 * 3600
_MANIFEST = "_manifest.json"
_REVISION = "_revision"


@dataclass
class _Manifest:
    schema: dict[str, Any]
    parts: list[str] = field(default_factory=list)
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    properties: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table stored at ``path``.

    Extra keyword arguments to a write are committed with its rows and returned by ``properties``,
    so that a job can record its progress. A version written by this instance is deleted once it has
    been unreferenced for ``retain_s`` seconds, which gives readers that long to finish regardless of
    later writes. Versions from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, retain_s: float = DEFAULT_RETAIN_S
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._retain_s = retain_s
        self._written: dict[str, ManagedFolder] = {}
        self._unused_since: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest_version() is not None

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return int((self._newest_version() or "v0")[1:])

    def properties(self) -> dict[str, Any]:
        """Return the properties stored with the latest commit."""
        return self._manifest().properties if self.exists() else {}

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current version of the table.

        The ``where`` predicate is pushed down to the scan, before upserts are merged. If it matches an
        older row for a key, it must therefore also match that key's newer rows.
        """
        manifest = self._manifest()
        parts = [self._scan(manifest, part) for part in manifest.parts] or [
            self._scan(manifest)
        ]
        if where is not None:
            parts = [part.filter(where) for part in parts]
        return (
            parts[0] if len(parts) == 1 else _merge(parts, manifest.key, manifest.order)
        ).drop(_REVISION)

    def reset(self, schema: StructType, **properties: Any) -> None:
        """Commit an empty version with the given schema, whether or not the table exists."""
        self._commit(_Manifest(schema.jsonValue(), properties=properties), None)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.reset(schema)

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(_Manifest(df.schema.jsonValue(), properties=properties), df)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        revision: int | None = None,
        **properties: Any,
    ) -> None:
        """Insert new keys, and replace the whole row of an existing key if ``order`` is greater.

        Stale and replayed rows therefore have no effect. Ties on ``order`` go to the higher
        ``revision``, with a null revision ranking lowest. Rows with a null key are dropped.
        """
        manifest = (
            self._manifest() if self.exists() else _Manifest(df.schema.jsonValue())
        )
        table_schema = StructType.fromJson(manifest.schema)
        if dict(df.dtypes) != {
            col.name: col.dataType.simpleString() for col in table_schema
        }:
            raise ValueError(
                f"cannot upsert {df.dtypes} into {table_schema.simpleString()}"
            )
        retained_parts = self._settled_parts(manifest.parts)
        dfs_to_compact = [
            self._scan(manifest, part) for part in manifest.parts[len(retained_parts) :]
        ]
        updates_df = df.select(
            *table_schema.names, F.lit(revision).cast("long").alias(_REVISION)
        )
        merged_df = _merge([*dfs_to_compact, updates_df], key, order)
        if dfs_to_compact and df.isEmpty():
            retained_parts, merged_df = manifest.parts, None
        self._commit(
            _Manifest(manifest.schema, retained_parts, key, order, properties),
            merged_df,
        )

    def _settled_parts(self, parts: list[str]) -> list[str]:
        """Return the parts to exclude from compaction: all of them until ``MAX_PARTS`` is reached.

        Even then, the oldest parts are retained while each is larger than all newer parts combined,
        which avoids rewriting a large table for a few small batches.
        """
        if len(parts) < MAX_PARTS:
            return parts
        sizes = [self._folder.size(part) for part in parts]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return parts[: next(compactable_indices, MAX_PARTS - 2)]

    def _newest_first(self) -> Iterator[str]:
        return self._folder.glob_backwards("v[0-9]*")

    def _newest_version(self) -> str | None:
        return next(
            (v for v in self._newest_first() if self._folder.has(f"{v}/{_MANIFEST}")),
            None,
        )

    def _manifest(self) -> _Manifest:
        version = self._newest_version()
        if version is None:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return _Manifest(**json.loads(self._folder.read_text(f"{version}/{_MANIFEST}")))

    def _scan(self, manifest: _Manifest, *parts: str) -> DataFrame:
        reader = self._spark.read.schema(
            StructType.fromJson(manifest.schema).add(_REVISION, LongType())
        )
        return reader.parquet(*(self._folder / part for part in parts))

    def _commit(self, manifest: _Manifest, df: DataFrame | None) -> None:
        base_version = self._newest_version()
        version_number = int(next(self._newest_first(), "v0")[1:]) + 1
        version = f"v{version_number:010d}"
        folder = self._written[version] = ManagedFolder(
            self._spark, self._folder / version
        )
        if df is not None:
            df.write.mode("append").parquet(folder.path)
            manifest.parts.append(version)
        if self._newest_version() != base_version:
            raise RuntimeError(
                f"another writer changed {self._folder.path} during this write"
            )
        folder.write_text(_MANIFEST, json.dumps(asdict(manifest)))

        now = time.monotonic()
        for unused_version in self._written.keys() - {version, *manifest.parts}:
            if (
                now - self._unused_since.setdefault(unused_version, now)
                >= self._retain_s
            ):
                self._written.pop(unused_version).remove()
                del self._unused_since[unused_version]


def _merge(
    parts: list[DataFrame], key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Ties on ``order`` and revision go to the earliest part."""
    ranked_parts = [
        part.withColumn("_seniority", F.lit(-i)) for i, part in enumerate(parts)
    ]
    merged_df = latest_per_key(
        reduce(DataFrame.unionByName, ranked_parts),
        key,
        [*order, _REVISION, "_seniority"],
    )
    return merged_df.drop("_seniority")
