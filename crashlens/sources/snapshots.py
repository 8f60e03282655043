"""A versioned Parquet table that stays readable while being updated from its own data."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.grouping import union_all
from crashlens.sources import files
from crashlens.sources.tables import create_local_dataframe

COMMIT_MARKER = "_COMMITTED"

# Number of versions kept readable for slow readers and micro-batch replay.
RETAINED_SNAPSHOTS = 3

_LAYER_NAME = re.compile(r"version-(\d+)-(?:from-(\d+)-)?")


class Layer(NamedTuple):
    """A directory of changes for versions ``first`` to ``last``; a full snapshot if from 0."""

    first: int
    last: int
    path: str


class SnapshotTable:
    """A table that writes each update to a new version directory, committed by a marker file.

    If a write fails partway, the previous version remains current. Updates may be incremental;
    ``merge`` combines their layers, passed oldest first, into one DataFrame. Concurrent writers
    are not supported. A writer deletes its own expired layers, but never those of an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[list[DataFrame]], DataFrame] = union_all,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._merge = merge
        self._written: dict[int, files.ScratchFolder] = {}

    def snapshots(self) -> dict[int, Layer]:
        """Return the committed layers, keyed by version."""
        committed_layers = {}
        marker_pattern = files.join(self.folder, "version-*", COMMIT_MARKER)
        for marker_path in files.glob_paths(self.spark, marker_pattern):
            path = posixpath.dirname(marker_path)
            first, last = map(
                int, _LAYER_NAME.match(posixpath.basename(path)).groups("0")
            )
            committed_layers[last] = Layer(first, last, path)
        return committed_layers

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, optionally ``before`` a given one; empty if none exists."""
        layer_dfs = [
            self._open(layer) for layer in _resolve_layers(self.snapshots(), before)
        ]
        if not layer_dfs:
            return create_local_dataframe(self.spark, [], self.schema)
        return layer_dfs[0] if len(layer_dfs) == 1 else self._merge(layer_dfs)

    def amend(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Commit ``changes_df`` as an incremental update at ``version`` (default: the next one).

        An older layer is compacted into this write only once the newer layers' total size reaches
        its own. Layer sizes therefore decrease geometrically, which keeps both read and write
        amplification logarithmic.
        """
        snapshots = self.snapshots()
        layers = _resolve_layers(snapshots)
        sizes = [files.size(self.spark, layer.path) for layer in layers]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        to_compact = layers[next(compactable_indices, len(layers)) :]
        from_version = (
            to_compact[0].first if to_compact else max(snapshots, default=-1) + 1
        )
        self.publish(
            self._merge([*map(self._open, to_compact), changes_df]),
            version,
            from_version,
        )

    def publish(
        self, df: DataFrame, version: int | None = None, from_version: int = 0
    ) -> None:
        """Commit ``df``, superseding ``from_version`` and later (default: the whole table)."""
        if version is None:
            version = max(self.snapshots(), default=-1) + 1
        layer_dir = files.ScratchFolder(
            self.spark, self.folder, f"version-{version:010d}-from-{from_version}"
        )
        df.write.parquet(layer_dir.path)
        files.write_text(self.spark, files.join(layer_dir.path, COMMIT_MARKER), "")
        self._written[version] = layer_dir
        for expired_version in self.outdated().keys() & self._written.keys():
            self._written.pop(expired_version).remove()

    def outdated(self) -> dict[int, Layer]:
        """Return layers safe to expire: those unused by the last ``RETAINED_SNAPSHOTS`` versions."""
        snapshots = self.snapshots()
        retained_versions = sorted(snapshots)[-RETAINED_SNAPSHOTS:]
        live_layers = {
            layer
            for version in retained_versions
            for layer in _resolve_layers(snapshots, version + 1)
        }
        return {
            version: layer
            for version, layer in snapshots.items()
            if layer not in live_layers
        }

    def _open(self, layer: Layer) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(layer.path)


def _resolve_layers(
    snapshots: dict[int, Layer], before: int | None = None
) -> list[Layer]:
    """Return the layers of the latest version, optionally ``before`` a given one, oldest first."""
    layers = []
    for version in sorted(snapshots, reverse=True):
        if before is None or version < before:
            layers.insert(0, snapshots[version])
            before = snapshots[version].first
    return layers
