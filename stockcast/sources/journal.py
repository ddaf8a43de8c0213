"""Commit log for stored tables and models, kept as a folder of versioned JSON entries.

Data is first written to a new folder and becomes visible only once a log entry references it. A failed
job therefore exposes no partial output, and nothing ever has to be deleted or overwritten.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stockcast.sources import files


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of immutable entries, with consecutive versions starting at 1."""

    spark: SparkSession
    folder: str

    def has(self, version: int) -> bool:
        return files.exists(self.spark, self._path(version))

    def latest(self) -> int:
        """Return the latest version, or 0 if empty. Uses binary search because streaming logs grow long."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self.has(n),
            )
            - 1
        )

    def read(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._path(version)))

    def add(self, version: int, entry: dict) -> bool:
        """Commit an entry. Returns False if another writer has already committed this version."""
        return files.create_text_file_atomically(
            self.spark, self._path(version), json.dumps(entry, indent=1)
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"
