"""A commit log that tracks the current version of published data.

Published data is never modified or deleted. Each run writes to its own directory and then adds
a versioned commit that references it. Readers resolve the latest commit, so they see the
previous snapshot until the new one is complete, and a failed run never exposes partial
results.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

from spokewise.sources.files import Folder

_COMMITS_DIR = "_commits"


class CommitLog:
    """The commit log for a directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        latest_file = self.folder.last_name(f"{_COMMITS_DIR}/*.json")
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.latest: dict[str, Any] = (
            json.loads(self.folder.read_text(f"{_COMMITS_DIR}/{latest_file}"))
            if latest_file
            else {}
        )

    def new_data_folder(self) -> str:
        """Generate a data directory name that is unique to this write attempt."""
        return f"data-{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, entry: dict[str, Any], live_folders: Iterable[str] = ()) -> None:
        """Commit ``entry`` as the next version. Fails if another writer committed first."""
        entry = {**entry, "live_folders": sorted(live_folders)}
        entry_json = json.dumps(entry, ensure_ascii=False, indent=1)
        self.folder.create_text(
            f"{_COMMITS_DIR}/{self.version + 1:010d}.json", entry_json
        )
        self.version, self.latest = self.version + 1, entry

    def superseded(self) -> list[str]:
        """List data directories superseded by the latest commit, for use by a retention policy."""
        live_folders = set(self.latest.get("live_folders", ()))
        return [
            self.folder.child(name)
            for name in self.folder.names("data-*")
            if name not in live_folders and int(name.split("-")[1]) <= self.version
        ]


def has_commits(spark: SparkSession, path: str) -> bool:
    folder = Folder(spark, path)
    return not folder.is_file() and folder.exists(_COMMITS_DIR)
