"""Fault injection helpers for failing a job immediately before or after a commit."""

from contextlib import contextmanager
from itertools import count

import pytest

from spokewise.sources.commits import CommitLog


@contextmanager
def stopped_at_commit(number, folder_name="", after=False):
    """Inject a failure at commit ``number`` (1-based) and assert that the block raises it.

    Only commits to paths ending in ``folder_name`` are counted.
    """
    original_commit = CommitLog.commit
    commit_counter = count(1)

    def failing_commit(log, *args, **kwargs):
        should_fail = (
            log.folder.path.endswith(folder_name) and next(commit_counter) == number
        )
        if after or not should_fail:
            original_commit(log, *args, **kwargs)
        if should_fail:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(CommitLog, "commit", failing_commit)
        yield


def snapshot_file_mtimes(folder):
    """Map each file under ``folder`` to its mtime, for asserting that nothing was modified."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
