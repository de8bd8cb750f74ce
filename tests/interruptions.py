"""Fault injection helpers that interrupt a job between write and commit."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from meterloom.sources.filesystem import Folder


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stopping_before_commit_of(table_name):
    """Allow a table's data to be written, then fail the rename that commits the batch."""
    original_rename = Folder.rename

    def rename_or_fail(folder, source, target):
        if folder.path.endswith(table_name):
            raise SimulatedInterruption
        original_rename(folder, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedInterruption, StreamingQueryException)
    ):
        patch.setattr(Folder, "rename", rename_or_fail)
        yield
