"""Fault injection that fails a job at a chosen write to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from shelfloom.sources.batch_tables import AppendTable


@contextmanager
def stop_while_writing(
    table_name: str, nth: int, finished: bool = False
) -> Iterator[None]:
    """Inject a failure into the `nth` write to a table and assert that the block raises it.

    The rows are always written, but the success marker is written only if `finished` is true.
    """
    original_append = AppendTable.append
    call_counter = count(1)

    def failing_append(table, batch, df):
        should_fail = (
            f"/{table_name}" in table.folder(batch) and next(call_counter) == nth
        )
        if should_fail and not finished:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.parquet(table.folder(batch))
        else:
            original_append(table, batch, df)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", failing_append)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
