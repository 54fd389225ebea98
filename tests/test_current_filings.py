import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from firmscope.streaming import current_filings as C
from tests.oracle import assert_same


def test_stream_matches_reference_sql(spark, medium, odd):
    for folder in (medium, odd):
        assert_same(C.current_filings(spark, folder), folder, C.CURRENT_FILINGS_SQL)


def test_order_repeats_and_restarts_change_nothing(spark, medium):
    work = tempfile.mkdtemp(prefix="current-test-")
    source, progress, out = (os.path.join(work, name) for name in ("in", "progress", "out"))
    os.makedirs(source)
    table = pq.read_table(os.path.join(medium, "firm_years.parquet"))
    # Later dates first, so restatements arrive before what they restate.
    table = table.take(pc.sort_indices(table, sort_keys=[("datadate", "descending")]))
    third = table.num_rows // 3
    parts = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]

    def deliver(name: str, part: pa.Table):
        pq.write_table(part, os.path.join(source, f"firm_years-{name}.parquet"))

    deliver("0", parts[0])
    deliver("1", parts[1])
    before = C.update_current_panel(spark, source, progress, out, max_files_per_trigger=1).count()
    assert C.update_current_panel(spark, source, progress, out).count() == before
    deliver("2", parts[2])
    deliver("3", parts[0])
    assert_same(C.update_current_panel(spark, source, progress, out, max_files_per_trigger=1), medium, C.CURRENT_FILINGS_SQL)


def test_no_filings(spark):
    work = tempfile.mkdtemp(prefix="current-empty-")
    assert C.current_panel(spark, work).count() == 0
