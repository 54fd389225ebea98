import os
import tempfile

import pyarrow.parquet as pq

from firmscope.streaming import industry_fees as S
from tests.oracle import assert_same


def test_stream_matches_batch(spark, medium, odd):
    for folder in (medium, odd):
        assert_same(S.streaming_industry_fees(spark, folder), folder, S.STREAMING_INDUSTRY_FEES_SQL)


def test_restart_neither_loses_nor_repeats(spark, medium):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    table = pq.read_table(os.path.join(medium, "firm_years.parquet"))
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    pq.write_table(parts[0], os.path.join(src, "firm_years-0.parquet"))
    pq.write_table(parts[1], os.path.join(src, "firm_years-1.parquet"))
    ck, out = os.path.join(work, "ck"), os.path.join(work, "out")
    first = S.run_industry_fee_stream(spark, src, ck, out)
    assert first.agg({"n_rows": "sum"}).first()[0] == parts[0].num_rows + parts[1].num_rows
    # A restart with nothing new changes nothing; a new file is added once.
    again = S.run_industry_fee_stream(spark, src, ck, out)
    assert again.agg({"n_rows": "sum"}).first()[0] == parts[0].num_rows + parts[1].num_rows
    pq.write_table(parts[2], os.path.join(src, "firm_years-2.parquet"))
    final = S.run_industry_fee_stream(spark, src, ck, out)
    got = final.select("FFI12_desc", "fyear", "n_rows", "n_fee", "sum_fee")
    assert_same(got, medium, S.STREAMING_INDUSTRY_FEES_SQL)


def test_table_that_is_a_folder_of_part_files(spark, medium):
    src = tempfile.mkdtemp(prefix="stream-parts-")
    spark.read.parquet(os.path.join(medium, "firm_years.parquet")).repartition(3).write.parquet(
        os.path.join(src, "firm_years.parquet"))
    assert_same(S.streaming_industry_fees(spark, src), medium, S.STREAMING_INDUSTRY_FEES_SQL)


def test_files_that_wait_together_are_one_batch(spark, medium):
    src, out = tempfile.mkdtemp(prefix="stream-parts-"), tempfile.mkdtemp(prefix="stream-out-")
    spark.read.parquet(os.path.join(medium, "firm_years.parquet")).repartition(5).write.parquet(
        os.path.join(src, "firm_years.parquet"))
    S.run_industry_fee_stream(spark, src, os.path.join(out, "checkpoint"), os.path.join(out, "result"))
    assert os.listdir(os.path.join(out, "result")) == ["epoch-000000000000"]
