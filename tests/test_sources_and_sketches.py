import csv
import glob
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from firmscope.plans import profiling, text
from firmscope.sources import csv as csvio
from tests.oracle import duck


def test_approximate_fee_quantiles_within_rank_error(spark, medium):
    got = profiling.approximate_fee_quantiles(spark, medium).collect()
    fees = duck(medium, 'SELECT FFI12_desc, "AUDIT_FEES" AS f FROM firm_years '
                        'WHERE "AUDIT_FEES" IS NOT NULL AND NOT isnan("AUDIT_FEES")')
    for r in got:
        vals = sorted(fees[fees.FFI12_desc == r.FFI12_desc].f)
        n = len(vals)
        assert r.n == n and r.value in vals
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approximate_firm_count_within_five_percent(spark, medium):
    got = {r.fyear: r for r in profiling.approximate_firm_count(spark, medium).collect()}
    exact = duck(medium, "SELECT fyear, count(DISTINCT cid) AS k, count(*) AS n FROM firm_years GROUP BY 1")
    for _, e in exact.iterrows():
        r = got[int(e.fyear)]
        assert r.n_rows == e.n and abs(r.n_firms - e.k) <= 0.05 * e.k


def test_csv_round_trip_keeps_missing(spark):
    df = spark.createDataFrame([(1, "a", 1.5), (2, None, None), (3, "", 2.0)], "id int, s string, x double")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    csvio.write_csv(df, path, index_col="id")
    back = csvio.read_csv(spark, path, schema=df.schema).orderBy("id").collect()
    assert [(r.id, r.s, r.x) for r in back] == [(1, "a", 1.5), (2, None, None), (3, None, 2.0)]


def test_csv_keeps_every_letter(spark):
    # Made-up texts of everything that a CSV file could mistake for its own signs.
    rng = random.Random(5)
    signs = ["a", '"', "\\", ",", "\n", "\r", "\r\n", "\t", " ", "é", "NA", "#", "\0", "\u2028", "\ufeff", "'", '\\"', "null"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 7))) for _ in range(3000)] + [" NA", "NA ", "x" * 100_000, "NULL", "-0.0", None]
    df = spark.createDataFrame([(i, s, rng.uniform(-1e300, 1e300), None) for i, s in enumerate(texts)], "id int, s string, x double, none string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    csvio.write_csv(df, path, file_bytes=50_000)
    sizes = [os.path.getsize(f) for f in glob.glob(f"{path}/part-*")]
    assert len(sizes) > 3 and max(sizes) < 200_000
    back = {r.id: (r.s, r.x, r.none) for r in csvio.read_csv(spark, path, schema=df.schema).collect()}
    assert back == {r.id: (r.s if r.s and r.s != "NA" and r.s.strip() else None, r.x, None) for r in df.collect()}


def test_wide_term_matrix_file(spark, medium):
    out = tempfile.mkdtemp(prefix="wide-")
    long = text.term_matrix_export(spark, medium, out_dir=out)
    lines = []
    for part in sorted(glob.glob(f"{out}/wide_csv/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    header = lines[0].split(",")
    vocab = text.vocabulary_prune(spark, medium).count()
    docs = text.unique_descriptions(spark, medium).count()
    assert len(header) == vocab + 1 and header[-1] == "mean_fee"
    assert len({h.lower() for h in header}) == len(header)
    assert len(lines) == docs + 1
    total = sum(sum(int(v) for v in line.split(",")[:-1]) for line in lines[1:])
    assert total == long.agg(F.sum("n")).first()[0]


def test_wide_cells_hold_every_count_at_its_place(spark):
    from firmscope.sources.term_matrix import zero_filled

    rows = [{}, None, {0: 4}, {5: 2}, {0: 1, 1: 12, 5: 3}, {2: None, 3: 7}]
    for size in (6, 9):
        df = spark.createDataFrame([(i, m) for i, m in enumerate(rows)], "id int, m map<bigint, bigint>")
        df = df.select("id", F.sort_array(F.map_entries("m")).alias("m"))
        got = {r.id: r.line for r in df.select("id", F.concat_ws(",", *zero_filled("m", size)).alias("line")).collect()}
        assert got == {i: ",".join(str((m or {}).get(k) or 0) for k in range(size)) for i, m in enumerate(rows)}


def test_wide_file_of_odd_documents(spark):
    from firmscope.sources.term_matrix import write_wide_term_matrix

    out = f"{tempfile.mkdtemp(prefix='wide-')}/csv"
    long = spark.createDataFrame([(1, "b", 2), (1, "c", None), (2, "a", 1), (None, "a", 5), (1, "unlisted", 9)], "id long, term string, n long")
    docs = spark.createDataFrame([(1, 1.5), (2, None), (3, 2.0), (None, 4.0)], "id long, fee double")
    write_wide_term_matrix(long, spark.createDataFrame([("b",), ("a",), ("c",)], "term string"), docs, out, "id", "fee")
    lines = [line for part in sorted(glob.glob(f"{out}/part-*")) for line in open(part, encoding="utf-8").read().splitlines()]
    assert lines == ["t_a,t_b,t_c,fee", "0,0,0,4.0", "0,2,0,1.5", "1,0,0", "0,0,0,2.0"]


def test_presence_terms_with_a_looser_cut(spark, medium):
    top = text.presence_terms(spark, medium, max_df=0.05).collect()
    assert top and {r.label for r in top} <= {0, 1}
    for lab in {r.label for r in top}:
        probs = [r.prob for r in top if r.label == lab]
        assert probs == sorted(probs, reverse=True) and len(probs) <= 10
