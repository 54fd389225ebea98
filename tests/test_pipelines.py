import numpy as np
import pytest
from pyspark.sql import functions as F

from firmscope.plans import pipelines, repair
from firmscope.plans.common import panel
from firmscope.plans.models import expected_fees
from firmscope.plans.pipelines import FIRM_MEANS, PEER_MEANS, RATIO_FILLS, clean_panel


@pytest.fixture(scope="module")
def cleaned(spark, medium):
    return clean_panel(spark, medium).toPandas()


@pytest.fixture(scope="module")
def raw(spark, medium):
    return panel(spark, medium).toPandas()


def test_shape_and_no_row_lost(cleaned, raw):
    assert cleaned.shape == (len(raw), 117)
    assert sorted(cleaned.cid) == sorted(raw.cid)


def test_fills_never_add_missing(cleaned, raw):
    for c in set(FIRM_MEANS) | set(PEER_MEANS) | {"act", "dvc", "d_fortune", "BIG4"}:
        assert cleaned[c].isna().sum() <= raw[c].isna().sum(), c
    assert cleaned.busdesc.isna().sum() == 0 and cleaned.dvc.min() >= 0


def test_caps_hold(cleaned):
    assert not (cleaned.invt > cleaned.act).any()
    assert not (cleaned.ppegt > cleaned["at"] - cleaned.act).any()


def test_equity_rederived(cleaned):
    both = cleaned.dropna(subset=["lt"])
    assert ((both["ceq"] - (both["at"] - both["lt"])).abs() < 1e-6).all()


def test_firm_step_matches_firm_mean_fill(spark, medium, cleaned):
    want = repair.firm_mean_fill(spark, medium).toPandas()
    key = ["cid", "fyear", "datadate", "prcc_f", "dltt"]
    a = cleaned[key].sort_values(key, na_position="first").reset_index(drop=True)
    b = want[key].sort_values(key, na_position="first").reset_index(drop=True)
    assert ((a.fillna(-1) - b.fillna(-1)).abs().max(numeric_only=True) < 1e-6).all()


def test_mean_sales_log_counts_filled_rows(cleaned):
    logs = np.log(cleaned["sale"].where(cleaned["sale"] > 0)).mask(cleaned["sale"] == 0, -np.inf)
    want = logs.groupby(cleaned["cid"]).transform("mean")
    assert np.allclose(cleaned["avg_log_sale_per_company"], want, equal_nan=True)


@pytest.mark.parametrize("column", ["mv_crsp", "rect", "emp", "xsga"])
def test_peer_means_fill_firms_without_a_value(cleaned, column):
    by, name = PEER_MEANS[column]
    no_value = cleaned[FIRM_MEANS[column]].isna()
    known = cleaned[column].mask(no_value)
    want = known.groupby([cleaned[c] for c in by], dropna=False).transform("mean")
    assert no_value.any() and np.allclose(cleaned[name], want, equal_nan=True)
    assert np.allclose(cleaned[column][no_value], want[no_value], equal_nan=True)


@pytest.mark.parametrize("column", RATIO_FILLS)
def test_missing_amounts_follow_the_industry_ratio(cleaned, column):
    base, ratio, mean = RATIO_FILLS[column]
    known = cleaned[ratio].replace([np.inf, -np.inf], np.nan)
    want = known.groupby(cleaned["FFI12_desc"], dropna=False).transform("mean")
    assert np.allclose(cleaned[mean], want, equal_nan=True)
    filled = cleaned[ratio].isna() & cleaned[base].notna() & (cleaned[base] != 0)
    assert filled.any() or column == "dlc"  # here every firm has short-term debt in some year
    assert np.allclose(cleaned[column][filled], (cleaned[base] * want)[filled], equal_nan=True)


def test_size_tiles_within_firm_are_balanced(cleaned):
    for _, g in cleaned.dropna(subset=["at_bins"]).groupby("cid"):
        sizes = g.at_bins.value_counts()
        assert sizes.max() - sizes.min() <= 1 and g.at_bins.min() == 1


def test_global_tiles(spark, medium):
    df = clean_panel(spark, medium, bins="global").select("at_bins").toPandas()
    sizes = df.at_bins.value_counts()
    assert sorted(sizes.index) == list(range(1, 11)) and sizes.max() - sizes.min() <= 1


def test_model_ready_fee_table(spark, medium, cleaned):
    from firmscope.plans.pipelines import model_ready_fee_table

    out = model_ready_fee_table(spark, medium).toPandas()
    finite = cleaned[["profit_margin", "der", "cr", "pctg_invt_at"]].apply(np.isfinite).all(axis=1)
    want = cleaned[finite & cleaned.AUDIT_FEES.notna()]
    assert len(out) == len(want) and out.shape[1] == 117
    assert out.AUDIT_FEES.notna().all()


def test_whole_rows_are_written_once_while_cleaning(spark, medium, monkeypatch):
    written, write = [], pipelines.write_table
    monkeypatch.setattr(pipelines, "write_table", lambda df, path: (written.append(df.columns), write(df, path)))
    pipelines.clean_panel(spark, medium)
    assert sum("busdesc" in columns for columns in written) == 1


def test_whole_rows_are_shuffled_once_whatever_the_planner_broadcasts(spark, medium, monkeypatch):
    plans, write = [], pipelines.write_table

    def explain(df, path):
        plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        write(df, path)

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(pipelines, "write_table", explain)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = pipelines.clean_panel(spark, medium)
        last = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange hashpartitioning" not in last and "BroadcastHashJoin" in last
    (written,) = [plan for columns, plan in plans if "busdesc" in columns]
    joins = [line for line in written.splitlines() if "SortMergeJoin" in line and "row_id" in line]
    assert len([line for line in joins if "_near" in line]) == 2
    assert written.count("Exchange hashpartitioning(_near") == 3


def test_expected_fees_moves_no_columns_it_does_not_need(spark, small, monkeypatch):
    written, write = {}, pipelines.write_table

    def recorded(df, path):
        written[path] = df.columns
        write(df, path)

    monkeypatch.setattr(pipelines, "write_table", recorded)
    assert expected_fees(spark, small).columns == ["cid", "fyear", "datadate", "FFI12_desc", "expected_fee"]
    assert written and not any(set(pipelines.CARRIED) & set(columns) for columns in written.values())


def test_columns_left_out_change_no_others(spark, small):
    whole, part = pipelines.clean_panel(spark, small), pipelines.clean_panel(spark, small, carried=False)
    assert part.columns == [c for c in whole.columns if c not in pipelines.CARRIED]
    digest = lambda df: sorted(map(str, df.select([F.round(c, 6).alias(c) if kind == "double" else c for c, kind in df.dtypes]).collect()))
    assert digest(whole.select(part.columns)) == digest(part)
