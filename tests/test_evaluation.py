import pytest
from pyspark.sql import functions as F

from firmscope.functions.distributions import clopper_pearson
from firmscope.operators import metrics
from firmscope.operators.sampling import sample_size, train_test_split
from firmscope.plans import evaluation as E
from firmscope.plans.common import panel
from tests.oracle import assert_same

CASES = [
    (E.size_presence_roc, E.SIZE_PRESENCE_ROC_SQL),
    (E.size_presence_auc, E.SIZE_PRESENCE_AUC_SQL),
    (E.assets_density, E.ASSETS_DENSITY_SQL),
    (E.fee_scatter_bins, E.FEE_SCATTER_BINS_SQL),
    (E.pair_histograms, E.PAIR_HISTOGRAMS_SQL),
    (E.fee_correlation_matrix, E.FEE_CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium, odd, query, sql):
    for folder in (medium, odd):
        assert_same(query(spark, folder), folder, sql, rel=1e-6)


def test_confusion_statistics_golden_case():
    s = metrics.confusion_statistics(tp=20705, fp=4189, tn=7072, fn=2090)
    assert round(s["accuracy"], 4) == 0.8156
    assert (round(s["acc_low"], 4), round(s["acc_high"], 4)) == (0.8115, 0.8197)
    assert round(s["nir"], 4) == 0.6693
    assert round(s["kappa"], 4) == 0.5629
    assert round(s["sensitivity"], 4) == 0.9083
    assert round(s["specificity"], 4) == 0.6280
    assert round(s["ppv"], 4) == 0.8317
    assert round(s["npv"], 4) == 0.7719
    assert round(s["detection_rate"], 4) == 0.6080
    assert round(s["detection_prevalence"], 4) == 0.7310
    assert round(s["balanced_accuracy"], 4) == 0.7682
    assert s["acc_p"] < 2.2e-16 and s["mcnemar_p"] < 2.2e-16


def test_big4_confusion_counts_add_up(spark, medium):
    row = E.big4_presence_confusion(spark, medium).first()
    assert row.tp + row.fp + row.tn + row.fn == row.n == panel(spark, medium).count()
    low, high = clopper_pearson(row.tp + row.tn, row.n)
    assert abs(row.acc_low - low) < 1e-12 and row.acc_low <= row.accuracy <= row.acc_high


def test_auc_with_all_scores_equal_is_half(spark):
    df = spark.createDataFrame([(1, 5.0), (0, 5.0), (1, 5.0), (0, 5.0)], "label int, s double")
    row = metrics.roc_auc(df, F.col("label"), F.col("s")).first()
    assert row.auc == 0.5 and row.n_pos == 2 and row.n_neg == 2


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_sample_and_split_laws(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    fee_rows = panel(spark, folder).filter(F.col("AUDIT_FEES").isNotNull()).count()
    k = sample_size(fee_rows, 0.7)
    s = E.sample_rows(spark, folder)
    assert s.count() == k
    again = E.sample_rows(spark, folder).toPandas().sort_values(list(s.columns)).reset_index(drop=True)
    mine = s.toPandas().sort_values(list(s.columns)).reset_index(drop=True)
    assert again.equals(mine)
    split = E.train_test_split(spark, folder).toPandas()
    assert (split.split == "train").sum() == k and len(split) <= fee_rows
    # Whole rows are compared, so rows that differ in other columns only may stand on both sides.
    rows = E._fee_rows(spark, folder)
    whole = train_test_split(rows, 0.7, E.SEED, E.SPLIT_VALUES).toPandas()
    train = set(whole[whole.split == "train"].row_values)
    assert not train & set(whole[whole.split == "test"].row_values)
    dropped = rows.toPandas().set_index("row_id").row_values.drop(whole.row_id)
    assert set(dropped) <= train and len(whole) == len(split)


def test_sample_ignores_partitioning(spark, medium):
    from firmscope.operators.sampling import sample_fraction

    df = panel(spark, medium).withColumn("row_id", F.monotonically_increasing_id())
    a = sample_fraction(df, 0.3, 7, ["cid", "fyear", "datadate", "at"]).select("cid", "fyear", "at")
    shuffled = df.repartition(5, "at").withColumn("row_id", F.monotonically_increasing_id())
    b = sample_fraction(shuffled, 0.3, 7, ["cid", "fyear", "datadate", "at"]).select(
        "cid", "fyear", "at")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_sample_computes_its_input_once(spark):
    from firmscope.operators.sampling import sample_fraction

    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    df = spark.range(0, 1000, 1, 4).selectExpr("id AS row_id", "nullif(id % 7, 3) AS x").mapInPandas(counted, "row_id long, x long")
    rows = sample_fraction(df, 0.3, 7, ["x"]).collect()
    assert len({r.row_id for r in rows}) == len(rows) == 300
    assert seen.value == 1000
    assert sample_fraction(df.where("x > 9"), 0.3, 7, ["x"]).collect() == []
