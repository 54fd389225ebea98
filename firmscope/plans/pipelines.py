"""The cleaning recipe: raw panel to the 117-column model-ready table.

The layers follow the dependencies of the fills, so that every statistic
sees the fills made before it and the plan stays short:

1. row-wise: zero and empty-text defaults, the dividend rule, industry
   dummies, logs of assets and intangibles;
2. one aggregate by firm for all nineteen firm-mean fills and the mean of
   the sales log after its fill, then the derived equity and the sales log;
3. the sales-log repair, and the size tiles of assets, sales, intangibles and
   employees within each firm (or over the panel).  Firm means and tiles are
   found for a narrow table and joined to the whole rows once, on the row id;
   the result is written to the shared checkpoint folder;
4. small peer aggregates -- by size tile, industry x size tile, industry x
   sales tile, intangibles tile, industry and industry x employee tile --
   joined back; ratio fills, then the two caps;
5. the staff-expense fill by industry x employee tile;
6. the seven ratio features, with no row removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.columns import NEG_INF, divide, is_finite, log_or_neg_inf
from firmscope.operators.features import one_hot
from firmscope.operators.groups import attach_group_stats, attach_skewed_group_stats, join_by_row
from firmscope.operators.impute import cap_at_column
from firmscope.operators.ranking import ntiles_by_rank
from firmscope.plans.common import panel_with_row_id
from firmscope.plans.features import FINITE_REQUIRED, RATIOS, industry_levels
from firmscope.session import work_path
from firmscope.sources.panel import PANEL_COLUMNS, write_table

ZERO = ["d_fortune", "gdwl", "intan", "sstk", "txdb", "txp", "BIG4", "auop"]

# Firm-mean fills: column -> name of the firm-mean helper column.
FIRM_MEANS = {
    "prcc_f": "prcc_f_avg",
    "mv_crsp": "avg_mv_crsp_by_company",
    "lt": "avg_lt_by_company",
    "dlc": "avg_dlc_by_company",
    "lct": "avg_lct_by_company",
    **{c: f"avg_{c}_per_company" for c in (
        "capx", "dltt", "sale", "emp", "invt", "ni", "oiadp", "ppegt", "re", "rect", "xad",
        "xlr", "xrd", "xsga")},
}

# Peer-mean fills: column -> (group columns, helper name).
PEER_MEANS = {
    "mv_crsp": (["at_bins"], "avg_mv_crsp_by_bin"),
    "capx": (["FFI12_desc", "at_bins"], "avg_capx_by_industry_and_size"),
    "invt": (["FFI12_desc", "at_bins"], "avg_invt_by_bin_and_industry"),
    "ppegt": (["FFI12_desc", "at_bins"], "avg_ppegt_by_bin_and_industry"),
    "rect": (["FFI12_desc", "at_bins"], "avg_rect_by_bin_and_industry"),
    "emp": (["FFI12_desc", "sale_bins"], "avg_emp_by_bin_and_industry"),
    "xad": (["FFI12_desc", "sale_bins"], "avg_xad_by_sale_bins_and_industry"),
    "xsga": (["FFI12_desc", "sale_bins"], "avg_xsga_by_bin_and_industry"),
    "xrd": (["intan_bins"], "avg_xrd_by_intan_bin"),
}

# Industry ratio fills: column -> (base, row-ratio helper, industry-mean helper).
RATIO_FILLS = {
    "act": ("at", "act_at", "avg_act_at_by_industry"),
    "dlc": ("lt", "dlc_lt", "avg_dlc_lt"),
    "lct": ("lt", "lct_lt", "avg_lct_lt"),
    "re": ("ni", "re_ni", "avg_re_ni_per_industry"),
}

LOGS = ["at", "sale", "emp", "intan"]

#: Columns that no other column of the cleaned panel is derived from.
CARRIED = [
    "fyr", "busdesc", "e_score", "che", "cogs", "dp", "dvc", "gdwl", "ib", "intano", "oancf", "ppent",
    "sstk", "txdb", "txp", "xpr", "auop", "gc", "icmw", "NON_AUDIT_FEES", "restate",
]


def _tiles(df: DataFrame, values: dict[str, str], bins: str) -> DataFrame:
    by = ["cid"] if bins == "entity" else []
    return ntiles_by_rank(df, values, 10, by=by, tiebreak="row_id")


def _size_tiles(df: DataFrame, bins: str) -> DataFrame:
    """``row_id`` and ``cid`` with the four size tiles.  Employees are ranked with missing ones filled by the peers'
    mean, which depends on the sales tiles."""
    by, mean = PEER_MEANS["emp"]
    narrow = df.select("row_id", "cid", "FFI12_desc", "log_at", "log_sale", "log_intan", "emp")
    tiled = _tiles(narrow, {"at_bins": "log_at", "sale_bins": "log_sale", "intan_bins": "log_intan"}, bins)
    path = work_path(df.sparkSession, "size_tiles")
    write_table(tiled.drop("log_at", "log_sale", "log_intan"), path)
    tiled = attach_group_stats(df.sparkSession.read.parquet(path), by, {mean: F.avg("emp")})
    tiled = tiled.withColumn("log_emp", log_or_neg_inf(F.coalesce("emp", mean)))
    return _tiles(tiled, {"emp_bins": "log_emp"}, bins).select("row_id", "cid", "at_bins", "sale_bins", "intan_bins", "emp_bins")


def _mean_log_after_fill(mean: str) -> Column:
    """Mean log of a firm's sales once its missing ones hold the firm's mean:
    the logs there are, and the log of the mean once for each missing row."""
    log_mean = log_or_neg_inf(mean)
    filled = F.when(log_mean.isNotNull(), F.col("_no_sale")).otherwise(0)
    total = F.coalesce("_log_sum", F.lit(0.0)) + F.when(filled > 0, filled * log_mean).otherwise(0.0)
    return F.try_divide(total, (F.col("_log_n") + filled).cast("double"))


def _fill_by_firm(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing values as the firm's mean, and the log of sales, which is the firm's mean log (-Inf
    included, as in the recipe) where sales are missing or zero."""
    df = df.withColumns({c: F.coalesce(F.col(c), F.col(FIRM_MEANS[c])) for c in columns})
    log_sale = log_or_neg_inf("sale")
    bad = log_sale.isNull() | (log_sale == F.lit(NEG_INF))
    return df.withColumn("log_sale", F.when(bad, F.col("avg_log_sale_per_company")).otherwise(log_sale))


def clean_panel_frame(raw: DataFrame, levels: list[str], bins: str = "entity", carried: bool = True) -> DataFrame:
    """Apply the cleaning recipe to a panel that carries a unique ``row_id``.

    ``bins='entity'`` ranks size tiles within each firm, as the original
    recipe executes; ``'global'`` ranks them over the whole panel, as its
    comments describe.  Without ``carried`` the ``CARRIED`` columns are left out
    where the panel is read, so that they are not shuffled and written."""
    spark = raw.sparkSession
    if not carried:
        raw = raw.drop(*CARRIED)
    # 1. row-wise defaults, dummies and the first logs
    df = raw.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(raw.schema[c].dataType)
                          for c in ZERO if c in raw.columns})
    if carried:
        df = df.withColumns({
            "dvc": F.when(F.col("dvc").isNull() | (F.col("dvc") < 0), F.lit(0.0)).otherwise(F.col("dvc")),
            "busdesc": F.coalesce(F.col("busdesc"), F.lit("")),
        })
    df = one_hot(df, "FFI12_desc", levels)
    df = df.withColumns({"log_at": log_or_neg_inf("at"), "log_intan": log_or_neg_inf("intan")})

    # 2. one aggregate by firm for all means; a filer with very many rows is
    #    spread over all tasks
    log_sale = log_or_neg_inf("sale")
    narrow = df.select("row_id", "cid", "FFI12_desc", "log_at", "log_intan", "sale", "emp")
    narrow = attach_skewed_group_stats(narrow, ["cid"], {
        **{mean: F.avg(col) for col, mean in FIRM_MEANS.items()},
        "_log_sum": F.sum(log_sale), "_log_n": F.count(log_sale),
        "_no_sale": F.count_if(F.col("sale").isNull())}, source=df)
    narrow = narrow.withColumn("avg_log_sale_per_company", _mean_log_after_fill(FIRM_MEANS["sale"]))

    # 3. tiles, and one join of whole rows
    tiles = _size_tiles(_fill_by_firm(narrow, ["sale", "emp"]), bins)
    df = join_by_row(df, narrow.select("row_id", "cid", *FIRM_MEANS.values(), "avg_log_sale_per_company"), tiles, near="cid")
    df = _fill_by_firm(df, list(FIRM_MEANS)).withColumn("ceq", F.col("at") - F.col("lt"))
    path = work_path(spark, "clean_layer3")
    write_table(df, path)
    df = spark.read.parquet(path)

    # 4. peer means from the firm-filled table, ratio fills, caps; every
    #    aggregate reads the written table, none repeats an earlier join
    df = df.withColumns({ratio: divide(col, base) for col, (base, ratio, _) in RATIO_FILLS.items()})
    firm_filled = df
    groups: dict[tuple[str, ...], dict] = {}
    for col, (by, name) in PEER_MEANS.items():
        groups.setdefault(tuple(by), {})[name] = F.avg(col)
    groups[("FFI12_desc", "emp_bins")] = {"avg_xlr_by_bin_and_industry": F.avg("xlr")}
    groups[("FFI12_desc",)] = {
        mean: F.avg(F.when(is_finite(ratio), F.col(ratio)))
        for _, (_, ratio, mean) in RATIO_FILLS.items()}
    for by, stats in groups.items():
        df = attach_group_stats(df, list(by), stats, source=firm_filled)
    fills = {}
    for col, (_, name) in PEER_MEANS.items():
        bad = F.col(col).isNull() | (F.col(col) < 0) if col == "capx" else F.col(col).isNull()
        fills[col] = F.when(bad, F.col(name)).otherwise(F.col(col))
    df = df.withColumns(fills)
    df = df.withColumns({col: F.coalesce(F.col(col), F.col(base) * F.col(mean))
                         for col, (base, _, mean) in RATIO_FILLS.items()})
    df = df.withColumn("nca", F.col("at") - F.col("act"))
    df = cap_at_column(df, "invt", F.col("act"))
    df = cap_at_column(df, "ppegt", F.col("nca"))

    # 5. the staff-expense fill
    df = df.withColumn("log_emp", log_or_neg_inf("emp"))
    df = df.withColumn("xlr", F.coalesce(F.col("xlr"), F.col("avg_xlr_by_bin_and_industry")))

    # 6. features, nothing filtered
    df = df.withColumns({"td": F.col("dltt") + F.col("dlc"), "te": F.col("ceq") + F.col("re")})
    df = df.withColumns({n: divide(a, b) for n, (a, b) in RATIOS.items()})

    helpers = [
        *FIRM_MEANS.values(), "avg_log_sale_per_company",
        *[name for _, name in PEER_MEANS.values()], "avg_xlr_by_bin_and_industry",
        *[r for _, r, _ in RATIO_FILLS.values()], *[m for _, _, m in RATIO_FILLS.values()],
        *[f"log_{c}" for c in LOGS], *[f"{c}_bins" for c in LOGS], "nca",
    ]
    dummies = [f"FFI12_desc{lv}" for lv in levels]
    return df.select(*[c for c in PANEL_COLUMNS if c in raw.columns], *dummies, *helpers, "td", "te", *RATIOS)


def clean_panel(spark: SparkSession, folder: str, bins: str = "entity", carried: bool = True) -> DataFrame:
    """The cleaned 117-column panel: every input row kept.  ``carried`` is explained at ``clean_panel_frame``."""
    raw = panel_with_row_id(spark, folder)
    return clean_panel_frame(raw, industry_levels(raw), bins, carried)


def model_ready_fee_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The modelling input: the cleaned panel without the rows whose first
    four ratio features are not finite, written whole and as the rows with a
    fee; returns the written rows with a fee."""
    cleaned = clean_panel(spark, folder)
    cond = F.lit(True)
    for c in FINITE_REQUIRED:
        cond = cond & is_finite(c)
    out_dir = out_dir or work_path(spark, "model_ready")
    write_table(cleaned.filter(cond), f"{out_dir}/cleaned.parquet")
    kept = spark.read.parquet(f"{out_dir}/cleaned.parquet")
    write_table(kept.filter(F.col("AUDIT_FEES").isNotNull()), f"{out_dir}/with_fee.parquet")
    return spark.read.parquet(f"{out_dir}/with_fee.parquet")
