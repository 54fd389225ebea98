import pytest

from firmscope.plans import features as FE
from firmscope.plans import repair as R
from tests.oracle import assert_same

CASES = [
    (R.firm_group_means, R.FIRM_GROUP_MEANS_SQL),
    (R.firm_mean_fill, R.FIRM_MEAN_FILL_SQL),
    (R.peer_mean_fill, R.PEER_MEAN_FILL_SQL),
    (R.industry_ratio_fill, R.INDUSTRY_RATIO_FILL_SQL),
    (R.capx_invalid_fill, R.CAPX_INVALID_FILL_SQL),
    (R.cascade_fill, R.CASCADE_FILL_SQL),
    (R.zero_fill_defaults, R.ZERO_FILL_DEFAULTS_SQL),
    (R.dividend_fill, R.DIVIDEND_FILL_SQL),
    (R.asset_caps, R.ASSET_CAPS_SQL),
    (R.constraint_violations, R.CONSTRAINT_VIOLATIONS_SQL),
    (R.balance_derivations, R.BALANCE_DERIVATIONS_SQL),
    (FE.log_size_features, FE.LOG_SIZE_FEATURES_SQL),
    (FE.log1p_features, FE.LOG1P_FEATURES_SQL),
    (FE.industry_dummies, FE.INDUSTRY_DUMMIES_SQL),
    (FE.fee_presence_label, FE.FEE_PRESENCE_LABEL_SQL),
    (FE.high_fee_label, FE.HIGH_FEE_LABEL_SQL),
    (FE.build_features, FE.BUILD_FEATURES_SQL),
    (FE.size_decile_within_firm, FE.SIZE_DECILE_WITHIN_FIRM_SQL),
    (FE.size_decile_global, FE.SIZE_DECILE_GLOBAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium, odd, query, sql):
    for folder in (medium, odd):
        assert_same(query(spark, folder), folder, sql)
