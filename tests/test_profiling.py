import pytest

from firmscope.plans import profiling as P
from tests.oracle import assert_same

CASES = [
    (P.panel_shape, P.PANEL_SHAPE_SQL),
    (P.panel_load_report, P.PANEL_LOAD_REPORT_SQL),
    (P.numeric_summary, P.NUMERIC_SUMMARY_SQL),
    (P.negative_counts, P.NEGATIVE_COUNTS_SQL),
    (P.distinct_industries, P.DISTINCT_INDUSTRIES_SQL),
    (P.industry_counts, P.INDUSTRY_COUNTS_SQL),
    (P.industry_means, P.INDUSTRY_MEANS_SQL),
    (P.filings_per_firm_histogram, P.FILINGS_PER_FIRM_HISTOGRAM_SQL),
    (P.top_fee_filings, P.TOP_FEE_FILINGS_SQL),
    (P.keyword_search, P.KEYWORD_SEARCH_SQL),
    (P.panel_csv_exchange, P.PANEL_CSV_EXCHANGE_SQL),
    (P.first_filing_per_text, P.FIRST_FILING_PER_TEXT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium, odd, query, sql):
    for folder in (medium, odd):
        assert_same(query(spark, folder), folder, sql)
