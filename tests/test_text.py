import pytest
from firmscope.plans import text as X
from tests.oracle import assert_same

CASES = [
    (X.description_text, X.DESCRIPTION_TEXT_SQL),
    (X.term_frequencies, X.TERM_FREQUENCIES_SQL),
    (X.stopword_filtered_terms, X.STOPWORD_FILTERED_TERMS_SQL),
    (X.unique_descriptions, X.UNIQUE_DESCRIPTIONS_SQL),
    (X.presence_documents, X.PRESENCE_DOCUMENTS_SQL),
    (X.vocabulary_prune, X.VOCABULARY_PRUNE_SQL),
    (X.naive_bayes_terms, X.NAIVE_BAYES_TERMS_SQL),
    (X.fee_terms, X.FEE_TERMS_SQL),
    (X.fee_term_industries, X.FEE_TERM_INDUSTRIES_SQL),
    (X.term_matrix_export, X.TERM_MATRIX_EXPORT_SQL),
    (X.presence_terms, X.PRESENCE_TERMS_SQL),
    (X.lexicon_load, X.LEXICON_LOAD_SQL),
    (X.lexicon_categories, X.LEXICON_CATEGORIES_SQL),
    (X.lexicon_summary, X.LEXICON_SUMMARY_SQL),
    (X.description_sentiment, X.DESCRIPTION_SENTIMENT_SQL),
    (X.description_fee_class, X.DESCRIPTION_FEE_CLASS_SQL),
    (X.fee_level_sentiment, X.FEE_LEVEL_SENTIMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium, odd, query, sql):
    for folder in (medium, odd):
        assert_same(query(spark, folder), folder, sql)
