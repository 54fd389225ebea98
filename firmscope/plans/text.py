"""Text plans over business descriptions and the sentiment lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.columns import is_present
from firmscope.functions.text import STRIP_CHARS, clean_text, joined_text
from firmscope.operators import text as T
from firmscope.plans.common import ROW_KEY, lexicon_raw, n, panel, stop_words
from firmscope.session import work_path
from firmscope.sources import lexicon as lex
from firmscope.sources.panel import write_table
from firmscope.sources.term_matrix import write_wide_term_matrix

KEY_SQL = "cid, fyear, datadate"

# ---------------------------------------------------------------- reference SQL pieces
_WS = r"\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_STRIP_SQL = STRIP_CHARS.replace("'", "''")


def _clean_sql(text: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({text}, '[^{_WS}]+'), "
            f"lambda t: lower(trim(t, '{_STRIP_SQL}'))), ' ')")


def _terms_sql(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{N}}_]{{2,}}')"


_JOINED_SQL = "coalesce(busdesc, '') || ' ' || FFI12_desc"
_STOPS_SQL = "(SELECT DISTINCT lower(trim(word)) AS word FROM stop_words)"


def _stops(spark: SparkSession, folder: str) -> DataFrame:
    return lex.stopword_set(stop_words(spark, folder), "lower")


def _materialize(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = work_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- descriptions


def description_text(spark: SparkSession, folder: str) -> DataFrame:
    """Description and industry joined, then normalised for term counting."""
    df = panel(spark, folder).select(*ROW_KEY, joined_text("busdesc", "FFI12_desc").alias("text"))
    return df.withColumn("clean", clean_text("text"))


DESCRIPTION_TEXT_SQL = f"""
SELECT {KEY_SQL}, text, {_clean_sql('text')} AS clean
FROM (SELECT {KEY_SQL}, {_JOINED_SQL} AS text FROM firm_years)
"""


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each term over every row, and distinct descriptions using it."""
    texts = panel(spark, folder).filter(F.col("busdesc").isNotNull()).groupBy("busdesc").agg(
        F.count(F.lit(1)).alias("mult"))
    # Distinct texts get ids in a written table, so later shuffles move longs.
    texts = _materialize(texts.withColumn("doc_id", F.monotonically_increasing_id()), "term_docs")
    per_doc = T.term_counts(texts, "doc_id", "busdesc")
    weighted = per_doc.join(texts.select("doc_id", "mult"), "doc_id")
    return weighted.groupBy("term").agg(
        F.sum(F.col("n") * F.col("mult")).cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_docs"))


TERM_FREQUENCIES_SQL = f"""
WITH t AS (SELECT busdesc, count(*) AS mult FROM firm_years WHERE busdesc IS NOT NULL GROUP BY 1),
o AS (SELECT busdesc, mult, unnest({_terms_sql('busdesc')}) AS term FROM t),
d AS (SELECT busdesc, term, mult, count(*) AS k FROM o GROUP BY 1, 2, 3)
SELECT term, sum(k * mult)::BIGINT AS n, count(*)::BIGINT AS n_docs FROM d GROUP BY term
"""


def stopword_filtered_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per firm description with the listed stop words removed."""
    docs = panel(spark, folder).filter(F.col("busdesc").isNotNull()).select(
        "cid", "busdesc").distinct()
    docs = _materialize(docs.withColumn("doc_id", F.monotonically_increasing_id()), "firm_docs")
    counts = T.remove_stopwords(T.term_counts(docs, "doc_id", "busdesc"), _stops(spark, folder))
    return counts.join(docs, "doc_id").select("cid", "busdesc", "term", F.col("n").cast("bigint"))


STOPWORD_FILTERED_TERMS_SQL = f"""
WITH d AS (SELECT DISTINCT cid, busdesc FROM firm_years WHERE busdesc IS NOT NULL),
o AS (SELECT cid, busdesc, unnest({_terms_sql('busdesc')}) AS term FROM d)
SELECT cid, busdesc, term, count(*)::BIGINT AS n FROM o
WHERE term NOT IN {_STOPS_SQL} GROUP BY 1, 2, 3
"""


def unique_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the fee-level term model, materialised with a ``doc_id``:
    one per distinct cleaned description among filings with a fee."""
    rows = panel(spark, folder).filter(is_present("AUDIT_FEES")).select(
        clean_text(joined_text("busdesc", "FFI12_desc")).alias("clean"), "AUDIT_FEES")
    docs = rows.groupBy("clean").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.avg("AUDIT_FEES").alias("mean_fee"))
    docs = _materialize(docs.withColumn("doc_id", F.monotonically_increasing_id()), "fee_docs")
    cut = docs.agg(F.avg("mean_fee")).first()[0]
    return docs.withColumn("label", (F.col("mean_fee") > F.lit(cut)).cast("int"))


def unique_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """One document per distinct cleaned description among filings with a
    fee, with its mean fee and high-fee label."""
    return unique_documents(spark, folder).select("clean", "n_rows", "mean_fee", "label")


_UNIQUE_SQL = f"""
SELECT clean, n_rows, mean_fee, (mean_fee > avg(mean_fee) OVER ())::INT AS label
FROM (SELECT clean, count(*)::BIGINT AS n_rows, avg(fee) AS mean_fee
      FROM (SELECT {_clean_sql(_JOINED_SQL)} AS clean, {n('AUDIT_FEES')} AS fee FROM firm_years
            WHERE {n('AUDIT_FEES')} IS NOT NULL) GROUP BY clean)
"""
UNIQUE_DESCRIPTIONS_SQL = _UNIQUE_SQL


def presence_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per distinct raw text, flagged if any filing has a fee."""
    rows = panel(spark, folder).select(joined_text("busdesc", "FFI12_desc").alias("text"),
                                       is_present("AUDIT_FEES").cast("int").alias("present"))
    return rows.groupBy("text").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.max("present").cast("int").alias("label"))


PRESENCE_DOCUMENTS_SQL = f"""
SELECT {_JOINED_SQL} AS text, count(*)::BIGINT AS n_rows,
       max(({n('AUDIT_FEES')} IS NOT NULL)::INT)::INT AS label
FROM firm_years GROUP BY 1
"""

# ---------------------------------------------------------------- fee-level term model

FEE_MAX_DF = 0.01
FEE_ALPHA = 0.5


def fee_model_counts(spark: SparkSession, folder: str, max_df: float = FEE_MAX_DF):
    """Documents, their stop-word-free term counts and the pruned vocabulary."""
    docs = unique_documents(spark, folder)
    counts = T.remove_stopwords(T.term_counts(docs, "doc_id", "clean"), _stops(spark, folder))
    # The counts feed the vocabulary, the model and the export: write them once.
    counts = _materialize(counts, "fee_counts")
    d = docs.count()
    vocab = T.prune_vocabulary(counts, d, max_df)
    return docs, counts, vocab


def vocabulary_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of the deduplicated fee documents in at most 1% of them."""
    _, _, vocab = fee_model_counts(spark, folder)
    return vocab.select("term", F.col("df").cast("bigint"), F.col("n").cast("bigint"))


_FEE_COUNTS_SQL = f"""
u AS ({_UNIQUE_SQL}),
o AS (SELECT clean, label, unnest({_terms_sql('clean')}) AS term FROM u),
c AS (SELECT clean, label, term, count(*) AS n FROM o
      WHERE term NOT IN {_STOPS_SQL} GROUP BY 1, 2, 3),
v AS (SELECT term, count(*)::BIGINT AS df, sum(n)::BIGINT AS n FROM c GROUP BY term
      HAVING count(*) <= {FEE_MAX_DF} * (SELECT count(*) FROM u))"""

VOCABULARY_PRUNE_SQL = f"WITH {_FEE_COUNTS_SQL}\nSELECT term, df, n FROM v"


def naive_bayes_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes word probabilities per fee class for every kept term."""
    docs, counts, vocab = fee_model_counts(spark, folder)
    return T.naive_bayes_terms(counts, docs.select("doc_id", "label"), vocab, "doc_id", FEE_ALPHA)


_NB_SQL = f"""
labels AS (SELECT DISTINCT label FROM u),
g AS (SELECT v.term, labels.label FROM v, labels),
k AS (SELECT g.term, g.label, coalesce(sum(c.n), 0)::BIGINT AS n_tc FROM g
      LEFT JOIN c ON c.term = g.term AND c.label = g.label GROUP BY 1, 2),
nb AS (SELECT term, label::INT AS label, n_tc,
              (n_tc + {FEE_ALPHA}) / (sum(n_tc) OVER (PARTITION BY label)
                                      + {FEE_ALPHA} * (SELECT count(*) FROM v)) AS prob FROM k)"""

NAIVE_BAYES_TERMS_SQL = f"WITH {_FEE_COUNTS_SQL},{_NB_SQL}\nSELECT term, label, n_tc, prob, ln(prob) AS log_prob FROM nb"


def description_fee_class(spark: SparkSession, folder: str) -> DataFrame:
    """Whether descriptions that no filing with a fee has read like those of high-fee firms, judged by
    the words of the descriptions with one."""
    docs, counts, vocab = fee_model_counts(spark, folder)
    probs = T.naive_bayes_terms(counts, docs.select("doc_id", "label"), vocab, "doc_id", FEE_ALPHA)
    rows = panel(spark, folder).select(clean_text(joined_text("busdesc", "FFI12_desc")).alias("clean"),
                                       is_present("AUDIT_FEES").alias("present"))
    new = rows.groupBy("clean").agg(F.count(F.lit(1)).alias("n_rows"), F.max("present").alias("seen")).where("not seen")
    new = _materialize(new.select("clean", "n_rows", F.monotonically_increasing_id().alias("doc_id")), "new_docs")
    scored = T.naive_bayes_scores(new, T.term_counts(new, "doc_id", "clean"), probs, docs, "doc_id")
    return scored.select("clean", "n_rows", "p_high", (F.col("p_high") > 0.5).cast("int").alias("label"))


DESCRIPTION_FEE_CLASS_SQL = f"""
WITH {_FEE_COUNTS_SQL},{_NB_SQL},
w AS (SELECT term, sum(CASE WHEN label = 1 THEN ln(prob) ELSE -ln(prob) END) AS weight FROM nb GROUP BY term),
new AS (SELECT {_clean_sql(_JOINED_SQL)} AS clean, count(*)::BIGINT AS n_rows FROM firm_years GROUP BY 1
        HAVING count({n('AUDIT_FEES')}) = 0),
t AS (SELECT clean, unnest({_terms_sql('clean')}) AS term FROM new),
odds AS (SELECT clean, sum(weight) AS odds FROM t JOIN w USING (term) GROUP BY clean),
p AS (SELECT clean, n_rows, 1 / (1 + exp(-(coalesce(odds, 0) + (SELECT ln(sum(label) / sum(1 - label)) FROM u)))) AS p_high
      FROM new LEFT JOIN odds USING (clean))
SELECT clean, n_rows, p_high, (p_high > 0.5)::INT AS label FROM p
"""

_TOP_SQL = """
top AS (SELECT label, (row_number() OVER (PARTITION BY label ORDER BY prob DESC, term))::INT AS rank,
               term, prob FROM nb QUALIFY rank <= 10)
SELECT top.label, top.rank, top.term, top.prob, o.prob AS other_prob
FROM top LEFT JOIN nb o ON o.term = top.term AND o.label <> top.label"""

FEE_TERMS_SQL = f"WITH {_FEE_COUNTS_SQL},{_NB_SQL},{_TOP_SQL}"


def fee_terms(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ten words most typical of high-fee and of low-fee descriptions.

    Also writes the document-term counts with their labels."""
    docs, counts, vocab = fee_model_counts(spark, folder)
    out_dir = out_dir or work_path(spark, "fee_terms")
    labelled = counts.join(vocab.select("term"), "term", "left_semi").join(
        docs.select("doc_id", "clean", "mean_fee", "label"), "doc_id")
    write_table(labelled.select("clean", "term", F.col("n").cast("bigint"), "mean_fee", "label"),
                f"{out_dir}/doc_term_counts.parquet")
    probs = T.naive_bayes_terms(counts, docs.select("doc_id", "label"), vocab, "doc_id", FEE_ALPHA)
    return T.top_terms_per_class(probs, 10)


def fee_keywords(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """The ten fee-level words per label, as a small driver-side list."""
    docs, counts, vocab = fee_model_counts(spark, folder)
    probs = T.naive_bayes_terms(counts, docs.select("doc_id", "label"), vocab, "doc_id", FEE_ALPHA)
    top = T.top_terms_per_class(probs, 10).collect()
    out: dict[int, list[str]] = {}
    for r in top:
        out.setdefault(r["label"], []).append(r["term"])
    return out


def fee_term_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Filings with a fee whose description contains any of a label's ten
    words, per label and industry."""
    keywords = fee_keywords(spark, folder)
    rows = panel(spark, folder).filter(is_present("AUDIT_FEES"))
    if not keywords:
        return rows.select(F.lit(0).alias("label"), "FFI12_desc",
                           F.lit(0).cast("bigint").alias("n_rows")).limit(0)
    return T.keyword_hits_by_group(rows, "busdesc", keywords, "FFI12_desc")


FEE_TERM_INDUSTRIES_SQL = f"""
WITH {_FEE_COUNTS_SQL},{_NB_SQL},
top AS (SELECT label, term FROM nb
        QUALIFY row_number() OVER (PARTITION BY label ORDER BY prob DESC, term) <= 10),
r AS (SELECT lower(busdesc) AS t, FFI12_desc FROM firm_years WHERE {n('AUDIT_FEES')} IS NOT NULL),
h AS (SELECT DISTINCT r.rowid_ AS rid, top.label, r.FFI12_desc
      FROM (SELECT row_number() OVER () AS rowid_, * FROM r) r JOIN top ON strpos(r.t, top.term) > 0)
SELECT label::INT AS label, FFI12_desc, count(*)::BIGINT AS n_rows FROM h GROUP BY 1, 2
"""


def term_matrix_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fee-level document-term counts, long; also written wide as CSV with one
    zero-filled column per term and the fee last."""
    docs, counts, vocab = fee_model_counts(spark, folder)
    long = counts.join(vocab.select("term"), "term", "left_semi").join(
        docs.select("doc_id", "clean", "mean_fee"), "doc_id")
    long = long.select("doc_id", "clean", "term", F.col("n").cast("bigint"), "mean_fee")
    long = _materialize(long, "term_long")
    out_dir = out_dir or work_path(spark, "term_matrix")
    write_wide_term_matrix(long, vocab.select("term"), docs.select("doc_id", "mean_fee"),
                           f"{out_dir}/wide_csv", id_col="doc_id", value_col="mean_fee")
    return long.select("clean", "term", "n", "mean_fee")


TERM_MATRIX_EXPORT_SQL = f"""
WITH {_FEE_COUNTS_SQL}
SELECT c.clean, c.term, c.n::BIGINT AS n, u.mean_fee FROM c JOIN u ON u.clean = c.clean
WHERE c.term IN (SELECT term FROM v)
"""

# ---------------------------------------------------------------- presence term model

PRESENCE_MAX_DF = 0.001
PRESENCE_ALPHA = 1.0


def presence_terms(spark: SparkSession, folder: str, max_df: float = PRESENCE_MAX_DF) -> DataFrame:
    """Ten words most typical of firms that report a fee and of those that do not.

    Deduplicates on the raw text first, then cleans each document."""
    docs = presence_documents(spark, folder)
    docs = _materialize(docs.withColumn("doc_id", F.monotonically_increasing_id()), "presence_docs")
    docs = docs.withColumn("clean", clean_text("text"))
    counts = T.remove_stopwords(T.term_counts(docs, "doc_id", "clean"), _stops(spark, folder))
    counts = _materialize(counts, "presence_counts")
    vocab = T.prune_vocabulary(counts, docs.count(), max_df)
    probs = T.naive_bayes_terms(counts, docs.select("doc_id", "label"), vocab, "doc_id",
                                PRESENCE_ALPHA)
    return T.top_terms_per_class(probs, 10)


PRESENCE_TERMS_SQL = f"""
WITH u AS (SELECT {_JOINED_SQL} AS text, max(({n('AUDIT_FEES')} IS NOT NULL)::INT) AS label
           FROM firm_years GROUP BY 1),
o AS (SELECT text, label, unnest({_terms_sql(_clean_sql('text'))}) AS term FROM u),
c AS (SELECT text, label, term, count(*) AS n FROM o WHERE term NOT IN {_STOPS_SQL} GROUP BY 1, 2, 3),
v AS (SELECT term FROM c GROUP BY term
      HAVING count(*) <= {PRESENCE_MAX_DF} * (SELECT count(*) FROM u)),
labels AS (SELECT DISTINCT label FROM u),
g AS (SELECT v.term, labels.label FROM v, labels),
k AS (SELECT g.term, g.label, coalesce(sum(c.n), 0)::BIGINT AS n_tc FROM g
      LEFT JOIN c ON c.term = g.term AND c.label = g.label GROUP BY 1, 2),
nb AS (SELECT term, label::INT AS label, n_tc,
              (n_tc + {PRESENCE_ALPHA}) / (sum(n_tc) OVER (PARTITION BY label)
                                           + {PRESENCE_ALPHA} * (SELECT count(*) FROM v)) AS prob FROM k),
{_TOP_SQL.strip()}
"""

# ---------------------------------------------------------------- lexicon


def loaded_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    raw = lexicon_raw(spark, folder)
    lex.validate_lexicon(raw)
    return lex.load_lexicon(raw, stop_words(spark, folder))


def lexicon_load(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Typed lexicon, one record per word; written, then returned from disk."""
    out_path = out_path or work_path(spark, "lexicon")
    write_table(loaded_lexicon(spark, folder), out_path)
    return spark.read.parquet(out_path)


_LEX_FIELDS = ["sequence_number", "word_count", "word_proportion", "average_proportion",
               "std_dev_prop", "doc_count", *lex.CATEGORIES, "syllables", "source"]
_LEX_ZERO = {"word_count", "word_proportion", "std_dev_prop", "doc_count", *lex.CATEGORIES}

_LEXICON_SQL = f"""
l AS (SELECT upper(trim(word)) AS word, {", ".join(
    f"coalesce({c}, 0) AS {c}" if c in _LEX_ZERO else c for c in _LEX_FIELDS)}
      FROM lexicon QUALIFY row_number() OVER (PARTITION BY upper(trim(word))
                                              ORDER BY sequence_number DESC) = 1),
lx AS (SELECT l.*, (l.word IN (SELECT upper(trim(word)) FROM stop_words)) AS stopword FROM l)"""

LEXICON_LOAD_SQL = f"WITH {_LEXICON_SQL}\nSELECT * FROM lx"


def lexicon_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every (word, category) whose field is non-zero, removals included."""
    return lex.lexicon_categories(loaded_lexicon(spark, folder))


_CATS_SQL = "\nUNION ALL\n".join(
    f"SELECT word, '{c}' AS category, {c}::INT AS value FROM lx WHERE {c} <> 0"
    for c in lex.CATEGORIES)

LEXICON_CATEGORIES_SQL = f"WITH {_LEXICON_SQL}\n{_CATS_SQL}"


def lexicon_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lex.lexicon_summary(loaded_lexicon(spark, folder))


LEXICON_SUMMARY_SQL = f"""WITH {_LEXICON_SQL}
SELECT count(*)::BIGINT AS n_words, count(*) FILTER (WHERE stopword)::BIGINT AS n_stopwords,
       {", ".join(f"count(*) FILTER (WHERE {c} <> 0)::BIGINT AS n_{c}" for c in lex.CATEGORIES)},
       sum(doc_count)::BIGINT AS total_doc_count
FROM lx
"""


def description_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment hits per category in each distinct description."""
    docs = panel(spark, folder).filter(F.col("busdesc").isNotNull()).select("busdesc").distinct()
    docs = _materialize(docs.withColumn("doc_id", F.monotonically_increasing_id()), "sent_docs")
    counts = T.term_counts(docs, "doc_id", "busdesc")
    scored = T.lexicon_score(counts, lexicon_categories(spark, folder), "doc_id")
    return scored.join(docs, "doc_id").select("busdesc", "category", "hits", "n_terms")


DESCRIPTION_SENTIMENT_SQL = f"""
WITH {_LEXICON_SQL},
cats AS ({_CATS_SQL}),
d AS (SELECT DISTINCT busdesc FROM firm_years WHERE busdesc IS NOT NULL),
o AS (SELECT busdesc, unnest({_terms_sql('busdesc')}) AS term FROM d),
tot AS (SELECT busdesc, count(*) AS n_terms FROM o GROUP BY 1),
h AS (SELECT o.busdesc, cats.category, count(*) AS hits FROM o JOIN cats ON upper(o.term) = cats.word
      GROUP BY 1, 2)
SELECT h.busdesc, h.category, h.hits::BIGINT AS hits, tot.n_terms::BIGINT AS n_terms
FROM h JOIN tot USING (busdesc) WHERE h.hits > 0
"""


def fee_level_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The tone of high-fee and low-fee descriptions: how many of their words are in each category."""
    docs = unique_documents(spark, folder)
    counts = T.term_counts(docs, "doc_id", "clean").join(docs.select("doc_id", "label"), "doc_id")
    counts = _materialize(counts.groupBy("label", "term").agg(F.sum("n").alias("n")), "label_terms")
    hits = T.lexicon_score(counts, lexicon_categories(spark, folder), "label").select("label", "category", "hits")
    sizes = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs")).join(
        counts.groupBy("label").agg(F.sum("n").alias("n_terms")), "label", "left")
    every = sizes.withColumn("category", F.explode(F.array(*map(F.lit, lex.CATEGORIES))))
    out = every.join(hits, ["label", "category"], "left").fillna(0, ["hits", "n_terms"])
    return out.select("label", "category", "n_docs", F.col("n_terms").cast("bigint"), F.col("hits").cast("bigint"),
                      F.try_divide(F.col("hits").cast("double"), F.col("n_terms")).alias("share"))


FEE_LEVEL_SENTIMENT_SQL = f"""
WITH {_LEXICON_SQL},
cats AS ({_CATS_SQL}),
u AS ({_UNIQUE_SQL}),
o AS (SELECT label, unnest({_terms_sql('clean')}) AS term FROM u),
s AS (SELECT label, count(*) AS n_docs, (SELECT count(*) FROM o WHERE o.label = u.label) AS n_terms FROM u GROUP BY label),
h AS (SELECT label, category, count(*) AS hits FROM o JOIN cats ON upper(term) = word GROUP BY 1, 2),
g AS (SELECT s.*, unnest({list(lex.CATEGORIES)}) AS category FROM s)
SELECT label, category, n_docs::BIGINT AS n_docs, n_terms::BIGINT AS n_terms, coalesce(hits, 0)::BIGINT AS hits,
       coalesce(hits, 0) / nullif(n_terms, 0)::DOUBLE AS share
FROM g LEFT JOIN h USING (label, category)
"""
