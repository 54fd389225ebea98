"""The corpus operators over a folder of tables: ``documents``, ``embeddings``, ``pages``, ``benchmark``.

Each query takes ``(spark, folder)`` and applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.llm.benchmark_leaks import find_leaks
from firmscope.llm.fingerprints import fingerprint_components
from firmscope.llm.fuzzy_lines import remove_repeated_lines
from firmscope.llm.language import fit_language_model, identify_language, load_pieces
from firmscope.llm.licences import scan_licences
from firmscope.llm.packing import pack, token_pieces
from firmscope.llm.page_text import extract_main_text
from firmscope.llm.repeated_bytes import remove_repeated_bytes
from firmscope.llm.sentence_spans import remove_repeated_spans
from firmscope.llm.vectors import close_vectors
from firmscope.llm.web_archive import read_archive, write_archive
from firmscope.session import work_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """A quarter of the documents, by a hash of the id, that no model is fitted on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences of passages that came earlier in the corpus."""
    return remove_repeated_spans(table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licences(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, predicted by a model that is fitted on the other three quarters."""
    docs = table(spark, folder, "documents")
    model = fit_language_model(docs.where(~is_held_out()), load_pieces(vocabulary_file("piece_bpe_32k.model")))
    predicted = identify_language(docs, model)
    return predicted.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.98."""
    return close_vectors(table(spark, folder, "embeddings"), 0.98)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents, and groups within 4 bits of each other."""
    marked = fingerprint_components(table(spark, folder, "documents"), shingle=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.select("doc_id", digits.alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that came earlier in the corpus, also slightly changed."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that came earlier, as a digest."""
    kept = remove_repeated_bytes(table(spark, folder, "documents"), 100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document goes in sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = token_pieces(docs, vocabulary_file("word_bpe_49k.json"), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages as a WARC archive with each body stored once, and list what it holds."""
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload"))
    archive = work_path(spark, "pages-archive")
    write_archive(pages, archive, date="2020-01-01T00:00:00Z")
    listed = read_archive(spark, archive, with_payload=False)
    return listed.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
