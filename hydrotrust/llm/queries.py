"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust.llm import bpe, fingerprint, language_id, main_text, mixing, ngram_join, token_counts, top_products, toxicity, url_filter
from hydrotrust.session import run_folder
from hydrotrust.sources.tables import table_path

#: Rules on web addresses: host and start of the path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def _fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the labelled ones."""
    documents = _read(spark, data_dir, "documents")
    pieces = language_id.read_pieces(spark, "file://" + _tokenizer("byte_bpe_multi_50k.tiktoken"))
    model = language_id.fit_languages(documents.where(_fold(4) != 2), pieces)
    found = language_id.identify_languages(documents, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labelled ones."""
    documents = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(toxicity.labelled_sample(documents, labels))
    found = toxicity.score_toxicity(documents, model)
    return found.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(spark, "file://" + _tokenizer("word_bpe_49k.json"))
    return bpe.token_digests(_read(spark, data_dir, "documents"), vocabulary)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by a mix of one and a half times all words."""
    return mixing.mix_sources(_read(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most_repeats=2)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and their likeness."""
    return fingerprint.fingerprint_edits(_read(spark, data_dir, "documents"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more of their word trigrams."""
    return ngram_join.ngram_components(_read(spark, data_dir, "documents"), words=3, percent=90)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return top_products.top_products(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, count=10, scale=1024)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's address."""
    return url_filter.judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = _read(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.fit_main_text(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, with its source, language and the tokenizer's name."""
    name = "word_bpe_49k.json"
    vocabulary = bpe.read_vocabulary(spark, "file://" + _tokenizer(name))
    counted = bpe.count_tokens(_read(spark, data_dir, "documents"), vocabulary, keep=["source", "lang"])
    return counted.withColumn("tokenizer", F.lit(name))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer, after one batch that delivers them."""
    ledger = run_folder(spark, "token_totals")
    token_counts.commit_batch(token_counts.inserts(counted_documents(spark, data_dir)), ledger, "first delivery")
    return token_counts.token_totals(spark, ledger)
