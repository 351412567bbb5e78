"""Prepares a table of documents for training a language model, in five stages.

Each stage takes the documents that the one before it kept and writes its own, so a
failed stage starts again from stored rows.  The last one returns token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust.llm import bpe, language_id, mixing, ngram_join, toxicity
from hydrotrust.session import materialise
from hydrotrust.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _tokenizer(name: str) -> str:
    return f"file://{os.environ['TOKENIZER_DIR']}/{name}"


def _judge(docs: DataFrame, judge: Callable[..., DataFrame], model: object, kept: str) -> DataFrame:
    """The rows of ``docs`` whose judgement meets the condition ``kept``.

    All columns pass through the operator under neutral names, so none clashes
    with those of the judgement.
    """
    names = {"doc_id": "doc_id", "text": "text"}
    names |= {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in names}
    rows = docs.select(*[F.col(f"`{c}`").alias(names[c]) for c in docs.columns])
    judged = judge(rows, model, keep=[names[c] for c in docs.columns if c != "doc_id"]).where(kept)
    return judged.select(*[F.col(names[c]).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that fit none of the corpus's languages better than the others."""
    pieces = language_id.read_pieces(spark, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    model = language_id.fit_languages(docs, pieces)
    return _judge(docs, language_id.identify_languages, model, f"lang_pred <> '{language_id.UNKNOWN}' and score >= 0.5")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, as the table ``labels`` marks them."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels))
    return _judge(docs, toxicity.score_toxicity, model, "score < 0.5")


def _identified(docs: DataFrame) -> DataFrame:
    """The same rows; those without a ``doc_id`` get a hash of their text for one, so that joins keep them."""
    return docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))


def _one_for_each_id(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``: of a document delivered several times the last one in the order of its columns."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    others = [c for c in docs.columns if c != "doc_id"]
    rows = docs.groupBy("doc_id").agg(F.max(F.struct(*others)).alias("row"))
    return materialise(rows.select("doc_id", "row.*").select(*docs.columns), "single_documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by a similarity of 0.8 of their five-word sequences."""
    docs = _one_for_each_id(_identified(docs))
    groups = ngram_join.ngram_components(docs, words=5, percent=80)
    first = groups.where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes whole documents from each source up to its share of one and a half times all words, repeating some."""
    docs = _identified(docs)
    return mixing.mixed_documents(docs, mixing.mix_sources(docs, whole=True))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.read_vocabulary(spark, _tokenizer("word_bpe_49k.json")))


STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of a folder; each one's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for place, (_, stage) in enumerate(STAGES, 1):
        docs = materialise(stage(spark, docs, sf_dir), f"stage_{place}")
    return docs
