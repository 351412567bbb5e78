"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_repeated_rows_count_once_and_rows_without_id_stay(spark):
    one, two, three = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(1, one), (1, one), (2, two), (2, f"{two} again"), (3, one), (None, three), (None, three)]
    docs = spark.createDataFrame([(i, "a", t) for i, t in rows], "doc_id long, source string, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == [one, f"{two} again", three]


def test_rows_without_id_reach_the_mix(spark):
    docs = spark.createDataFrame([(1, "a", "b c"), (None, "a", "d e"), (None, "a", "f g")], "doc_id long, source string, text string")
    assert {r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect()} >= {"b c", "d e", "f g"}


def test_the_mix_has_whole_documents_only(spark):
    texts = [f"{name} " * size for name, size in zip("abcdefgh", (90, 7, 31, 64, 5, 48, 77, 20), strict=True)]
    docs = spark.createDataFrame([(i, "ab"[i % 2], t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r.text for r in mixed} <= set(texts)
    words = sum(len(t.split()) for t in texts)
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * words) <= 90  # half the longest document for each source


def test_all_stages_together(spark, tmp_path):
    """Made-up English and German texts, one of them toxic, one without letters and one a copy."""
    english = [f"the cat and the dog number {i} went over there with them this morning to see what was on {i * 7}" for i in range(40)]
    german = [f"der hund und die katze nummer {i} gingen heute mit ihnen dorthin um zu sehen was da war {i * 7}" for i in range(40)]
    insults = [f"{t} you zorkelwux" for t in english[:10]]
    texts = [*english, *german, *insults, "123 456 !!", english[3]]
    langs = ["en"] * 40 + ["de"] * 40 + ["en"] * 10 + [None, None]
    rows = [(i, t, lang, "ab"[i % 2], len(t), i, "m") for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, part int, mix string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(80 <= i < 90)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "token_ids"]
    kept = {r.doc_id for r in encoded.collect()}
    assert kept <= {*range(80)} and len(kept) > 60 and all(r.token_ids for r in encoded.collect())
