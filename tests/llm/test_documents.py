"""Operators on documents: odd rows, brute-force versions and round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hydrotrust.llm import bpe, fingerprint, language_id, mixing, ngram_join, token_counts, toxicity
from hydrotrust.llm.batches import slices

SCHEMA = "doc_id long, text string, lang string, source string, score double, root long"


def documents(spark, texts, langs=None, sources=None):
    """Rows with two more columns whose names the operators use themselves."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i, "a"), 0.5, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "one two", "A b c d e f g.", "a B c d e f g.", "x " * 30_000, "1 2 3 !?"]


def words(rng, alphabet, count):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count))


def components(texts, size, percent):
    """Smallest linked id of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    found = list(range(len(texts)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(found[a], found[b]), min(found[a], found[b])
                found = [new if x == old else x for x in found]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, found, strict=True))]


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, ngram_join.BLOCK), (5, 80, 4)])
def test_ngram_components_match_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(size)
    texts = list(ODD)
    for length in (4, 40, 200):
        base = words(rng, "abcdef", length).split()
        for edits in [0, 0, *range(1, 14)]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(length)] = words(rng, "xyz", 1)
            texts.append(" ".join(copy))
    found = ngram_join.ngram_components(documents(spark, texts), size, percent)
    assert sorted(map(tuple, found.collect())) == components(texts, size, percent)


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    bands = ngram_join.size_bands(1000, percent)
    for size in [*range(1, 60), *rng.integers(60, 400, 60)]:
        pool = rng.integers(0, 2**64, 2 * size, dtype=np.uint64)
        for removed in {0, size * (100 - percent) // (100 + percent), size * (100 - percent) // 100}:
            # As many differences as the threshold allows, all in one set or in both.
            added = (100 * (size - removed) - percent * size) // percent
            one, two = np.unique(pool[:size]), np.unique(pool[removed : size + max(0, added)])
            shared = np.intersect1d(*(ngram_join.signatures(x, percent, bands) for x in (one, two)))
            assert len(shared), (size, removed)


def test_single_common_phrases_give_no_signature_in_common():
    rng = np.random.default_rng(1)
    bands, phrases = ngram_join.size_bands(1000, 80), rng.integers(0, 2**64, 500, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.integers(0, 2**64, 150, dtype=np.uint64), rng.choice(phrases, 8)])) for _ in range(1000)]
    _, counts = np.unique(np.concatenate([np.unique(ngram_join.signatures(s, 80, bands)) for s in sets]), return_counts=True)
    assert (counts > 1).sum() < 10


def test_common_passages_and_large_families_give_few_pairs(spark, monkeypatch):
    """A passage that all made-up texts quote, and many copies of a text and of an edited copy of it."""
    rng = random.Random(7)
    passage = words(rng, "abcdef", 40)
    texts = [f"{passage} {words(rng, 'abcdefghij', 60)}" for _ in range(150)]
    first = words(rng, "abcdefghij", 60).split()
    second = first[:45] + words(rng, "abcdefghij", 15).split()
    for base, copies in ((first, 60), (second, 50)):
        for _ in range(copies):
            copy = list(base)
            copy[rng.randrange(40)] = words(rng, "xyz", 1)
            texts.append(f"{passage} {' '.join(copy)}")
    compared, near_pairs = [], ngram_join.near_pairs

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return near_pairs(pairs, *rest)

    monkeypatch.setattr(ngram_join, "near_pairs", counted)
    found = ngram_join.ngram_components(documents(spark, texts), 5, 80)
    assert sorted(map(tuple, found.collect())) == components(texts, 5, 80)
    assert sum(compared) <= len(texts)


def test_rows_without_id_have_no_component(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (None, "a b c d"), (2, "a b c d"), (None, None)]
    found = ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(map(tuple, found), key=str) == [(2, 2, 2), (3, 2, 2), (None, 0, None), (None, 2, None), (None, 2, None)]


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size_a, size_b in [(1, 1), (60, 70), (500, 520), (500, 3000), (0, 9)]:
        pool = rng.integers(-(2**63), 2**63 - 1, 3500)
        a, b = rng.choice(pool, size_a, replace=False), rng.choice(pool, size_b, replace=False)
        least = ngram_join.least_difference(ngram_join.parity_sketch(a, size_a), ngram_join.parity_sketch(b, size_b))
        assert least <= len(np.setxor1d(a, b))
    same = ngram_join.parity_sketch(pool, len(pool))
    assert ngram_join.least_difference(same, same) == 0


def test_empty_table_has_no_components(spark):
    assert ngram_join.ngram_components(documents(spark, [])).count() == 0


def test_bpe_matches_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = [*ODD, "It's <|endoftext|>ΑΣ ΣΑΣ İstanbul é ½x²", *(words(rng, "aeinrstéß'.,!9", 60) for _ in range(50))]
    vocabulary = bpe.read_vocabulary(spark, f"file://{path}")
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, texts), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        wanted = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == wanted
        assert row.text == library.decode(wanted, skip_special_tokens=False)


def test_backtracking_equals_merging():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    rng = random.Random(2)
    for _ in range(2000):
        word = words(rng, "theinrasgolc", 1) + words(rng, "thein", 1)
        word = word[:-1] + chr(ord(word[-1]) + bpe.LAST)
        assert encoder.cut(word) == encoder.merged(word)


def test_pairs_of_tokens_are_checked_without_merging_anew():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    rng = random.Random(3)
    found = {word: encoder.merged(word) for word in (words(rng, "theinrasgolc", 2).replace(" ", "") for _ in range(500))}
    encoder.merged = None
    assert {word: encoder.cut(word) for word in found} == found


@pytest.mark.parametrize("merges", [["a b", "b c", "ab c", "a bc"], ["ab c", "a b", "b a"], ["a a", "aa a", "aa aa", "b aa"]])
def test_any_order_of_merges_is_followed(merges):
    tokens = [*"abc", *(m.replace(" ", "") for m in merges)]
    split = {"type": "Split", "pattern": {"Regex": "[a-z]+"}}
    model = {"vocab": {t: i for i, t in enumerate(dict.fromkeys(tokens))}, "merges": merges}
    encoder = bpe.Encoder(json.dumps({"model": model, "added_tokens": [], "pre_tokenizer": {"pretokenizers": [split]}}))
    for word in map("".join, itertools.product("abc", repeat=6)):
        assert encoder.cut(word) == encoder.merged(word)


def test_pieces_are_forgotten_after_a_task():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    with bpe.task_encoder(spec) as encoder:
        encoded = encoder.encode_words(["one,two", "", "ΑΣ<|endoftext|>", "two"])
        assert encoded == [encoder.encode(w) for w in ("one,two", "", "ΑΣ<|endoftext|>", "two")]
        assert {"one", ",", "two"} <= encoder.cuts.keys()
    assert not encoder.cuts and encoder.fits


def test_only_wanted_rows_stay(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    found = ngram_join.wanted_rows(rows, rows.where("doc_id % 100 = 7"))
    ids = {r.doc_id for r in found.collect()}
    assert found.columns == rows.columns and {*range(7, 5000, 100)} <= ids and len(ids) < 100


def test_mix_meets_the_targets(spark):
    rng = random.Random(3)
    texts = [*ODD, *(words(rng, "ab", rng.randint(1, 80)) for _ in range(300))]
    sources = {i: [None, "big", "big", "big", "small"][i % 5] for i in range(len(texts))}
    rows = mixing.mix_sources(documents(spark, texts, sources=sources)).collect()
    assert len(rows) == len(texts)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows), abs=3)
    for source in (None, "big", "small"):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert own[0].target <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
    assert all(r.taken <= 2 * r.size and r.size == len((texts[r.doc_id] or "").split()) for r in rows)
    mixed = mixing.mixed_documents(documents(spark, texts, sources=sources), mixing.mix_sources(documents(spark, texts, sources=sources)))
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_fingerprints(spark):
    rng = random.Random(4)
    texts = [*ODD, *("\n".join(words(rng, "abcdefgh", 30) for _ in range(6)) for _ in range(40))]
    texts.append("\n".join(reversed(texts[-1].split("\n"))))
    rows = {r.doc_id: r for r in fingerprint.fingerprint_edits(documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        following, quarter = plain[(i + 1) % len(plain)], len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
    last = len(plain) - 1
    assert rows[last].fingerprint == rows[last - 1].fingerprint  # the order of paragraphs doesn't matter
    assert rows[0].fingerprint == rows[1].fingerprint
    assert len({r.fingerprint for r in rows.values()}) == len(set(plain)) - 1
    assert all(r.near_edited > r.near_next for i, r in rows.items() if len(ODD) <= i < last - 1)
    assert fingerprint.fingerprint_edits(documents(spark, [])).count() == 0


def test_fingerprints_gain_and_lose_paragraphs(spark):
    texts = {"all": "One two. Three!\nb c d e f\n\nb c d e f", "fewer": "\nOne two. Three!\nb c d e f", "one": "b c d e f"}
    found = fingerprint.fingerprints(spark.createDataFrame(list(texts.items()), "name string, text string"), ["name"])
    row = found.groupBy().pivot("name", list(texts)).agg(F.first("numbers"))
    row = row.select("*", fingerprint.with_paragraphs("fewer", "one").alias("grown"), fingerprint.without_paragraphs("all", "one").alias("cut"))
    row = row.withColumn("none", fingerprint.without_paragraphs("one", "one")).head()
    assert row.grown == row["all"] != row.fewer == row.cut
    assert set(row.none) == {0}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde", "bb": "cdefgé"}
    texts = [*ODD, *(words(rng, letters["aa" if i % 2 else "bb"], 20) for i in range(80))]
    langs = {i: "aa" if (i - len(ODD)) % 2 else "bb" for i in range(len(ODD), len(texts))}
    docs = documents(spark, texts, langs)
    model = language_id.fit_languages(docs.where("doc_id < 50"), [b" a", b"ab", b"cd"])
    rows = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(rows[i].lang_pred == lang for i, lang in langs.items())
    assert [rows[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in rows.values())
    nothing = language_id.fit_languages(docs.where("lang = 'none'"), [])
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_toxic_words_are_found_with_new_endings(spark):
    rng = random.Random(6)
    texts = [words(rng, "abcdefghij", 40) for _ in range(400)]
    toxic = {i: int(i % 5 == 0) for i in range(len(texts))}
    texts = [f"{t} grumpf{words(rng, 'aeiou', 1)} {words(rng, 'abcdefghij', 10)}" if toxic[i] else t for i, t in enumerate(texts)]
    labelled = spark.createDataFrame([(t, toxic[i]) for i, t in enumerate(texts[:300])], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, [*texts, *ODD]), model).collect()}
    assert all((rows[i].score >= 0.5) == bool(toxic[i]) for i in range(300, 400))
    span = rows[300].spans[0]
    assert texts[300][span.start : span.end].startswith("grumpf")
    assert all(rows[i].score < 0.5 for i in range(400, 400 + len(ODD)))
    assert toxicity.fit_toxicity(labelled.where("toxic = 3")).weights == {}


def test_rarer_toxic_words_count_beside_a_common_one(spark):
    rng = random.Random(8)
    texts = [words(rng, "abcdefghij", 40) for _ in range(400)]
    toxic = [int(i % 4 == 0) for i in range(len(texts))]
    # Made-up insults: one stands in every toxic text, the other far behind it in every second one.
    labelled = [(f"abc zorkel {t} {'wuxtry' if i % 8 == 0 else ''} def" if toxic[i] else t, toxic[i]) for i, t in enumerate(texts)]
    model = toxicity.fit_toxicity(spark.createDataFrame(labelled, "text string, toxic int"))
    alone = [f"{texts[1]} {word} {texts[2]}" for word in ("zorkel", "wuxtry", "")]
    rows = sorted(toxicity.score_toxicity(documents(spark, alone), model).collect())
    assert [r.score >= 0.5 for r in rows] == [True, True, False]


def test_token_totals_follow_changes_and_count_a_batch_once(spark, scratch):
    keys = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    before = spark.createDataFrame([(1, "a", "x", "v1", 10), (2, "a", None, "v1", 5), (3, None, "x", "v1", None)], keys)
    after = spark.createDataFrame([(1, "a", "x", "v2", 12), (3, None, "x", "v1", None), (4, "a", "x", "v2", 1)], keys)
    ledger = f"file://{scratch}/ledger"
    for _ in range(2):
        token_counts.commit_batch(token_counts.inserts(before), ledger, "1")
    for _ in range(2):
        token_counts.commit_batch(token_counts.changes(before, after), ledger, "2")
    found = {tuple(r) for r in token_counts.token_totals(spark, ledger).collect()}
    wanted = after.groupBy("source", "lang", "tokenizer").agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0)))
    assert found == {tuple(r) for r in wanted.collect()}


def test_removed_documents_leave_no_total(spark, scratch):
    keys = "source string, lang string, tokenizer string, n_tokens long"
    rows = spark.createDataFrame([("a", "x", "v1", 10), ("a", "x", "v1", 10), ("b", None, "v1", 5)], keys)
    ledger = f"file://{scratch}/removals"
    token_counts.commit_batch(token_counts.inserts(rows), ledger, "1")
    for _ in range(2):
        token_counts.commit_batch(token_counts.removals(rows.where("source = 'b'")), ledger, "2")
    assert [tuple(r) for r in token_counts.token_totals(spark, ledger).collect()] == [("a", "x", "v1", 2, 20)]


def test_drawn_labels_are_of_different_texts(spark):
    texts = [*ODD, *["same text"] * 50, *[f"text {i}" for i in range(100)]]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 4) for i in range(len(texts))], "doc_id long, toxic int")
    known = {t: max(i % 4 for i, u in enumerate(texts) if u == t and i % 4 < 2) for j, t in enumerate(texts) if t is not None and j % 4 < 2}
    drawn = [(r.text, r.toxic) for r in toxicity.labelled_sample(docs, labels).collect()]
    assert dict(drawn) == known and len(drawn) == len(known)
    few = [(r.text, r.toxic) for r in toxicity.labelled_sample(docs, labels, 10).collect()]
    assert len(few) == 10 and set(few) <= set(known.items())
    assert toxicity.labelled_sample(docs.limit(0), labels).count() == 0


def test_digests_are_those_of_ids_and_decoded_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = bpe.read_vocabulary(spark, f"file://{path}")
    docs = documents(spark, [*ODD, "Some words, again and again."] * 2)
    whole = {}
    for r in bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect():
        ids = " ".join(map(str, r.token_ids))
        whole[r.doc_id] = (r.doc_id, len(r.token_ids), *[hashlib.sha256(t.encode()).hexdigest() for t in (ids, r.text)])
    assert {tuple(r) for r in bpe.token_digests(docs, vocabulary).collect()} == set(whole.values())


def test_mixed_rows_keep_columns_with_the_names_of_the_mix(spark):
    texts = ["a b c", "d e", "f g h i"]
    docs = documents(spark, texts).selectExpr("*", "doc_id + 5 as part", "'m' as mix", "'t' as taken", "1.5 as `a.b`")
    rows = mixing.mixed_documents(docs, mixing.mix_sources(docs, whole=True)).collect()
    assert rows and all((r.part, r.mix, r.taken, r.text) == (r.doc_id + 5, "m", "t", texts[r.doc_id]) for r in rows)


def test_freed_memory_is_given_back_between_slices():
    """Small arrays are freed below one that stays, so the C library alone would keep their memory."""

    def resident() -> int:
        return int(re.search(r"RssAnon:\s+(\d+) kB", Path("/proc/self/status").read_text())[1]) // 1024

    before, stay = resident(), []
    for _ in slices([pa.record_batch({"n": [1, 2, 3]})], 1):
        assert resident() < before + 50
        arrays = [np.ones(1000) for _ in range(20_000)]
        stay.append(arrays[-1])
        assert resident() > before + 100
        del arrays
    assert resident() < before + 50
