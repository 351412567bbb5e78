"""Toxicity of documents from a chain field that tags toxic words.

Training data says only which documents are toxic, so words are labelled first:
all word features (whole words and word beginnings) that occur in several toxic
documents and hardly in the others mark their words as toxic.  A linear-chain conditional random field learns from these labels, with the same
features, how toxic words look and how they follow each other.  A document is
scored by forward-backward over all its words.

Most words carry no feature of the model.  A run of such words multiplies the
forward vector by a power of one fixed 2x2 matrix, taken from its eigenvalues,
so only texts and words with features cost time; the marginals are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hydrotrust.llm.batches import slices
from hydrotrust.llm.crf import ChainCrf, fit_chain
from hydrotrust.session import materialise

WORD = regex.compile(r"\p{L}+")
#: Lengths of the word beginnings used as features.
BEGINNINGS = (4, 5, 6)
#: Most labelled documents the model is fitted on, drawn by a hash of their text.
SAMPLE_ROWS = 5000
#: Words before and after a labelled toxic word, and in each window of clean text.
CONTEXT = 12
#: A feature marks toxic words if at most this share of its documents is clean.
CLEAN_SHARE = 0.05

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))


def lower_case(text: str) -> str:
    """``text`` in lower case with unchanged offsets: letters that would grow stay as they are."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(x if len(x := c.lower()) == 1 else c for c in text)


def word_features(word: str) -> list[str]:
    """The lower-case word itself and its beginnings (marked with a trailing dash)."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


def toxic_features(texts: list[str], toxic: list[bool]) -> set[str]:
    """All features that occur in toxic texts and hardly in others.

    A feature needs more toxic texts than chance would give the luckiest of all
    features, so small samples name few features rather than wrong ones.
    """
    holders: Counter[str] = Counter()
    others: Counter[str] = Counter()
    for text, label in zip(texts, toxic, strict=True):
        words = set(WORD.findall(text.lower()))
        if label:
            holders.update({f for w in words for f in word_features(w)})
        else:
            others.update(words)
    clean: Counter[str] = Counter()
    for word, count in others.items():
        for feature in word_features(word):
            if feature in holders:
                clean[feature] += count
    share = sum(toxic) / max(1, len(toxic))
    if not 0 < share < 1:
        return set()
    least = max(3, math.ceil((math.log(max(2, len(holders))) + 1) / -math.log(share)))
    return {f for f, n in holders.items() if n >= least and clean[f] <= CLEAN_SHARE * (n + clean[f])}


def windows(words: list[str], marks: list[int]) -> list[slice]:
    """The parts of a text to learn from: around each distinct marked word, or the middle if there is none."""
    found: list[slice] = []
    seen: set[str] = set()
    for i, (word, mark) in enumerate(zip(words, marks, strict=True)):
        if mark and word not in seen:
            found.append(slice(max(found[-1].stop if found else 0, i - CONTEXT), i + CONTEXT + 1))
            seen.update(words[found[-1]])
    middle = len(words) // 2
    return found or [slice(max(0, middle - CONTEXT), middle + CONTEXT + 1)]


def labelled_sample(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``sample_rows`` different labelled texts, drawn by a hash of the text.

    ``documents`` and ``labels`` (``toxic`` 0 or 1; others are ignored) share
    ``doc_id``.  The draw sees hashes only; of all texts just those drawn are read
    again and leave their task.  A text with both labels is toxic.
    """
    documents = documents.select("doc_id", "text").where("text is not null")
    hashed = documents.select("doc_id", F.xxhash64("text").alias("draw"))
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    texts = hashed.join(known, "doc_id").groupBy("draw").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    texts = materialise(texts, "labelled_texts")
    # Twice as many as wanted lie below this hash on average, so each task offers few.
    share = min(1.0, 2 * sample_rows / max(1, texts.count()))
    if share < 1:
        texts = texts.where(F.col("draw") <= int((share - 0.5) * 2**64))
    drawn = F.broadcast(texts.orderBy("draw").limit(sample_rows))
    return documents.withColumn("draw", F.xxhash64("text")).join(drawn, ["doc_id", "draw"]).select("text", "toxic")


def fit_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ChainCrf:
    """Fit the field to rows of ``text`` and ``toxic`` (0 or 1; other rows are ignored).

    At most ``sample_rows`` rows are used, those with the smallest hash of their
    text.  Texts that occur several times count once.
    """
    rows = (
        labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
        .select("text", "toxic", F.xxhash64("text").alias("draw"))
        .orderBy("draw", "toxic")
        .limit(sample_rows)
        .collect()
    )
    texts = {r.draw: (r.text, r.toxic == 1) for r in rows}
    known = toxic_features([t for t, _ in texts.values()], [y for _, y in texts.values()])
    sequences, labels = [], []
    for text, toxic in texts.values():
        words = WORD.findall(text.lower())
        marks = [int(toxic and not known.isdisjoint(word_features(w))) for w in words] if toxic else [0] * len(words)
        for window in windows(words, marks):
            sequences.append([word_features(w) for w in words[window]])
            labels.append(marks[window])
    # Features of clean words alone could only repeat what the bias says.
    pairs = [*zip(sequences, labels, strict=True)]
    useful = {f for s, y in pairs for token, mark in zip(s, y, strict=True) if mark for f in token}
    kept = [[[f for f in token if f in useful] for token in s] for s in sequences]
    return fit_chain(kept, labels, penalty=0.1, least_weight=0.05)


class Tagger:
    """Tags the words of a text that carry features of a fitted field."""

    def __init__(self, model: ChainCrf):
        self.model = model
        # Every word with a feature begins with one of these strings.
        self.starts = ahocorasick.Automaton()
        for feature in model.weights:
            self.starts.add_word(feature[: min(BEGINNINGS)], True)
        self.starts.make_automaton()
        self.step = [[math.exp(x) for x in row] for row in model.transitions]
        self.plain = math.exp(model.bias)
        # One plain word: the transition, then the bias. Its powers come from its eigenvalues.
        (a, b), (c, d) = [[zero, one * self.plain] for zero, one in self.step]
        root = math.sqrt((a - d) ** 2 + 4 * b * c)
        high, low = (a + d + root) / 2, (a + d - root) / 2
        self.ratio = low / high
        self.lasting = [[(a - low) / root, b / root], [c / root, (d - low) / root]]
        self.fading = [[(high - a) / root, -b / root], [-c / root, (high - d) / root]]

    def word_score(self, word: str) -> float:
        """Score that the word's own features add to label 1; 0 for a plain word."""
        return sum(self.model.weights.get(f, 0.0) for f in word_features(word))

    def run(self, n: int) -> list[list[float]]:
        """The matrix of ``n`` plain words in a row, up to a positive factor."""
        fade = self.ratio**n
        return [[p + fade * q for p, q in zip(*rows, strict=True)] for rows in zip(self.lasting, self.fading, strict=True)]

    def tag(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, probability of being toxic) of every word that isn't plain."""
        lower = lower_case(text)
        if not self.model.weights or next(self.starts.iter(lower), None) is None:
            return []
        words = WORD.findall(lower)
        scores = {w: self.word_score(w) for w in set(words)}
        marked = [(i, s) for i, w in enumerate(words) if (s := scores[w])]
        if not marked:
            return []
        spans = [m.span() for m in WORD.finditer(lower)]
        places = [i for i, _ in marked]
        gaps = [b - a - 1 for a, b in zip(places, [*places[1:], len(spans)], strict=True)]
        emits = [self.plain * math.exp(min(s, 50.0)) for _, s in marked]

        state = [1.0, 1.0]
        if places[0]:
            state = _after(_after([1.0, self.plain], self.run(places[0] - 1)), self.step)
        forward = []
        for gap, emit in zip(gaps, emits, strict=True):
            forward.append(_scaled([state[0], state[1] * emit]))
            state = _scaled(_after(_after(forward[-1], self.run(gap)), self.step))
        out = []
        behind = [1.0, 1.0]
        for place, gap, emit, ahead in reversed([*zip(places, gaps, emits, forward, strict=True)]):
            behind = _scaled(_before(self.run(gap), behind))
            zero, one = ahead[0] * behind[0], ahead[1] * behind[1]
            out.append((*spans[place], one / (zero + one)))
            behind = _before(self.step, [behind[0], behind[1] * emit])
        return out[::-1]


def _after(v: list[float], m: list[list[float]]) -> list[float]:
    return [v[0] * m[0][0] + v[1] * m[1][0], v[0] * m[0][1] + v[1] * m[1][1]]


def _before(m: list[list[float]], v: list[float]) -> list[float]:
    return [m[0][0] * v[0] + m[0][1] * v[1], m[1][0] * v[0] + m[1][1] * v[1]]


def _scaled(v: list[float]) -> list[float]:
    return [v[0] / (v[0] + v[1]), v[1] / (v[0] + v[1])]


def score_toxicity(documents: DataFrame, model: ChainCrf, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``score`` and toxic ``spans`` of every document's whole text.

    The score is the probability that at least one word is toxic, with the words'
    marginals taken as independent: 0 for null and empty texts.  ``spans`` lists
    the words at 0.5 or more, as character offsets (start, end) into the text.
    Repeated rows are scored alike; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(model)
        for batch in slices(batches):
            tagged = [tagger.tag(t or "") for t in batch.column("text").to_pylist()]
            scores = [1 - math.prod(1 - p for _, _, p in tags) for tags in tagged]
            spans = [[{"start": a, "end": b, "probability": p} for a, b, p in tags if p >= 0.5] for tags in tagged]
            columns = [*(batch.column(c) for c in kept), pa.array(scores, pa.float64()), pa.array(spans, SPANS)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "score", "spans"])

    kept = ["doc_id", *keep]
    rows = documents.select(*dict.fromkeys([*kept, "text"]))
    schema = rows.select(*kept).schema.add("score", "double").add("spans", from_arrow_type(SPANS))
    return rows.mapInArrow(score, schema)
