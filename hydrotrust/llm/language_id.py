"""Language of documents by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of one fixed, public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, by the
forward algorithm; that of a text is the product over its words.  The piece
probabilities are fitted by expectation-maximisation on labelled texts.

Words are processed together with all words of the same length, so the loops run
over positions in a word.
"""

from __future__ import annotations

import base64
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotrust.llm.batches import slices, split_words, sums_by_text

#: Runs of letters; longer runs count as several words, which keeps probabilities in range.
WORD = regex.compile(r"\p{L}{1,16}")
UNKNOWN = "und"
#: Longest piece in bytes that takes part.
LONGEST = 8
#: Most labelled texts used for each language, those with the smallest hash of the text.
SAMPLE_ROWS = 150
#: Words that a Python worker remembers; beyond that it starts anew.
REMEMBERED = 600_000
#: Factor for each byte, the same in all languages, against numbers too small for a float.
SCALE = 64.0


def read_pieces(spark: SparkSession, path: str) -> list[bytes]:
    """Pieces of a rank file, which has a base64 piece and its rank on each line."""
    lines = (r.value.split() for r in spark.read.text(path).collect())
    return [base64.b64decode(x[0]) for x in lines if x]


@dataclass(frozen=True)
class Pieces:
    """Pieces of up to eight bytes as sorted numbers; ``find`` gives places from 1, and 0 for none."""

    codes: np.ndarray

    @staticmethod
    def of(pieces: Iterable[bytes]) -> Pieces:
        """The given pieces and every single byte."""
        known = {*pieces, *(bytes([b]) for b in range(1, 256))}
        codes = [int.from_bytes(p, "big") for p in known if len(p) <= LONGEST and p[0]]
        return Pieces(np.unique(np.array(codes, np.uint64)))

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Place of each code."""
        at = np.searchsorted(self.codes, codes)
        at[at == len(self.codes)] = 0
        return np.where(self.codes[at] == codes, at + 1, 0)


def lattices(words: Iterable[str], pieces: Pieces) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of one length with the piece (0: none) at each start and of each size, in turn."""
    by_length = defaultdict(list)
    for word in words:
        by_length[len(data := b" " + word.encode())].append((word, data))
    for length, group in by_length.items():
        data = np.frombuffer(b"".join(d for _, d in group), np.uint8).reshape(len(group), length).astype(np.uint64)
        most = min(length, LONGEST)
        found = np.zeros((len(group), length, most), np.int32)
        code = np.zeros_like(data)
        for n in range(1, most + 1):  # code: the n bytes from each start
            starts = length - n + 1
            code = (code[:, :starts] << np.uint64(8)) | data[:, n - 1 :]
            found[:, :starts, n - 1] = pieces.find(code)
        yield [word for word, _ in group], found


def forward(found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Sums over the segmentations of each word's first 0, 1, ... bytes, by model (last axis)."""
    count, length, most = found.shape
    sums = np.zeros((length + 1, count, chances.shape[1]))
    sums[0] = 1
    for end in range(1, length + 1):
        for n in range(1, min(most, end) + 1):
            sums[end] += sums[end - n] * chances[found[:, end - n, n - 1]]
        sums[end] *= SCALE
    return sums


def fit_pieces(words: Counter[str], pieces: Pieces, rounds: int = 4) -> np.ndarray:
    """Piece probabilities (row 0: 0) by expectation-maximisation over word counts."""
    chances = np.full((len(pieces.codes) + 1, 1), 1 / len(pieces.codes))
    chances[0] = 0
    groups = [(found, np.array([words[w] for w in group], float)) for group, found in lattices(words, pieces)]
    for _ in range(rounds):
        uses = np.zeros(len(chances))
        for found, times in groups:
            _, length, most = found.shape
            before = forward(found, chances)[..., 0]
            after = np.zeros_like(before)
            after[length] = 1
            weight = times / np.maximum(before[length], 1e-300)
            for start in range(length - 1, -1, -1):
                for n in range(1, min(most, length - start) + 1):
                    piece = found[:, start, n - 1]
                    rest = chances[piece, 0] * after[start + n] * SCALE**n
                    after[start] += rest
                    uses += np.bincount(piece, before[start] * rest * weight, len(uses))
        uses[0] = 0
        smooth = uses + 0.01
        smooth[0] = 0
        chances = (smooth / smooth.sum())[:, None]
    return chances[:, 0]


@dataclass(frozen=True)
class LanguageModel:
    """Probability of each piece (rows, from 1) in each language (columns)."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray


def fit_languages(labelled: DataFrame, pieces: list[bytes], sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model to rows of ``text`` and ``lang``; rows with a null are ignored.

    At most ``sample_rows`` texts of a language are used, and the driver holds
    them: the number of languages must be small.
    """
    draw = Window.partitionBy("lang").orderBy("draw", "text")
    rows = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("lang", "text", F.xxhash64("text").alias("draw"))
        .withColumn("place", F.row_number().over(draw))
        .where(F.col("place") <= sample_rows)
        .select("lang", "text")
        .collect()
    )
    counts: dict[str, Counter[str]] = defaultdict(Counter)
    for row in rows:
        counts[row.lang].update(WORD.findall(row.text.lower()))
    languages = sorted(counts)
    known = Pieces.of(pieces)
    columns = [fit_pieces(counts[x], known) for x in languages]
    return LanguageModel(languages, known, np.stack(columns, 1) if columns else np.zeros((len(known.codes) + 1, 0)))


class Identifier:
    """Scores texts, remembering the words (between white space) that it has seen."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        """Start with no remembered word."""
        self.rows: dict[str, int] = {}
        self.logs = np.zeros((REMEMBERED, len(self.model.languages) + 1), np.float32)

    def learn(self, words: list[str]) -> np.ndarray:
        """For each word the log probabilities of its runs of letters, and their number."""
        runs = [(i, run) for i, word in enumerate(words) for run in WORD.findall(word)]
        logs = np.zeros((len(words), self.logs.shape[1]), np.float32)
        place: dict[str, int] = {}
        of_run = [place.setdefault(run, len(place)) for _, run in runs]
        by_run = np.ones((len(place), logs.shape[1]), np.float32)
        for group, found in lattices(place, self.model.pieces):
            sums = forward(found, self.model.chances)[-1]
            by_run[[place[run] for run in group], :-1] = np.log(np.maximum(sums, 1e-300))
        if runs:
            np.add.at(logs, np.array([i for i, _ in runs]), by_run[of_run])
        return logs

    def values(self, words: list[str]) -> np.ndarray:
        """The rows of ``learn`` for distinct words, remembered or new."""
        places = np.array([self.rows.get(w, -1) for w in words], np.int64)
        new = [w for w, p in zip(words, places, strict=True) if p < 0]
        out = self.logs[places]
        if new:
            out[places < 0] = learnt = self.learn(new)
            if len(self.rows) + len(new) > REMEMBERED:
                self.forget()
            kept = min(len(new), REMEMBERED)
            self.logs[len(self.rows) : len(self.rows) + kept] = learnt[:kept]
            self.rows.update(zip(new[:kept], range(len(self.rows), len(self.rows) + kept), strict=True))
        return out

    def identify(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Most likely language of each text and its probability, all equally likely beforehand."""
        words, places, starts = split_words(pc.utf8_lower(texts))
        totals = sums_by_text(self.values(words)[places], starts)
        if not self.model.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        logs, lettered = totals[:, :-1], totals[:, -1] > 0.5
        best = logs.argmax(1)
        sure = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
        names = [self.model.languages[i] if known else UNKNOWN for i, known in zip(best, lettered, strict=True)]
        return names, np.where(lettered, sure, 0.0).tolist()


def identify_languages(documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``lang_pred`` and ``score`` of every document's whole text.

    ``score`` is the language's probability given the text.  Texts that are null
    or have no letter are ``und`` with score 0.  Repeated rows are scored alike;
    other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(shared.value)
        for batch in slices(batches):
            names, scores = identifier.identify(batch.column("text"))
            columns = [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    kept = ["doc_id", *keep]
    rows = documents.select(*dict.fromkeys([*kept, "text"]))
    return rows.mapInArrow(identify, rows.select(*kept).schema.add("lang_pred", "string").add("score", "double"))
