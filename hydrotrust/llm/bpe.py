"""Byte-pair encoding by backtracking over longest matches, and decoding by offsets.

A cut of a word into tokens is the one that the merge rules make exactly if the
rules leave every pair of neighbouring tokens as it is.  So the encoder takes the
longest token at each place, checks it against its neighbour in a table of compatible pairs and goes back to a shorter
token where they don't fit.  No place is tried twice, so the time is linear.

The text handling follows vocabulary files with lower-cased words, byte-level
letters and an end-of-word mark, as read by the public ``tokenizers`` library.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust.llm.batches import slices, split_words

END = "</w>"
#: Added to the last letter of a word, in place of the end-of-word mark.
LAST = 0x1000
#: Bytes that a Python worker's memories of pieces and of pairs may take; beyond that they start anew.
PIECE_BYTES = 80_000_000
PAIR_BYTES = 40_000_000
#: About what an entry takes beside its letters and ids.
ENTRY_BYTES = 250
#: Stands for the merge of a token that none makes: its rank and parts.
LETTER = (-1, "", "")


class Memory(dict):
    """Results by word or pair, forgotten when they take too much room."""

    def __init__(self, most: int):
        super().__init__()
        self.most = self.room = most

    def keep(self, key: object, result: object, size: int) -> None:
        self.room -= ENTRY_BYTES + size
        if self.room < 0:
            self.clear()
            self.room = self.most
        self[key] = result


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def _marked(token: str) -> str:
    """A token with its last letter shifted instead of an end-of-word mark."""
    if token.endswith(END) and len(token) > len(END):
        body = token[: -len(END)]
        return body[:-1] + chr(ord(body[-1]) + LAST)
    return token


class Encoder:
    """Encodes words and decodes ids with one vocabulary file (JSON text)."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        vocab = data["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.ids = {_marked(t): i for t, i in vocab.items()}
        self.ranks = {(_marked(a), _marked(b)): rank for rank, (a, b) in enumerate(merges)}
        self.made = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        # Merges can be undone if one alone makes each token, after those of its parts.
        self.one_way = len(self.made) == len(self.ranks) and all(
            max(self.made.get(a, LETTER)[0], self.made.get(b, LETTER)[0]) < rank for rank, a, b in self.made.values()
        )
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        # Longer strings first, so that none hides behind another that begins it.
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        split = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.line_pattern = regex.compile(f"(?:{split['pattern']['Regex']})|\n")
        self.longest = max(map(len, self.ids))
        self.fits = Memory(PAIR_BYTES)
        self.cuts = Memory(PIECE_BYTES)

        strings = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self.special.items()}}
        pieces = [f"{strings.get(i, '')} ".encode() for i in range(max(strings) + 1)]
        self.blob = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def merged(self, word: str) -> list[str]:
        """The tokens of a short string by applying merges in the order of their rank."""
        parts = list(word)
        while len(parts) > 1:
            pairs = [*zip(parts, parts[1:])]
            best = min(pairs, key=lambda p: self.ranks.get(p, len(self.ranks)))
            if best not in self.ranks:
                break
            out, i = [], 0
            while i < len(parts):
                both = tuple(parts[i : i + 2]) == best
                out.append(parts[i] + parts[i + 1] if both else parts[i])
                i += 1 + both
            parts = out
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether the merges leave ``right`` after ``left`` (``""``: at the word's start)."""
        known = self.fits.get((left, right))
        if known is None:
            if not self.one_way:
                known = self.merged(left + right) == ([left, right] if left else [right])
            elif left:
                known = self.compatible("", right) and self.unmerged(left, right, len(self.ranks))
            else:
                rank, start, end = self.made.get(right, LETTER)
                known = len(right) == 1 or (rank >= 0 and self.compatible("", start) and self.compatible("", end) and self.unmerged(start, end, rank))
            self.fits.keep((left, right), known, 2 * len(left + right))
        return known

    def unmerged(self, left: str, right: str, limit: int) -> bool:
        """Whether no merge before the rank ``limit`` joins two tokens, each of which the merges make by itself.

        Undoes the merges of both, the latest first.  A merge across the border counts if its
        turn comes before that of the merge undone last; of equal ones the left one is first.
        """
        while True:
            if self.ranks.get((left, right), limit) < limit:
                return False
            (rank_left, _, end), (rank_right, start, _) = self.made.get(left, LETTER), self.made.get(right, LETTER)
            if rank_left > rank_right:
                limit, left = rank_left, end
            elif rank_right >= 0:
                limit, right = rank_right + 1, start
            else:
                return True

    def cut(self, word: str) -> list[str]:
        """Tokens of a word whose last letter is marked."""
        ids, fits = self.ids, self.fits
        place, end = 0, len(word)
        left = [*range(end, 0, -1)]  # the longest size not yet tried at each place
        if end > self.longest:
            left = [min(n, self.longest) for n in left]
        tokens = [""]
        while place < end:
            size = left[place]
            while size and (token := word[place : place + size]) not in ids:
                size -= 1
            if size:
                left[place] = size - 1
                known = fits.get((tokens[-1], token))
                if known or (known is None and self.compatible(tokens[-1], token)):
                    tokens.append(token)
                    place += size
            elif place:
                left[place] = 0
                place -= len(tokens.pop())
            else:
                raise ValueError("the vocabulary lacks single letters")
        return tokens[1:]

    def piece_ids(self, piece: str) -> bytes:
        """The ids of a piece of normalised text, as 32-bit numbers."""
        ids = self.cuts.get(piece)
        if ids is None:
            word = "".join([self.letters[b] for b in piece.encode()])
            ids = array("i", [self.ids[t] for t in self.cut(word[:-1] + chr(ord(word[-1]) + LAST))]).tobytes()
            self.cuts.keep(piece, ids, 2 * len(piece) + len(ids))
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, as 32-bit numbers; strings of special tokens in it become those tokens."""
        out = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
            else:
                out += map(self.piece_ids, self.pattern.findall(normalised(part)))
        return b"".join(out)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit numbers; words are free of line breaks."""
        text = "\n".join([*words, ""])
        special = {}
        if self.special_pattern and self.special_pattern.search(text):
            special = {i: self.encode(w) for i, w in enumerate(words) if self.special_pattern.search(w)}
            text = "\n".join([*("" if i in special else w for i, w in enumerate(words)), ""])
        out: list[bytes] = []
        own: list[bytes] = []
        for piece in self.line_pattern.findall(normalised(text)):
            if piece == "\n":
                out.append(b"".join(own))
                own = []
            else:
                own.append(self.piece_ids(piece))
        for i, ids in special.items():
            out[i] = ids
        return out


def normalised(text: str) -> str:
    """``text`` composed and in lower case, one letter at a time: a capital sigma at a word's end gets no form of its own."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The encoder of a vocabulary, built once in each Python worker."""
    return Encoder(spec)


@contextmanager
def task_encoder(spec: str) -> Iterator[Encoder]:
    """The worker's encoder for one task; the pieces that it remembers go afterwards, as other jobs use the worker too."""
    shared = encoder(spec)
    try:
        yield shared
    finally:
        shared.cuts = Memory(PIECE_BYTES)


def take_runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``data`` with the given starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    shift = starts - (ends - sizes)
    return data[np.repeat(shift, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def encode_texts(texts: pa.Array, vocabulary: Encoder) -> pa.ListArray:
    """Ids of each text; no token crosses white space, so each distinct word is encoded once."""
    distinct, places, starts = split_words(texts)
    ids = vocabulary.encode_words(distinct)
    sizes = np.array([len(x) // 4 for x in ids], np.int64)
    flat = np.frombuffer(b"".join(ids), np.int32)
    lengths = sizes[places]
    out = take_runs(flat, (np.cumsum(sizes) - sizes)[places], lengths)
    offsets = np.concatenate([[0], np.cumsum(lengths)])[starts]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(out, pa.int32()))


def decode_texts(ids: pa.ListArray, vocabulary: Encoder) -> pa.Array:
    """Token strings of each list joined by one space, cut out of one string by its offsets."""
    offsets = ids.offsets.to_numpy().astype(np.int64)
    flat = ids.flatten().to_numpy()
    offsets = offsets - offsets[0]
    # Each token is followed by a space, but for the last of a text.
    starts, sizes = vocabulary.offsets[flat], np.diff(vocabulary.offsets)[flat]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    sizes[last] -= 1
    data = take_runs(vocabulary.blob, starts, sizes)
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    return pa.StringArray.from_buffers(len(ids), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file; a few MB."""
    return spark.read.text(path, wholetext=True).head().value


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every document's whole text.

    Null and empty texts have no ids.  Repeated rows are encoded alike; other
    columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(vocabulary) as words:
            for batch in slices(batches):
                ids = encode_texts(batch.column("text"), words)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "token_ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of every document's ids and of the text decoded from them.

    ``ids_sha256`` is that of the decimal ids joined by one space.  Encoding and
    decoding share one pass and one vocabulary per worker, and neither ids nor
    texts leave it.  Null texts are as empty ones.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(vocabulary) as words:
            for batch in slices(batches):
                ids = encode_texts(batch.column("text"), words)
                written = pa.ListArray.from_arrays(ids.offsets, ids.flatten().cast(pa.string()))
                columns = [pc.binary_join(written, " "), decode_texts(ids, words)]
                digests = [pa.array([sha256(v.as_buffer() or b"").hexdigest() for v in c], pa.string()) for c in columns]
                sizes = pc.list_value_length(ids).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, *digests], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def count_tokens(documents: DataFrame, vocabulary: str, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``n_tokens`` of every document's whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(vocabulary) as words:
            for batch in slices(batches):
                sizes = pc.list_value_length(encode_texts(batch.column("text"), words)).cast(pa.int64())
                columns = [batch.column(c) for c in ("doc_id", *keep)]
                yield pa.RecordBatch.from_arrays([*columns, sizes], ["doc_id", *keep, "n_tokens"])

    rows = documents.select("doc_id", *keep, "text")
    return rows.mapInArrow(count, rows.drop("text").schema.add("n_tokens", "long"))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and their ``text`` for rows with ids of the same vocabulary.

    Null and empty lists of ids become an empty text.  As the vocabulary has
    word-end marks and no decoder, the text shows every token.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("token_ids")
            text = decode_texts(ids, encoder(vocabulary))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, text], ["doc_id", "token_ids", "text"])

    rows = encoded.select("doc_id", F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids"))
    return rows.mapInArrow(decode, "doc_id long, token_ids array<int>, text string")
