"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes, so their tokens are compared by the byte
offsets where they end.  Merging the two rising lists of ends brings common
ends together.  Binary searches along the diagonals of the merge cut it into
pieces of equal work, which are then sorted independently of each other; one
long text thus costs no more memory at a time than many short ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from barworks.llm.arrow import append_columns

# How byte-level tokenizers split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Runs that take the fast encoder time in the square of their length.
LONG_RUN = re.compile(r"\S{2000}|\s{2000}")
# Ends of both tokenizers that one piece of a merge holds.
PIECE = 512


class ByteTokenizer:
    """A byte-level BPE file of the tokenizers library."""

    def __init__(self, definition: str):
        self.definition = definition
        data = json.loads(definition)
        # Printable bytes are written as themselves, others as letters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {t["content"] for t in data["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in data["model"]["vocab"].items()
                 if token not in special}
        merged = [data["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)]
                  for m in data["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the order of the merges")
        self.tokens = {i: token for token, i in ranks.items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if LONG_RUN.search(text):
            return np.array(_library(self.definition).encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


@lru_cache(maxsize=1)
def _library(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceTokenizer:
    """A sentencepiece model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.model.id_to_piece, range(self.model.vocab_size()))
        self.tokens = {i: bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)}

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int64)


def equal_pieces(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Cut the merge of two rising arrays every ``piece`` elements.

    Returns how many elements of ``a``, and of ``b``, come before each cut; of
    equal elements that of ``a`` comes first."""
    cuts = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, cuts - len(b)), np.minimum(cuts, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = np.zeros(len(cuts), bool)
        before[open_] = a[middle[open_]] <= b[(cuts - middle - 1)[open_]]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, cuts - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side end up to each common end.

    ``a`` and ``b`` rise strictly.  The pieces are rows of a matrix that are
    sorted on their own; an end of ``a`` that closes one piece may meet its
    equal at the start of the next."""
    from_a, from_b = equal_pieces(a, b, piece)
    rows = len(from_a) - 1
    ends = np.full(rows * piece, np.iinfo(np.int64).max)
    row_a, row_b = (np.repeat(np.arange(rows), np.diff(cuts)) for cuts in (from_a, from_b))
    # Twice the end, and one more for ``b``, so that equal ends are neighbours.
    ends[row_a * piece + np.arange(len(a)) - from_a[row_a]] = a * 2
    ends[row_b * piece + np.diff(from_a)[row_b] + np.arange(len(b)) - from_b[row_b]] = b * 2 + 1
    merged = np.sort(ends.reshape(rows, piece), axis=1).ravel()[:len(a) + len(b)]
    of_a = merged % 2 == 0
    met = np.flatnonzero(of_a[:-1] & (merged[:-1] + 1 == merged[1:]))
    seen_a = np.cumsum(of_a)[met]
    return seen_a, met + 2 - seen_a


class Aligner:
    """Aligns texts with the two tokenizers, a slice of rows at a time."""

    def __init__(self, definition: str, model: bytes):
        self.sides = [ByteTokenizer(definition), PieceTokenizer(model)]
        self.bytes = [pa.array([side.tokens.get(i, b"") for i in range(max(side.tokens) + 1)], pa.large_binary())
                      for side in self.sides]
        self.sizes = [np.diff(np.frombuffer(tokens.buffers()[1], np.int64)) for tokens in self.bytes]
        # Each id as text, with what may follow it.
        self.ids = max(map(len, self.sizes))
        self.labels = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.ids)])

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of both, or none where their bytes are not the text's."""
        if text:
            found = self.sides[0].encode(" " + text), self.sides[1].encode(text)
            want = pa.py_buffer((" " + text).encode())
            joined = [tokens.take(pa.array(ids)).buffers()[2] for tokens, ids in zip(self.bytes, found)]
            if all(b is not None and b.equals(want) for b in joined):
                return found
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, texts: pa.Array) -> list[pa.Array]:
        found = [self.tokens(t) for t in texts.to_pylist()]
        counts = np.array([[len(a), len(b)] for a, b in found], np.int64)
        a, b = map(np.concatenate, zip(*found))
        if not len(a):
            none = np.zeros(len(texts) + 1, np.int32)
            return [*(pa.array(counts[:, k]) for k in (0, 1, 0)), pa.array([""] * len(texts)),
                    pa.ListArray.from_arrays(pa.array(none), pa.array([], pa.int64()))]
        last_a, last_b = common_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        groups = np.searchsorted(last_a, np.append(0, np.cumsum(counts[:, 0])), side="right")
        pairs = a[last_a - 1] * len(self.sizes[1]) + b[last_b - 1]
        return [pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(np.diff(groups)),
                self.write(a, b, last_a, last_b, np.cumsum(counts.sum(axis=1))),
                pa.ListArray.from_arrays(pa.array(groups.astype(np.int32)), pa.array(pairs))]

    def write(self, a, b, last_a, last_b, ends) -> pa.Array:
        """The groups as text, ``a1,a2|b1;a3|b2,b3``; ``ends`` has the number of
        tokens of both sides up to the end of each row."""
        places = np.empty(len(a) + len(b), np.int64)
        label_a, label_b = a.copy(), b.copy()
        label_a[last_a - 1] += self.ids
        label_b[last_b - 1] += 2 * self.ids
        places[np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1]), np.diff(last_a, prepend=0))] = label_a
        places[np.arange(len(b)) + np.repeat(last_a, np.diff(last_b, prepend=0))] = label_b
        places[ends[ends > 0] - 1] = places[ends[ends > 0] - 1] % self.ids + 3 * self.ids
        written = self.labels.take(pa.array(places))
        _, offsets, data = written.buffers()
        starts = np.frombuffer(offsets, np.int32)[np.append(0, ends)]
        return pa.StringArray.from_buffers(len(ends), pa.py_buffer(starts), data)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(definition, model)


def align(docs: DataFrame, byte_bpe_path: str, piece_model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of each whole text's tokens.

    New columns: ``n_a`` and ``n_b`` tokens of the byte-level and of the
    sentencepiece file; ``n_groups``, the shortest runs of tokens that cover
    the same bytes; ``groups``, their ids as ``a1,a2|b1;a3|b2,b3``; and
    ``links``, for each group the pair of tokens that end it, as one number.

    Texts are read with a space in front, which the second tokenizer adds by
    itself.  Special tokens written out in a text are plain text.  A null or
    empty text has no tokens, nor has one that a tokenizer changes.  Rows are
    independent, so repeated rows and ties do not matter; columns named like
    the new ones are replaced.  Only the process that plans the job reads the
    files."""
    with open(byte_bpe_path, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((definition, file.read()))
    fields = [StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups")]
    fields += [StructField("groups", StringType()), StructField("links", ArrayType(LongType()))]

    def make():
        aligner = _aligner(*shared.value)
        return lambda part: aligner.align(part.column(text))

    return append_columns(docs, text, fields, make)


def rate_links(aligned: DataFrame, piece_model_path: str) -> DataFrame:
    """``aligned`` with, for each row, how common its links are in all rows.

    ``count_sum`` adds up the counts of the links' pairs; ``n_best`` counts the
    links that no other partner of their second token beats.  Give a written
    table, since it is read twice.

    Two tokens that end together end in the same bytes: one is an ending of
    the other.  The number of pairs is thus bounded by the bytes of the two
    vocabularies, some hundred thousand, whatever the texts."""
    size = sentencepiece.SentencePieceProcessor(model_file=piece_model_path).vocab_size()
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toArrow()
    pairs, counts = (counted.column(k).to_numpy() for k in (0, 1))
    best = np.zeros(size, np.int64)
    np.maximum.at(best, pairs % size, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == best[pairs % size]))
    new = ["n_best", "count_sum"]
    kept = [f for f in aligned.schema.fields if f.name.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, is_best = shared.value
        for batch in batches:
            links = batch.column("links")
            ends = np.append(0, np.cumsum(links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            found = np.searchsorted(pairs, links.flatten().to_numpy(zero_copy_only=False))
            sums = [np.append(0, np.cumsum(values[found]))[ends] for values in (is_best, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(np.diff(s)) for s in sums],
                                             [f.name for f in kept] + new)

    return aligned.mapInArrow(run, StructType(kept + [StructField(n, LongType()) for n in new]))
