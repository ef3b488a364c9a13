"""Byte-pair encoding and decoding of documents.

White space always ends a word, so a text's tokens are those of its words in
order.  A task encodes each distinct word once: the new words of a slice are
visited in sorted order, which is the depth-first order of their trie, and a
word starts from the states of the prefix that it shares with the one before.
The state of a prefix is the last token of its encoding; with it, the next
prefix needs no merge loop, only a search for the one token that may follow.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField
from tokenizers import Tokenizer

from barworks.llm.arrow import append_columns

WORD_END = "</w>"
NEVER = 1 << 60
# Words of printable ASCII and Western letters, and how the tokenizer splits
# them in lower case; it knows other words' rules itself but takes longer.
WESTERN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
WESTERN_PIECES = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# Distinct words, and token pairs, that a worker remembers before it drops
# those it has not met since the last time; together they take some 100 MB.
MAX_REMEMBERED = 200_000


class MergeTable:
    """The merges of a vocabulary, and which tokens may stand side by side."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        # Rank of the merge of two tokens; for each token the rank of the merge
        # that makes it, -1 for a single symbol, and its two parts.
        self.rank: dict[int, int] = {}
        size = max(vocabulary.values()) + 1
        self.made, self.left, self.right = [-1] * size, [0] * size, [0] * size
        for place, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, token = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.rank.setdefault(a << 32 | b, place)
            if self.made[token] < 0:
                self.made[token], self.left[token], self.right[token] = self.rank[a << 32 | b], a, b
        self._adjacent: dict[int, bool] = {}
        self.whole = {token: place for token, place in vocabulary.items() if self.is_whole(token, place)}
        # The longest token for each ending of four symbols.
        self.reach: dict[str, int] = {}
        for token in self.whole:
            body = token.removesuffix(WORD_END)
            ending = body[-4:] + token[len(body):]
            self.reach[ending] = max(len(body), self.reach.get(ending, 0))

    def is_whole(self, text: str, token: int) -> bool:
        """Whether the token is its own encoding."""
        if self.made[token] < 0:
            return len(text.removesuffix(WORD_END)) == 1 or text == WORD_END
        return self._holds(token)

    def _holds(self, token: int) -> bool:
        """Whether the merges of the token's text lead to the token."""
        if self.made[token] < 0:
            return True
        left, right = self.left[token], self.right[token]
        return self._holds(left) and self._holds(right) and self.stay_apart(left, right, self.made[token])

    def stay_apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge ranked before ``until`` joins text of ``left`` to
        text of ``right``.

        Walks back in time from the two finished tokens: at each step the
        token made last falls into its parts, and the pair that then touched
        must not have had a merge due before either of them merged away.  Of
        two equal merges the left one is applied first."""
        rank, made = self.rank, self.made
        left_ends = right_ends = until
        while True:
            due = rank.get(left << 32 | right, NEVER)
            if due < left_ends and due <= right_ends and due != until:
                return False
            made_left, made_right = made[left], made[right]
            if made_left > made_right:
                left, left_ends = self.right[left], made_left
            elif made_right >= 0:
                right, right_ends = self.left[right], made_right
            else:
                return True

    def encode_sorted(self, words: list[str]) -> dict[str, bytes]:
        """Ids, as 32-bit integers, of distinct words that come in sorted order.

        ``lasts[i]`` is the id of the last token of the prefix of ``i`` symbols,
        which begins at ``begins[i]``; only the states behind the prefix shared
        with the word before are new.  A last token is the longest one that
        stays apart from the last token before it."""
        whole, reach, adjacent = self.whole, self.reach, self._adjacent
        if len(adjacent) > MAX_REMEMBERED:
            adjacent.clear()
        found, before, lasts, begins = {}, "", [0], [0]
        for word in words:
            length, shared = len(word), 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1:], begins[shared + 1:]
            # The whole word comes last, with the mark of its end.
            for size in [*range(len(lasts), length), length]:
                end = WORD_END if size == length else ""
                start = max(0, size - reach.get(word[max(0, size - 4):size] + end, 3))
                while start < size:
                    token = whole.get(word[start:size] + end)
                    if token is not None:
                        if start == 0:
                            break
                        key = lasts[start] << 32 | token
                        apart = adjacent.get(key)
                        if apart is None:
                            apart = adjacent[key] = self.stay_apart(lasts[start], token)
                        if apart:
                            break
                    start += 1
                else:
                    raise ValueError(f"the vocabulary has no token for {word[size - 1:size] + end!r}")
                if size < length:
                    lasts.append(token)
                    begins.append(start)
            tokens = [token]
            while start:
                tokens.append(lasts[start])
                start = begins[start]
            tokens.reverse()
            found[word], before = array("i", tokens).tobytes(), word[:-1]
        return found


class Encoder:
    """Encodes texts with the rules of one tokenizer file."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        data = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        # The longest one first where one begins with another; without any, nothing matches.
        self.any_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.table = MergeTable(data["model"]["vocab"], data["model"]["merges"])
        # Words seen lately, and those of the time before.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        # How the tokenizer writes the bytes of each Western letter.
        self.letters = {c: self.library.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def pieces(self, word: str) -> list[str | int]:
        """Special tokens as ids, the rest normalised and split for merging."""
        if word.isalpha() and word.isascii():
            return [word.lower()]
        special = self.any_special.search(word)
        if special:
            return [*self.pieces(word[:special.start()]), self.special[special[0]], *self.pieces(word[special.end():])]
        if WESTERN.fullmatch(word):
            pieces = WESTERN_PIECES.findall(word.lower())
            return pieces if word.isascii() else [piece.translate(self.letters) for piece in pieces]
        plain = self.library.normalizer.normalize_str(word)
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)] if plain else []

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) > MAX_REMEMBERED:
            self.known, self.older = {}, self.known
        missing = words.difference(self.known)
        self.known.update((w, self.older[w]) for w in missing if w in self.older)
        new = {w: self.pieces(w.decode()) for w in missing if w not in self.older}
        encoded = self.table.encode_sorted(sorted({p for ps in new.values() for p in ps if isinstance(p, str)}))
        for word, parts in new.items():
            self.known[word] = b"".join([encoded[p] if isinstance(p, str) else array("i", [p]).tobytes() for p in parts])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = [t.split() for t in texts.fill_null("").cast(pa.binary()).to_pylist()]
        self.learn({w for ws in words for w in ws})
        ids = [b"".join(map(self.known.__getitem__, ws)) for ws in words]
        ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a worker, with the words it has learnt."""
    return Encoder(definition)


def _definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library
    whose words end in ``</w>``; only the process that plans the job reads
    it.  Special tokens written out in a text become their ids.  A null or
    blank text has no tokens.  Rows are independent: repeated rows, ties and
    other columns do not matter, but a column named like ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))

    def make():
        encoder = _encoder(shared.value)
        return lambda part: [encoder.encode(part.column(text))]

    return append_columns(docs, text, [StructField(ids, ArrayType(IntegerType(), False))], make)


def decode(docs: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids: the tokens, special ones
    included, joined by single spaces.  No ids, or a null, give an empty
    text; ids outside the vocabulary are left out."""
    definition = json.loads(_definition(tokenizer_path))
    names = definition["model"]["vocab"] | {t["content"]: t["id"] for t in definition["added_tokens"]}
    by_id = [None] * (max(names.values()) + 1)
    for name, place in names.items():
        by_id[place] = name
    shared = docs.sparkSession.sparkContext.broadcast(by_id)
    fields = [f for f in docs.schema.fields if f.name.lower() != text.lower()]

    def run(batches):
        # A worker that encoded before needs its vocabulary and words no more.
        _encoder.cache_clear()
        tokens = pa.array(shared.value, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                lists = part.column(ids)
                flat, sizes = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0)
                good = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens)))
                names = tokens.take(pc.if_else(good, flat, None))
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False))]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, names)
                if names.null_count:
                    lists = pa.array([[t for t in row if t is not None] for row in lists.to_pylist()],
                                     pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in fields] + [pc.binary_join(lists, " ")],
                    [f.name for f in fields] + [text])

    schema = type(docs.schema)(fields + [StructField(text, StringType())])
    return docs.mapInArrow(run, schema)
