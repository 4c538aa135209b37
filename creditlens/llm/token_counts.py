"""Exact token counts by rank-synchronous merging of byte-pair symbols in numpy arrays."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.encoding import read_vocabulary, runs

# White space as Unicode's White_Space property has it, which Python's \s exceeds.
SPACE = "\t-\r \x85\xa0\N{OGHAM SPACE MARK}\N{EN QUAD}-\N{HAIR SPACE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
# Pieces that byte-level splitting never joins: a word with one space before it, or white space.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NEVER = np.iinfo(np.int64).max
# Pieces whose counts one Python worker keeps, and the longest piece worth keeping.
KNOWN_PIECES, KNOWN_CHARS = 700_000, 64


class MergeCounter:
    """Counts the symbols that survive a byte-level BPE vocabulary's merges."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model, ids = spec["model"], spec["model"]["vocab"]
        splitter, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
        odd = [k for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or odd or spec["normalizer"] or splitter.get("type") != "ByteLevel":
            raise ValueError("merge counting needs a byte-level BPE vocabulary without a normalizer")
        if splitter["add_prefix_space"] or any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in added):
            raise ValueError("merge counting takes no prefix spaces and no stripping special tokens")
        self.split = Tokenizer.from_str(vocabulary.decode("utf-8")).pre_tokenizer.pre_tokenize_str
        special = sorted((re.escape(x["content"]) for x in added), key=len, reverse=True)
        self.special = re.compile("|".join(special) or r"(?!)")

        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        left, right, self.product = (np.array([ids[x] for x in part], np.int64) for part in (*zip(*pairs), map("".join, pairs)))
        born = np.full(max(ids.values()) + 1, -1)
        born[self.product] = np.arange(len(pairs))
        if len(np.unique(self.product)) < len(pairs) or (np.maximum(born[left], born[right]) >= np.arange(len(pairs))).any():
            raise ValueError("merging a rank at once needs each token made by one merge of earlier tokens")
        self.width = len(born)
        keys = left * self.width + right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.letters = np.zeros(1 + max(ord(x) for x in ids if len(x) == 1), np.int64)
        for letter in (x for x in ids if len(x) == 1):
            self.letters[ord(letter)] = ids[letter]
        self.known: dict[str, int] = {}

    def surviving(self, words: list[str]) -> np.ndarray:
        """Symbols left of each pre-token (in the vocabulary's byte alphabet).

        Each round finds the lowest rank of every sequence and applies it wherever it
        occurs in that sequence; sequences without a pair to merge leave with their length.
        """
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        lengths = np.array([len(x) for x in words], np.int64)
        left, which = lengths.copy(), np.flatnonzero(lengths)
        lengths = lengths[which]
        while len(which):
            ends = np.cumsum(lengths)
            keys = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.append(np.where(self.keys[at] == keys, self.ranks[at], NEVER), NEVER)
            rank[ends - 1] = NEVER
            lowest = np.minimum.reduceat(rank, ends - lengths)
            merging = lowest < NEVER
            hits = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank < NEVER))
            # In a run such as "aaaa" every other pair merges, from the left.
            first = np.append(True, np.diff(hits) > 1)[: len(hits)]
            hits = hits[(hits - hits[first][np.cumsum(first) - 1]) % 2 == 0]
            symbols[hits] = self.product[rank[hits]]
            keep = np.repeat(merging, lengths)
            gone = np.zeros(len(symbols), np.int64)
            gone[hits + 1] = 1
            lengths = lengths - np.add.reduceat(gone, ends - lengths)
            left[which] = lengths
            symbols, lengths, which = symbols[keep & (gone == 0)], lengths[merging], which[merging]
        return left

    def _learn(self, pieces: set[str]) -> dict[str, int]:
        order = list(pieces)
        words = [[word for word, _ in self.split(x)] for x in order]
        left = self.surviving([x for group in words for x in group])
        ends = np.concatenate([[0], np.cumsum(left)])[np.cumsum([0, *map(len, words)])]
        return dict(zip(order, np.diff(ends).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; strings of special tokens count one, as the library has it."""
        parts = [self.special.split(x) for x in texts]
        pieces = [[piece for part in split for piece in PIECE.findall(part)] for split in parts]
        fresh = self._learn(set().union(*pieces) - self.known.keys())
        self.known.update(fresh)
        counts = [len(split) - 1 + sum(map(self.known.__getitem__, found)) for split, found in zip(parts, pieces)]
        full = len(self.known) > KNOWN_PIECES
        for piece in [x for x in fresh if full or len(x) > KNOWN_CHARS]:
            del self.known[piece]
        return counts


@functools.lru_cache(maxsize=2)
def counter(vocabulary: bytes) -> MergeCounter:
    return MergeCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """Token count of every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``), one
    row per input row. A null text counts as empty; repeated rows stay repeated.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        count = counter(vocabulary.value).count
        return pa.array([n for run in runs(pc.fill_null(texts, "")) for n in count(run.to_pylist())], pa.int64())

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
