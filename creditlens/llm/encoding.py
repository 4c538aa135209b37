"""Token ids of whole texts by the ``tokenizers`` library, computed once per distinct word."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from itertools import chain
from string import punctuation as SIGNS

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Texts are worked on in runs of about this many bytes, whatever the Arrow batch holds.
RUN_BYTES = 8 << 20
# Words remembered by one Python worker, and the longest word worth remembering.
KNOWN_WORDS, KNOWN_BYTES = 200_000, 64
# New words encoded in one text.
JOINED = 500


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file as bytes, to be broadcast: executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a text array with about ``limit`` bytes each; a longer text stands alone."""
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        yield texts.slice(start, stop - start)


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, len(values)) < 1 << 31 else np.int64  # half the memory to move
    return values[np.arange(total, dtype=kind) + np.repeat((starts - ends + lengths).astype(kind), lengths)]


class Encoder:
    """Encodes texts without added special tokens; their strings inside a text follow the library's default.

    Where the tokenizer drops white space, the distinct words between ASCII white space are
    encoded once; other tokenizers get whole texts.
    """

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        apart = [self._ids([x])[0].tolist() for x in ("a b\n\tc  ", "a", "b", "c")]
        self.by_word = apart[0] == apart[1] + apart[2] + apart[3]
        suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
        self.closing = np.zeros(vocabulary_size(self.tokenizer), bool)  # tokens that end a word
        if suffix:
            self.closing[[i for x, i in self.tokenizer.get_vocab().items() if x.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, with the start and length of each word's.

        Letters with or without signs behind them are encoded in long texts, which is
        faster, and told apart by the tokens that end a word: one for the letters, one for
        the signs. A text with any other number of such tokens is done again word by word.
        """
        letters, before_signs = (pc.utf8_is_alpha(x).to_numpy(zero_copy_only=False) for x in (words, pc.ascii_rtrim(words, SIGNS)))
        kind = np.where(letters, 1, np.where(before_signs, 2, 0)) * self.closing.any()
        plain = np.flatnonzero(kind)
        cuts = np.append(np.arange(0, len(plain), JOINED), len(plain))
        ids, lengths = self._ids(pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words.take(pa.array(plain))), " ").to_pylist())
        stops = np.cumsum(lengths)
        parts, starts, sizes, alone = [ids], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [np.flatnonzero(kind == 0)]
        for first, last, start, stop in zip(cuts, cuts[1:], stops - lengths, stops):
            group = plain[first:last]
            closes = start + 1 + np.flatnonzero(self.closing[ids[start:stop]])
            nth = np.cumsum(kind[group]) - 1
            if len(closes) == nth[-1] + 1:
                starts[group] = np.append(start, closes[nth[:-1]])
                sizes[group] = closes[nth] - starts[group]
            else:
                alone.append(group)
        group = np.concatenate(alone)
        more, lengths = self._ids(words.take(pa.array(group)).to_pylist())
        starts[group], sizes[group] = len(ids) + np.cumsum(lengths) - lengths, lengths
        return np.concatenate([ids, more]), starts, sizes

    def _remember(self, words: pa.Array, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        self.words = pa.concat_arrays([self.words, words])
        ends = len(self.ids) + np.cumsum(lengths)
        self.ids = np.concatenate([self.ids, ragged_take(ids, starts, lengths)])
        self.starts, self.lengths = np.concatenate([self.starts, ends - lengths]), np.concatenate([self.lengths, lengths])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text (null: none)."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        if not self.by_word:
            return self._ids(texts.to_pylist())
        split = pc.ascii_split_whitespace(texts)
        bounds = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])
        coded = split.flatten().dictionary_encode()
        distinct, codes = coded.dictionary, coded.indices.to_numpy()
        place = pc.fill_null(pc.index_in(distinct, self.words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        fresh = distinct.take(pa.array(new))
        ids, fresh_starts, fresh_lengths = self._word_ids(fresh)
        # Every word is a slice of one array: the remembered ids, then those met for the first time.
        pool = np.concatenate([self.ids, ids])
        starts, lengths = np.append(self.starts, 0)[place], np.append(self.lengths, 0)[place]
        starts[new], lengths[new] = len(self.ids) + fresh_starts, fresh_lengths
        # A word seen once is unlikely to come again, and a very long one costs too much to keep.
        keep = np.flatnonzero((np.bincount(codes, minlength=len(distinct))[new] > 1) & (pc.binary_length(fresh).to_numpy() <= KNOWN_BYTES))
        self._remember(fresh.take(pa.array(keep)), ids, fresh_starts[keep], fresh_lengths[keep])
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        return ragged_take(pool, starts[codes], lengths[codes]), np.diff(ends[bounds])


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    """The worker's encoder for a vocabulary, kept between batches and tasks."""
    return Encoder(vocabulary)


def vocabulary_size(tokenizer: Tokenizer) -> int:
    """One more than the largest id."""
    return 1 + max(tokenizer.get_vocab().values())
