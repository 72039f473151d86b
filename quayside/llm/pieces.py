"""Encoding of texts piece by piece.

Byte-pair tokenizers never merge across the pieces that their split pattern
finds. Each distinct piece of a task's texts is therefore encoded once, and
the texts are put together from the encoded pieces with array operations.
Coarse pieces (words between spaces) find most repetitions cheaply; only new
ones are split by the tokenizer's own pattern.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

MAX_PIECES = 400_000
BYTES_AS_CHARACTERS = "latin-1"

# All ids in a row, and the borders of the encoded items in it.
Encoded = tuple[np.ndarray, np.ndarray]


def byte_characters() -> list[str]:
    """A printable character for each byte: printable Latin-1 characters stand
    for themselves, the others for the code points from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def model_encoder(model: object, word_end: str = "") -> Callable[[list[str]], Encoded]:
    """Encoder of pieces by a byte-level model of the tokenizers library.

    ``word_end`` is the suffix that the model gives the last token of every
    piece, if it has one; it saves keeping track of the pieces.
    """
    from tokenizers import Tokenizer

    # the tasks of an executor share its cores already; threads of each would also hold memory of their own
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, shown = Tokenizer(model), dict(enumerate(byte_characters()))
    last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    if word_end:
        last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(word_end)]] = True

    def encode(pieces: list[str]) -> Encoded:
        shape = [p.encode().decode(BYTES_AS_CHARACTERS).translate(shown) for p in pieces]
        groups = [shape[i:i + 1000] for i in range(0, len(shape), 1000)]
        run = tokenizer.encode_batch_fast if word_end else tokenizer.encode_batch
        done = run(groups, is_pretokenized=True, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in done), dtype=np.int32)
        if word_end:
            return ids, np.concatenate([[0], np.flatnonzero(last[ids]) + 1])
        counts = [np.bincount(np.array(e.word_ids, dtype=np.int64), minlength=len(g)) for e, g in zip(done, groups, strict=True)]
        return ids, np.concatenate([[0], np.cumsum(np.concatenate([[], *counts]).astype(np.int64))])

    return encode


class PieceEncoder:
    """Remembers what ``encode_new`` returns for each piece.

    A cache above ``most`` pieces drops the rare ones; results do not depend
    on it.
    """

    def __init__(self, encode_new: Callable[[list[str]], Encoded], most: int = MAX_PIECES):
        self.encode_new, self.most = encode_new, most
        self.index: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.borders = np.zeros(1, dtype=np.int64)
        self.uses = np.zeros(0, dtype=np.int32)

    def _drop_rare(self) -> None:
        """Keep the pieces that most calls needed, half the cache at most."""
        often = np.argsort(-self.uses, kind="stable")[:self.most // 2]
        often = np.sort(often[self.uses[often] > 1])
        pieces = list(self.index)
        self.index = {pieces[i]: n for n, i in enumerate(often.tolist())}
        lengths = np.diff(self.borders)[often]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        self.ids = self.ids[np.repeat(self.borders[often] - ends[:-1], lengths) + np.arange(ends[-1])]
        self.borders, self.uses = ends, np.ones(len(often), dtype=np.int32)

    def encode(self, texts: pa.ListArray) -> Encoded:
        """Encode texts given as lists of pieces."""
        if len(self.index) > self.most:
            self._drop_rare()
        pieces = texts.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.index]
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            ids, borders = self.encode_new(new)
            self.ids = np.concatenate([self.ids, ids])
            self.borders = np.concatenate([self.borders, borders[1:] + self.borders[-1]])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), dtype=np.int32)])
        known = np.fromiter(map(self.index.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        self.uses[known] += 1
        at = known[pieces.indices.to_numpy()]
        starts = self.borders[at]
        lengths = self.borders[at + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum(texts.value_lengths().to_numpy(), dtype=np.int64)])]


def piece_lists(texts: list[list[str]]) -> pa.ListArray:
    borders = np.cumsum([0, *map(len, texts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(borders), pa.array([p for t in texts for p in t], pa.string()))
