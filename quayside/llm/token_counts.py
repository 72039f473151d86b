"""Token counts from a tokenizer compiled to finite-state transducers.

Byte-level BPE tokenizers cut a text into pieces and merge bytes within each.
Both steps are finite-state, so their transitions can carry what they add to
the result, and no token is ever built:

* The split transducer reads classes of characters and marks where pieces
  begin. Texts are laid end to end and cut into short chunks of equal length.
  For every chunk a map tells, from each state it may start in, the state it
  ends in. Maps are functions, so a parallel prefix scan composes them and
  yields every chunk's true first state; then all chunks are marked at once.
* The merge transducer reads bytes. A transition tells how many tokens the
  encoding grows (or shrinks) by. There would be very many states, so a
  transition is compiled when a text first needs it. Pieces of any length are
  read in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.pieces import BYTES_AS_CHARACTERS, byte_characters
from quayside.llm.tables import parts_of, ship_package

CHUNK = 256
SETTLE = 32
PART = 400_000
KNOWN_PIECES = 300_000
KNOWN_STATES = 200_000

# No text holds this character, as UTF-8 has no surrogates.
END = "\ud800"

# Character classes. Some letters end a contraction ('s, 't, 'm, 'd) or are part of one ('re, 've, 'll).
LETTER, ENDING, R, V, L, E, NUMBER, SPACE, GAP, QUOTE, OTHER, STOP = range(12)
# States: a piece must begin next; within letters, numbers, other characters; white space of
# one or more characters, ending in a space or not; a quote, and a quote with a letter.
(FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_SPACE, SPACES, ONE_GAP, GAPS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L) = range(12)
# Marks: a piece begins here, or one character before.
HERE, BEFORE = 1, 2


def _split_step(state: int, char: int) -> tuple[int, int]:
    """Next state and marks of the split transducer."""
    letter = char <= E
    run = IN_LETTERS if letter else {NUMBER: IN_NUMBERS, QUOTE: IN_OTHERS, OTHER: IN_OTHERS}.get(char)
    begin = {SPACE: ONE_SPACE, GAP: ONE_GAP, QUOTE: QUOTED, STOP: FRESH}.get(char, run), HERE
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        if char == {QUOTED_R: E, QUOTED_V: E, QUOTED_L: L}[state]:
            return FRESH, 0
        after, marks = _split_step(IN_LETTERS, char)
        return after, marks | BEFORE
    if state == QUOTED and char in (ENDING, R, V, L):
        return {ENDING: FRESH, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[char], 0
    if state in (ONE_SPACE, SPACES, ONE_GAP, GAPS):
        if char in (SPACE, GAP):
            return (SPACES if char == SPACE else GAPS), 0
        if char == STOP or state == ONE_GAP:
            return begin
        # the last of several gaps leaves the others; only a space joins what follows
        alone = BEFORE if state in (SPACES, GAPS) else 0
        return (begin[0], HERE | alone) if state == GAPS else (run, alone)
    if state == run or (state == QUOTED and run == IN_OTHERS):
        return run, 0
    return begin


class SplitTransducer:
    """Finds where the pieces of texts begin."""

    def __init__(self):
        import regex

        every = "".join(map(chr, range(0x110000)))
        self.classes = np.full(len(every), OTHER, dtype=np.uint8)
        for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", GAP)):
            for found in regex.finditer(pattern, every):
                self.classes[found.start():found.end()] = kind
        for char, kind in {" ": SPACE, "'": QUOTE, "r": R, "v": V, "l": L, "e": E, END: STOP, **dict.fromkeys("stmd", ENDING)}.items():
            self.classes[ord(char)] = kind
        steps = [_split_step(state, char) for state in range(12) for char in range(12)]
        self.next, self.marks = (np.array(column, dtype=np.uint8) for column in zip(*steps, strict=True))

    def starts(self, points: np.ndarray) -> np.ndarray:
        """Places where pieces begin in an array of code points that ends with ``END``."""
        n_chunks = -(-len(points) // CHUNK)
        chars = np.full(n_chunks * CHUNK, STOP, dtype=np.uint8)
        chars[:len(points)] = self.classes[points]
        chars = np.ascontiguousarray(chars.reshape(n_chunks, CHUNK).T)  # a row per place within the chunks

        maps = np.repeat(np.arange(12, dtype=np.uint8)[:, None], n_chunks, axis=1)
        for first in range(0, CHUNK, SETTLE):
            # most chunks soon end in one state, whichever they started in
            one = (maps == maps[0]).all(axis=0)
            for chunks, rows in ((np.flatnonzero(one), 1), (np.flatnonzero(~one), 12)):
                here = maps[:rows, chunks]
                for row in chars[first:first + SETTLE, chunks]:
                    here = self.next[here * np.uint8(12) + row]
                maps[:, chunks] = here
        reach = 1
        while reach < n_chunks:  # each map takes in the maps of ever more chunks before it
            maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
            reach *= 2
        state = np.concatenate([[FRESH], maps[FRESH, :-1]]).astype(np.uint8)

        marks = np.empty_like(chars)
        for row, out in zip(chars, marks, strict=True):
            step = state * np.uint8(12) + row
            out[:] = self.marks[step]
            state = self.next[step]
        marks = marks.T.ravel()[:len(points)]
        begins = marks & HERE > 0
        begins[:-1] |= marks[1:] & BEFORE > 0
        return np.flatnonzero(begins)


class MergeTransducer:
    """Counts the tokens of pieces, given in the vocabulary's characters for bytes.

    The encoding of what was read ends with a token at every place. A state
    holds the read characters with which a longer token may begin, and the
    last token and number of tokens at each place where one can. The next token is
    the one that may follow the token before it.
    """

    def __init__(self, model: object):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer(model)
        self.tokens = frozenset(self.tokenizer.get_vocab())
        self.openings = frozenset(t[:i] for t in self.tokens for i in range(len(t)))
        self._forget()

    def _forget(self) -> None:
        start = ("", (("", 0),))
        self.contents, self.numbers = [start], {start: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.pairs: dict[tuple[str, str], bool] = {}

    def _follows(self, before: str, token: str) -> bool:
        """Whether merging leaves two tokens as they are, side by side."""
        if (before, token) not in self.pairs:
            merged = self.tokenizer.encode([before + token], is_pretokenized=True, add_special_tokens=False).tokens
            self.pairs[before, token] = merged == ([before, token] if before else [token])
        return self.pairs[before, token]

    def _last_token(self, state: int, char: str) -> tuple[int, int]:
        """Where the last token begins after one more character, and how many tokens there are more."""
        opening, ends = self.contents[state]
        read = opening + char
        for i, end in enumerate(ends):
            if end and read[i:] in self.tokens and self._follows(end[0], read[i:]):
                return i, end[1] + 1
        raise ValueError(f"no token ends {read!r}")

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        at, more = self._last_token(state, char)
        opening, ends = self.contents[state]
        read = opening + char
        kept = next(i for i in range(len(read) + 1) if read[i:] in self.openings)
        content = read[kept:], (*(
            (end[0], end[1] - more) if end and read[i:] in self.openings else None
            for i, end in enumerate(ends[kept:], kept)), (read[at:], 0))
        if content not in self.numbers:
            self.numbers[content] = len(self.contents)
            self.contents.append(content)
            self.steps.append({})
        self.steps[state][char] = step = self.numbers[content], more
        return step

    def count(self, piece: str) -> int:
        if len(self.contents) > KNOWN_STATES:
            self._forget()
        state, total, steps = 0, 0, self.steps
        for char in piece[:-1]:
            state, more = steps[state].get(char) or self._compile(state, char)
            total += more
        return total + (steps[state].get(piece[-1]) or self._last_token(state, piece[-1]))[1]


class _PieceCounts(dict):
    """Token counts of pieces that the merge transducer has read."""

    def __init__(self, transducer: MergeTransducer):
        super().__init__({END.encode("utf-8", "surrogatepass"): 0})
        self.transducer, self.shown = transducer, dict(enumerate(byte_characters()))

    def __missing__(self, piece: bytes) -> int:
        count = self.transducer.count(piece.decode(BYTES_AS_CHARACTERS).translate(self.shown))
        if len(piece) < 100:
            self[piece] = count
        return count


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of a file would give them,
    its special strings included and without tokens added around texts."""

    # A long text is cut where a gap follows another character: a piece always begins there.
    parts = re.compile(r"(?s).{%d,}?(?<=\S)(?=[ \n])|.+" % PART).findall

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.split = SplitTransducer()
        self.counts = _PieceCounts(MergeTransducer(tokenizer.model))

    def count(self, texts: list[str]) -> np.ndarray:
        total = np.zeros(len(texts), dtype=np.int64)
        held, owner, size = [], [], 0
        for i, text in enumerate(texts):
            between = self.special.split(text)
            total[i] += len(between) - 1
            for part in (p for b in between for p in ([b] if len(b) <= PART else self.parts(b))):
                held.append(part)
                owner.append(i)
                size += len(part)
                if size > PART:
                    np.add.at(total, owner, self._count_parts(held))
                    held, owner, size = [], [], 0
        if held:
            np.add.at(total, owner, self._count_parts(held))
        return total

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        if len(self.counts) > KNOWN_PIECES:
            self.counts = _PieceCounts(self.counts.transducer)
        text = END.join([*parts, ""])
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        starts = self.split.starts(points)
        n_bytes = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
        borders = np.concatenate([[0], np.cumsum(n_bytes, dtype=np.int32)])[np.append(starts, len(points))].astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(borders), pa.py_buffer(text.encode("utf-8", "surrogatepass"))]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        counts = np.fromiter(map(self.counts.__getitem__, distinct), dtype=np.int64, count=len(distinct))[pieces.indices.to_numpy()]
        ends = np.cumsum([len(p) + 1 for p in parts])
        return np.diff(np.concatenate([[0], np.cumsum(counts)[np.searchsorted(starts, ends - 1)]]))


@cache
def load(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens) of every document.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library with the
    usual split pattern. Null texts count as empty and have no tokens;
    repeated rows are counted each; other columns are ignored. Texts may be of
    any length: they are read in parts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(tokenizer)
        for batch in parts_of(batches):
            texts = pc.fill_null(batch["text"], "")
            n_tokens = counter.count(texts.to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                                   "n_tokens": pa.array(n_tokens), "over_limit": pa.array(n_tokens > limit)})

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
