"""Packing of tokenised documents into fixed-length training sequences.

Documents are placed online by the sum-of-squares rule: of all fill levels
that still have room, and a new sequence, take the one after which the sum of
the squared numbers of open sequences per level is smallest. That keeps the
levels varied, so that most later documents find an exact fit. Whole windows
of long documents are cut off first. What is still open at the end is laid
end to end, cut into full sequences, and the rest into sequences whose
lengths are powers of two, which need no padding.

Every task packs the rows of its own input partition, so nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.llm.text import map_texts, split_words, text_slices

KNOWN_WORDS = 1 << 19
JOINED_WORDS = 1 << 10
SLICE_BYTES = 1 << 22
OPEN_WINDOWS = 1 << 12
# Latin letters. The one left out, a capital I with a dot, ends in a combining mark when lower-cased.
LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ſ]"
# A word of letters with punctuation behind it, which the tokenizer takes apart in any case.
PUNCTUATED = rf"^({LETTERS}+)([.,;:!?#$%&*]+)$"


def _runs(ids: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs numbered ``which`` laid end to end, and their bounds; run i of ``ids`` lies between bounds i and i + 1."""
    starts = bounds[which]
    lengths = bounds[which + 1] - starts
    laid = np.append(0, np.cumsum(lengths))
    return ids[np.repeat(starts - laid[:-1], lengths) + np.arange(laid[-1])], laid


class WordEncoder:
    """Encodes texts by a tokenizer that drops white space, remembering each word's ids.

    Such a tokenizer never joins text across white space, nor letters with
    punctuation, so the ids of a text are those of its words in turn. Above
    ``KNOWN_WORDS`` words, only the half that was met most often is kept.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # Word i has its ids between bounds i and i + 1, and was met in met[i] calls.
        self.known: dict[str, int] = {}
        self.ids, self.bounds, self.met = np.empty(0, np.uint32), np.zeros(1, np.int64), np.empty(0, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _learn(self, words: np.ndarray) -> None:
        """Remember new words.

        Words of letters are encoded many at a time, which is faster, where
        the tokenizer marks the last id of each. The others go one by one.
        """
        plain = pc.match_substring_regex(pa.array(words, pa.string()), f"^{LETTERS}+$").to_numpy(zero_copy_only=False)
        joined, alone = words[plain].tolist(), words[~plain].tolist()
        learnt, found = [], []
        for at in range(0, len(joined), JOINED_WORDS):
            some = joined[at : at + JOINED_WORDS]
            ids, _ = self._ids([" ".join(some)])
            ends = np.flatnonzero(self.ends_word[ids])
            if len(ends) == len(some):
                learnt += some
                found.append((ids, np.diff(ends, prepend=-1)))
            else:
                alone += some
        ids, sizes = zip(*found, self._ids(alone))
        first = len(self.known)
        self.ids = np.concatenate([self.ids, *ids])
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes)))
        self.met = np.append(self.met, np.zeros(len(words), np.int64))
        self.known.update(zip(learnt + alone, range(first, first + len(words))))

    def _forget(self) -> None:
        """Keep the half of ``KNOWN_WORDS`` that was met most often."""
        kept = np.sort(np.argsort(-self.met, kind="stable")[: KNOWN_WORDS // 2])
        self.known = dict(zip(np.array(list(self.known), object)[kept], range(len(kept))))
        self.ids, self.bounds = _runs(self.ids, self.bounds, kept)
        self.met = self.met[kept]

    def _numbers(self, words: pa.StringArray) -> np.ndarray:
        """The numbers of distinct words, new or known."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = words.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = numbers < 0
        if new.any():
            self._learn(words[new])
            numbers[new] = [self.known[w] for w in words[new]]
        self.met[numbers] += 1
        return numbers

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers; none for null."""
        words = split_words(pc.ascii_lower(texts))
        parts = split_words(pc.replace_substring_regex(words.distinct, PUNCTUATED, r"\1 \2"))
        numbers = self._numbers(parts.distinct)
        ids, bounds = _runs(self.ids, self.bounds, numbers[parts.ids])
        ids, bounds = _runs(ids, bounds[np.append(0, np.cumsum(parts.sizes))], words.ids)
        return (ids[a:b] for a, b in pairwise(bounds[np.append(0, np.cumsum(words.sizes))]))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per process, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


class SequencePacker:
    """Places pieces into sequences of ``length`` tokens by the sum-of-squares rule.

    ``levels[f]`` counts the open sequences that hold f tokens. Rows are
    (document, start, ids, sequence, offset).
    """

    def __init__(self, length: int, first_sequence: int):
        self.length, self.next = length, first_sequence
        self.levels = np.zeros(length + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(length)]
        self.windows = 0

    def _new(self) -> int:
        self.next += 1
        return self.next - 1

    def add(self, doc: int, ids: bytes) -> Iterator[tuple]:
        """Place one document; yields the rows of the sequences that this fills."""
        whole = self.length * 4
        cut = len(ids) // whole * whole
        for at in range(0, cut, whole):
            yield doc, at // 4, ids[at : at + whole], self._new(), 0
        size = (len(ids) - cut) // 4
        if not size:
            return
        # Moving a sequence from level f to f + size changes the sum by 2 (n[f + size] - n[f]) + 2,
        # filling one up by 1 - 2 n[f], and a new one by 2 n[size] + 1.
        have = self.levels[1 : self.length - size + 1]
        change = 2 * (self.levels[1 + size : self.length + 1] - have) + 2
        change[-1:] -= 1
        change[have == 0] = np.iinfo(np.int64).max
        level = len(change) - int(np.argmin(change[::-1])) if len(change) else 0
        if not level or change[level - 1] > 2 * self.levels[size] + 1:
            level, window = 0, []
            self.windows += 1
        else:
            window = self.open[level].pop()
            self.levels[level] -= 1
        window.append((doc, cut // 4, ids[cut:]))
        if level + size == self.length:
            self.windows -= 1
            yield from self._close(window)
        else:
            self.open[level + size].append(window)
            self.levels[level + size] += 1
        if self.windows > OPEN_WINDOWS:
            yield from self.flush()

    def _close(self, window: list[tuple]) -> Iterator[tuple]:
        sequence, offset = self._new(), 0
        for doc, start, ids in window:
            yield doc, start, ids, sequence, offset
            offset += len(ids) // 4

    def flush(self) -> Iterator[tuple]:
        """Close all open sequences, cutting their pieces so that none needs padding."""
        pieces = [p for level in reversed(self.open) for window in level for p in window]
        left = sum(len(ids) for *_, ids in pieces) // 4
        room, window = min(self.length, left), []
        for doc, start, ids in pieces:
            while ids:
                if not window and room < self.length:
                    room = 1 << (left.bit_length() - 1)
                taken = ids[: 4 * room]
                window.append((doc, start, taken))
                start, ids = start + len(taken) // 4, ids[len(taken) :]
                room, left = room - len(taken) // 4, left - len(taken) // 4
                if not room:
                    yield from self._close(window)
                    room, window = min(self.length, left), []
        self.levels[:] = 0
        self.open = [[] for _ in range(self.length)]
        self.windows = 0


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``length`` tokens.

    A document is its text's ids and then ``end_id``; a null text is empty.
    One row per piece: ``id_col``, ``start`` (its document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Repeated
    rows are packed each for itself; an empty table gives no rows.
    ``tokenizer_path`` must exist on every machine and name a tokenizer that
    drops white space.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    kind = source.schema[0].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(tokenizer_path)
        packer = SequencePacker(length, TaskContext.get().partitionId() << 32)
        kind_of_id = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            docs_, starts, ids, sequences, offsets = zip(*rows)
            names, totals = zip(*docs_)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(names, kind_of_id), pa.array(starts, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([zlib.crc32(i) for i in ids], pa.int64()), pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
                ],
                names=[id_col, "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

        rows: list[tuple] = []
        for batch in batches:
            kind_of_id = batch.schema[0].type
            for first, texts in text_slices(batch.column(1), SLICE_BYTES):
                names = batch.column(0).slice(first, len(texts)).to_pylist()
                for name, ids in zip(names, encoder.encode(texts)):
                    ids = ids.tobytes() + end
                    rows.extend(packer.add((name, len(ids) // 4), ids))
                    if len(rows) > 4096:
                        yield table(rows)
                        rows = []
        rows.extend(packer.flush())
        if rows:
            yield table(rows)

    return map_texts(source, run, f"`{id_col}` {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
