"""Tokenize documents and pack them into sequences of fixed length with hardly any padding.

Full windows are cut off long documents. What remains of each document is placed whole, by the
sum-of-squares rule: into the fill level of open windows that keeps the sum of squared counts of
partially filled windows smallest, so no level piles up and partners for later documents stay
available. At the end of a task the last open windows fill each other up, cut where needed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.shingles import piece_hashes
from fathom.llm.tables import text_slices

WINDOW = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 20
# Pieces of text whose ids a worker remembers.
KNOWN_PIECES = 1 << 19
# Pieces that are encoded in one go.
JOINED_PIECES = 500

# Bytes that can only start a character other than white space.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = _SOLID[0xC3:0xE0] = _SOLID[0xE4:0xF5] = True


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start .. start + length``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class CachedTokenizer:
    """Token ids of texts as little-endian 32-bit integers.

    The byte-level tokenizer starts a new token at every space before a visible character, whatever
    stands before it. So texts are cut there, equal pieces are found by hash, and only pieces not
    seen before are encoded: many at once, since the lengths of the tokens tell whose they are.
    """

    _open: dict[str, "CachedTokenizer"] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Strings such as an end-of-text mark, which are one token wherever they stand.
        marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = re.compile("|".join(map(re.escape, marks)) or r"(?!)")
        # A byte-level token is written with one character for each byte.
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    @classmethod
    def open(cls, path: str) -> CachedTokenizer:
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Encode the pieces of ``data`` at ``starts`` and remember their ids under their sorted ``keys``."""
        # Only a piece that starts with a space stays apart from what comes before it.
        alone = data[starts] != 32
        order = np.argsort(alone, kind="stable")
        sizes = sizes[order]
        text = data[_ragged(starts[order], sizes)].tobytes()
        ends = np.cumsum(sizes)
        n_joined = len(order) - int(alone.sum())
        cuts = np.append(0, np.append(ends[:n_joined][JOINED_PIECES - 1::JOINED_PIECES], ends[max(0, n_joined - 1):])).tolist()
        found = self.tokenizer.encode_batch_fast([text[a:b].decode() for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
        first, lengths = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        first[order] = np.append(0, stops[:-1]) + len(self.ids)
        lengths[order] = np.diff(stops, prepend=0)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts, self.lengths = np.insert(self.starts, at, first), np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Texts with special tokens are encoded whole, by the tokenizer alone."""
        marked = {i: self.tokenizer.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts)
                  if self.marks.search(text)}
        if marked:
            found = self.encode(["" if i in marked else text for i, text in enumerate(texts)])
            return [np.array(marked[i], "<u4").tobytes() if i in marked else ids for i, ids in enumerate(found)]
        if len(self.keys) > KNOWN_PIECES:
            self.forget()
        raw = [text.encode() for text in texts]
        ends = np.cumsum([len(text) for text in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        if not len(data):
            return [b""] * len(texts)
        cut = np.zeros(len(data), dtype=bool)
        cut[:-1] = (data[:-1] == 32) & _SOLID[data[1:]]
        # A space that ends a text is not followed by what starts the next one.
        cut[ends[(ends > 0) & (ends < len(data))] - 1] = False
        cut[np.append(0, ends)[:-1][np.diff(ends, prepend=0) > 0]] = True
        starts = np.flatnonzero(cut)
        keys, first, which = np.unique(piece_hashes(data, starts), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[place] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            sizes = np.diff(np.append(starts, len(data)))
            self.learn(keys[new], data, starts[first[new]], sizes[first[new]])
            place = np.searchsorted(self.keys, keys)
        mine = place[which]
        lengths = self.lengths[mine]
        ids = self.ids[_ragged(self.starts[mine], lengths)].astype("<u4").tobytes()
        bounds = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, np.append(0, ends))] * 4
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


class Packer:
    """Packs the documents of one task; a piece is ``(document, start, ids)``, a window a list of pieces."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(window + 1)]

    def add(self, document: tuple, ids: bytes) -> Iterator[list[tuple]]:
        """Place a document; yields the windows that are full now."""
        size, full = len(ids) // 4, len(ids) // 4 // self.window
        for i in range(full):
            start = i * self.window
            yield [(document, start, ids[4 * start:4 * (start + self.window)])]
        rest = size - full * self.window
        if rest:
            piece = (document, full * self.window, ids[4 * full * self.window:])
            level = self.best_level(rest)
            window = self.open[level].pop() if level else []
            self.counts[level] -= level > 0
            window.append(piece)
            if level + rest == self.window:
                yield window
            else:
                self.open[level + rest].append(window)
                self.counts[level + rest] += 1

    def best_level(self, size: int) -> int:
        """The fill level, 0 for a new window, whose choice adds least to the sum of squared counts."""
        levels = self.counts[:self.window - size + 1]
        change = 2 * (self.counts[size:] - levels) + 2
        change[-1] = 1 - 2 * levels[-1]
        change[levels == 0] = np.iinfo(np.int64).max
        if size < self.window:
            change[0] = 2 * self.counts[size] + 1
        # The fullest of equally good levels.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def finish(self) -> Iterator[list[tuple]]:
        """Fill the open windows with pieces of the emptiest ones.

        What is left at the very end is cut into sequences whose lengths are powers of two, which
        need no padding either.
        """
        pieces = [piece for level in self.open[::-1] for window in level for piece in window]
        left = sum(len(ids) // 4 for _, _, ids in pieces)
        room, current = self.next_length(left), []
        for document, start, ids in pieces:
            while ids:
                take = min(room, len(ids) // 4)
                current.append((document, start, ids[:4 * take]))
                start, ids, room, left = start + take, ids[4 * take:], room - take, left - take
                if not room:
                    yield current
                    room, current = self.next_length(left), []

    def next_length(self, left: int) -> int:
        return self.window if left >= self.window else 1 << max(0, left.bit_length() - 1)


_PIECES = "sequence_id bigint, offset bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary"


def _rows(sequences: list[tuple[int, list[tuple]]]) -> pa.RecordBatch:
    rows = []
    for number, window in sequences:
        at = 0
        for (doc_id, size), start, ids in window:
            rows.append((number, at, doc_id, start, size, ids))
            at += len(ids) // 4
    columns = list(zip(*rows)) or [[]] * 6
    kinds = [pa.int64()] * 5 + [pa.binary()]
    names = ["sequence_id", "offset", "doc_id", "start", "doc_tokens", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW,
                   end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``window`` tokens.

    A document is the token ids of its text (a null one counts as empty) and ``end_id``. Its pieces
    have ``start``, the document's ids before them, and ``ids``, little-endian unsigned 32-bit
    integers. A sequence's pieces, by ``offset``, leave no gap. Sequences hold ``window`` tokens, or a
    smaller power of two for at most a few in each task. Rows that repeat a ``doc_id`` are documents of
    their own; other columns are ignored. Packing needs no shuffle, and a task holds only its open
    windows. ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachedTokenizer.open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        packer, number = Packer(window), TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches, "text", SLICE_BYTES):
            done = []
            texts = [t or "" for t in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode(texts)):
                for full in packer.add((doc_id, len(ids) // 4 + 1), ids + end):
                    done.append((number, full))
                    number += 1
            yield _rows(done)
        yield _rows([(number + i, sequence) for i, sequence in enumerate(packer.finish())])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, _PIECES)
