"""Token sequences of one length, filled with pieces of documents by harmonic packing."""

from __future__ import annotations

import json
import re
import sys
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How GPT-2's byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place between two words, where the split never joins what comes before and after.
BETWEEN_WORDS = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
SLICE = 1 << 20
END = 0
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteEncoder:
    """Token ids of a byte-level BPE vocabulary in the format of the tokenizers library.

    The ids are those of that library without special tokens added. Merging is done by
    tiktoken, several times faster, as long as a text holds none of the vocabulary's special
    strings, which the library turns into ids of their own.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        parsed = json.loads(vocabulary)
        special = [token["content"] for token in parsed["added_tokens"]]
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.library = Tokenizer.from_str(vocabulary)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; long texts are encoded a slice of whole words at a time."""
        if self.special.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        parts, start = [], 0
        while start < len(text):
            stop = BETWEEN_WORDS.search(text, start + SLICE)
            stop = stop.start() if stop else len(text)
            parts.append(self.fast.encode_to_numpy(text[start:stop], disallowed_special=()))
            start = stop
        return np.concatenate([np.empty(0, "<u4"), *parts]).astype("<u4")


def class_sizes(capacity: int, slack: int = 4) -> list[int]:
    """Piece sizes of the classes: ``capacity`` divided by a whole number, with at most ``slack`` left over."""
    return [size for size in range(capacity, 0, -1) if capacity % size <= slack]


def piece_sizes(capacity: int, slack: int = 4) -> list[tuple[int, ...]]:
    """For each length below ``capacity``, the fewest class sizes that add up to it, largest first."""
    sizes = class_sizes(capacity, slack)
    best: list[tuple[int, ...]] = [()]
    for length in range(1, capacity):
        best.append(min(((s, *best[length - s]) for s in sizes if s <= length), key=lambda p: (len(p), -p[0])))
    return [tuple(sorted(p, reverse=True)) for p in best]


class Packer:
    """Fills sequences of ``capacity`` tokens with pieces of documents, on its own.

    A document gives whole sequences, and its rest is cut into pieces whose sizes are the
    capacity divided by 1, 2, 3 and so on. A sequence of class ``k`` takes exactly ``k``
    pieces, so it needs no search for a place. At most ``k - 1`` pieces per class wait for
    company; :meth:`finish` pours them into full sequences and cuts the last one into powers
    of two, which need no padding.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.cuts = piece_sizes(capacity)
        self.waiting: dict[int, list[tuple]] = {}

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        sequence, offset = self.next, 0
        self.next += 1
        for doc_id, total, start, ids in pieces:
            yield doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset
            offset += len(ids)

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document's ids; gives the pieces of the sequences that are now full."""
        total, start = len(ids), 0
        for size in (*[self.capacity] * (total // self.capacity), *self.cuts[total % self.capacity]):
            # Copied, so that a waiting piece doesn't keep its whole document in memory.
            piece = (doc_id, total, start, ids[start : start + size].copy())
            start += size
            group = self.waiting.setdefault(size, [])
            group.append(piece)
            if len(group) == self.capacity // size:
                yield from self._sequence(self.waiting.pop(size))

    def finish(self) -> Iterator[tuple]:
        """Empty the classes: full sequences, then one for each power of two in what is left."""
        rest = [piece for size in sorted(self.waiting, reverse=True) for piece in self.waiting[size]]
        self.waiting = {}
        left = sum(len(piece[3]) for piece in rest)
        powers = [1 << b for b in reversed(range((left % self.capacity).bit_length())) if left % self.capacity >> b & 1]
        rest.reverse()
        for room in (*[self.capacity] * (left // self.capacity), *powers):
            group = []
            while room:
                doc_id, total, start, ids = rest.pop()
                if len(ids) > room:
                    rest.append((doc_id, total, start + room, ids[room:]))
                group.append((doc_id, total, start, ids[:room]))
                room -= len(group[-1][3])
            yield from self._sequence(group)


def _pack(vocabulary: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(vocabulary)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                rows.extend(packer.add(doc_id, np.append(encoder.encode(text.as_py()), np.array([END], "<u4"))))
                if len(rows) >= 50_000:
                    yield batch_of(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield batch_of(rows)

    return run


def pack_documents(docs: DataFrame, vocabulary: str | Path, capacity: int = 1024) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and null texts count as
    empty. A document is its ids by the ``vocabulary`` file and an end id. Returns one row per
    piece: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. Each id lies in exactly one piece. Sequences are
    either as long as a power of two or at most a few tokens short of ``capacity``.

    Every task packs its own documents, so nothing is shuffled. Sequence numbers are unique,
    with gaps, and follow the partitions of the input.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_pack(Path(vocabulary).read_text(encoding="utf-8"), capacity), SCHEMA)
