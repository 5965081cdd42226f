"""SentencePiece encoding by merging adjacent symbols in order of their score, and decoding."""

from __future__ import annotations

import hashlib
import heapq
import re
import sys
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fareline.llm import textbytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLANK = "▁"
CACHED_SEGMENTS = 600_000
SHORT = 40
NEVER = np.iinfo(np.int32).max


class MergeEncoder:
    """Encodes texts with a merge-type (BPE) SentencePiece model.

    The text's blanks become the blank symbol and one goes in front. As long as no
    piece of the vocabulary holds a blank symbol after another character, merges never
    reach over the start of a word, so each distinct word is merged once and kept.
    Every newly merged word is compared with the sentencepiece library.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.size = lib.vocab_size()
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        for i in range(self.size):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)):
                self.ids[piece] = i
        # A symbol is a piece's id or, for a character outside the vocabulary, size + code point.
        self.symbol = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        scores = np.array([lib.get_score(i) for i in range(self.size)])
        order = np.unique(-scores, return_inverse=True)[1]
        self.rank = np.append(order, NEVER).astype(np.int32)
        whole = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.ids)
        self.segments = re.compile(".+" if whole else f"{BLANK}*[^{BLANK}]+|{BLANK}+", re.DOTALL).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of the piece that each pair of symbols makes, or the vocabulary size."""
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], self.size)

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one segment's best-scored adjacent pair, leftmost first, until none is a piece."""
        before = list(range(-1, len(symbols) - 1))
        after = [*range(1, len(symbols)), -1]
        first = self.joined(np.array(symbols[:-1], dtype=np.int64), np.array(symbols[1:], dtype=np.int64))
        agenda = [(int(self.rank[m]), i, i + 1, m, *symbols[i : i + 2]) for i, m in enumerate(first.tolist()) if m < self.size]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, made, *pair = heapq.heappop(agenda)
            if after[left] != right or pair != [symbols[left], symbols[right]]:
                continue
            symbols[left], symbols[right] = made, -1
            after[left], after[right] = after[right], -1
            if after[left] >= 0:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b >= 0:
                    m = int(self.joined(np.array([symbols[a]]), np.array([symbols[b]]))[0])
                    if m < self.size:
                        heapq.heappush(agenda, (int(self.rank[m]), a, b, m, symbols[a], symbols[b]))
        return [s for s in symbols if s >= 0]

    def merge_short(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """As :meth:`merge_long` for many segments at once, one per row; -1 marks unused places.

        ``agenda`` holds the rank of the piece that the symbol at each place makes with
        the next one; every pass merges the best entry of every row that has one.
        """
        rows, width = symbols.shape
        spare = np.full((rows, 1), -1, dtype=np.int64)
        symbols = np.hstack([symbols, spare])
        place = np.arange(width + 1)
        after = np.minimum(np.tile(place + 1, (rows, 1)), width)
        before = np.tile(place - 1, (rows, 1))
        made = np.full((rows, width + 1), self.size, dtype=np.int64)
        valid = place[None, : width - 1] + 1 < lengths[:, None]
        made[:, : width - 1][valid] = self.joined(symbols[:, : width - 1][valid], symbols[:, 1:width][valid])
        agenda = self.rank[made]
        live = np.arange(rows)
        while len(live):
            best = agenda[live].argmin(axis=1)
            some = agenda[live, best] < NEVER
            live, best = live[some], best[some]
            gone = after[live, best]
            following = after[live, gone]
            symbols[live, best] = made[live, best]
            symbols[live, gone] = -1
            agenda[live, gone] = NEVER
            after[live, best] = following
            before[live, following] = best
            for left, right in ((best, following), (before[live, best], best)):
                a = symbols[live, left]
                b = symbols[live, right]
                fine = (left >= 0) & (a >= 0) & (b >= 0)
                new = np.where(fine, self.joined(np.where(fine, a, self.size), b), self.size)
                at = np.where(left >= 0, left, width)
                made[live, at] = new
                agenda[live, at] = self.rank[new]
                agenda[live, width] = NEVER
        return symbols[:, :width]

    def spell(self, symbols: list[int]) -> tuple[int, ...]:
        """Piece ids of merged symbols; characters outside the vocabulary become their bytes."""
        if max(symbols) < self.size:
            return tuple(symbols)
        found: list[int] = []
        for symbol in symbols:
            if symbol < self.size:
                found.append(symbol)
            elif self.bytes:
                found.extend(self.bytes[b] for b in chr(symbol - self.size).encode())
            elif not found or found[-1] != self.library.unk_id():
                found.append(self.library.unk_id())
        return tuple(found)

    def learn(self, segments: set[str]) -> None:
        """Merge segments not seen yet and compare them with the library in one call."""
        new = sorted((s for s in segments if s not in self.known), key=len)
        if len(self.known) + len(new) > CACHED_SEGMENTS:
            self.known.clear()
            new = sorted(segments, key=len)
        lengths = np.array([len(s) for s in new])
        points = self.symbol[np.frombuffer("".join(new).encode("utf-32-le"), dtype=np.uint32)]
        ends = np.cumsum(lengths)
        short = int(np.searchsorted(lengths, SHORT, side="right"))
        merged: list[list[int]] = []
        for start in range(0, short, 4096):
            own = lengths[start : min(start + 4096, short)]
            table = np.full((len(own), int(own[-1])), -1, dtype=np.int64)
            table[np.arange(table.shape[1]) < own[:, None]] = points[ends[start] - own[0] : ends[start + len(own) - 1]]
            table = self.merge_short(table, own)
            kept = table >= 0
            flat, cuts = table[kept].tolist(), [0, *np.cumsum(kept.sum(axis=1)).tolist()]
            merged += [flat[a:b] for a, b in pairwise(cuts)]
        merged += [self.merge_long(points[ends[i] - lengths[i] : ends[i]].tolist()) for i in range(short, len(new))]
        expected = self.library.encode([s[1:].replace(BLANK, " ") for s in new], num_threads=1)
        for segment, symbols, want in zip(new, merged, expected, strict=True):
            ids = self.spell(symbols)
            if segment != BLANK and list(ids) != want:
                raise ValueError(f"the merge agenda and the sentencepiece library differ on {segment[:80]!r}")
            self.known[segment] = ids

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, with the end id last."""
        cut = [self.segments(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        new = set().union(*cut).difference(self.known)
        if new:
            self.learn(set().union(*cut) if len(self.known) + len(new) > CACHED_SEGMENTS else new)
        end, known = self.library.eos_id(), self.known
        return [[*chain.from_iterable([known[s] for s in segments]), end] for segments in cut]


def _encode_batches(model: bytes, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MergeEncoder(model)
        names = [str(i) for i in range(encoder.library.vocab_size())]
        for batch in batches:
            for first, _, offsets in tb.chunks(batch.column("text")):
                part = batch.slice(first, len(offsets) - 1)
                coded = encoder.encode(pc.fill_null(part.column("text"), "").to_pylist())
                decoded = [encoder.library.decode(ids) for ids in coded]
                counts = pa.array([len(ids) for ids in coded], pa.int64())
                if digest:
                    spelled = (" ".join([names[i] for i in ids]) for ids in coded)
                    more = [[hashlib.sha256(t.encode()).hexdigest() for t in texts] for texts in (spelled, decoded)]
                    columns = [counts, *(pa.array(c, pa.string()) for c in more)]
                else:
                    columns = [counts, pa.array(coded, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *columns], list("abcd"))

    return run


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every text, and the text decoded from them again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts get the end id alone. The model file is read where this is called and sent
    to the tasks. Returns ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded``.
    """
    run = _encode_batches(Path(model_path).read_bytes(), digest=False)
    schema = "doc_id long, n_tokens long, token_ids array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(_named(run, schema), schema)


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """As :func:`encode_texts`, with SHA-256 digests in place of ids and decoded text.

    ``ids_sha256`` is taken over the decimal ids joined by one space, ``decoded_sha256``
    over the decoded text in UTF-8; hashing in the task keeps the long columns out of Spark.
    """
    run = _encode_batches(Path(model_path).read_bytes(), digest=True)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(_named(run, schema), schema)


def _named(run, schema: str):
    names = [field.split()[0] for field in schema.split(", ")]
    return lambda batches: (b.rename_columns(names) for b in run(batches))
