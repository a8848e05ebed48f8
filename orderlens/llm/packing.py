"""Packing tokenised documents into fixed-length training sequences with almost no padding.

Each task tokenises a block of documents, takes whole sequences out of the long
ones, and fills further sequences from what is left by minimum bin slack: a subset
sum over the multiset of remaining lengths, kept in the bits of one integer, names
the total closest to the sequence length, and walking back through the stages gives
how many pieces of every length to take.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orderlens.llm.words import span_hashes, text_blocks, word_spans

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Lengths offered to one subset sum; more would not bring the total closer to the window.
OFFERED = 48

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordTokenizer:
    """Token ids of whole texts, looking every white-space-delimited word up before encoding it.

    The vocabulary's pre-tokeniser never joins characters across white space, so a
    text's ids are those of its words in order.  Known words are kept in sorted
    arrays; beyond ``max_words`` the store starts anew, which costs time only.
    """

    # Words are encoded many at a time, with this mark between them.
    MARK = "\x01"

    def __init__(self, path: str, max_words: int = 4_000_000):
        from tokenizers import Tokenizer

        self.encoder, self.max_words = Tokenizer.from_file(path), max_words
        (self.mark_id,) = self.encoder.encode(self.MARK, add_special_tokens=False).ids
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str], at_once: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each has."""
        if any(self.MARK in w for w in words):
            encoded = [e.ids for e in self.encoder.encode_batch_fast(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            return np.fromiter((i for e in encoded for i in e), np.uint32, int(lengths.sum())), lengths
        mark = f" {self.MARK} "
        lines = [mark.join([*words[i : i + at_once], ""]) for i in range(0, len(words), at_once)]
        encoded = self.encoder.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        marks = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words by their hashes, which come in ascending order."""
        ids, lengths = self._encode(words)
        at = np.searchsorted(self.known, hashes)
        self.place = np.insert(self.place, at, len(self.first) - 1 + np.arange(len(hashes)))
        self.known = np.insert(self.known, at, hashes)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a text block, and each row's first id."""
        starts, ends, rows = word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        distinct, sample, inverse = np.unique(
            span_hashes(data, starts, ends), return_index=True, return_inverse=True
        )
        new = np.flatnonzero(~self._has(distinct))
        if len(new):
            if len(self.known) + len(new) > self.max_words:
                self._clear()
                new = np.arange(len(distinct))
            text, at = data.tobytes(), sample[new]
            self._learn(distinct[new], [text[a:b].decode() for a, b in zip(starts[at], ends[at], strict=True)])
        entry = self.place[np.searchsorted(self.known, distinct)][inverse]
        begin, count = self.first[entry], self.first[entry + 1] - self.first[entry]
        total = np.concatenate([[0], np.cumsum(count)])
        picks = np.repeat(begin - total[:-1], count) + np.arange(total[-1])
        return self.ids[picks], total[rows]

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes


def fullest_subset(lengths: list[int], counts: list[int], capacity: int) -> list[int]:
    """How many pieces of each length to take so that their total comes closest to ``capacity`` without passing it."""
    mask, stages = (1 << (capacity + 1)) - 1, [1]
    for length, count in zip(lengths, counts, strict=True):
        sums, step = stages[-1], 1
        while count:  # counts split into 1, 2, 4, ... and a rest reach every number of copies
            step = min(step, count)
            if step * length <= capacity:
                sums |= (sums << (step * length)) & mask
            count, step = count - step, step * 2
        stages.append(sums)
        if sums >> capacity:
            break
    total, taken = stages[-1].bit_length() - 1, [0] * len(lengths)
    for i in range(len(stages) - 1, 0, -1):
        while not stages[i - 1] >> total & 1:
            total -= lengths[i - 1]
            taken[i - 1] += 1
    return taken


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that hold every token of every document once.

    A sequence is full, except that the rest of the block may end in sequences of a
    power of two tokens, which need no padding either.
    """
    sequences = [
        [(int(d), s, capacity)]
        for d in np.flatnonzero(lengths >= capacity)
        for s in range(0, int(lengths[d]) - capacity + 1, capacity)
    ]
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(capacity)]
    for d in np.flatnonzero(lengths % capacity):
        rest = int(lengths[d] % capacity)
        waiting[rest].append((int(d), int(lengths[d]) - rest))
    counts = np.array([len(x) for x in waiting])
    left = int((lengths % capacity).sum())

    def take(length: int, room: int) -> tuple[int, int, int]:
        """The next piece of this length; what exceeds ``room`` goes on waiting."""
        document, start = waiting[length].pop()
        counts[length] -= 1
        if length > room:
            waiting[length - room].append((document, start + room))
            counts[length - room] += 1
        return document, start, min(length, room)

    while left:
        # The longest piece is the hardest to place, the most frequent lengths are the easiest to combine.
        window = [take(int(np.flatnonzero(counts)[-1]), capacity)]
        room = capacity - window[0][2]
        fitting = np.flatnonzero(counts[: room + 1])
        offered = fitting[np.argsort(-counts[fitting], kind="stable")[:OFFERED]].tolist()
        for length, count in zip(offered, fullest_subset(offered, counts[offered].tolist(), room), strict=True):
            window.extend(take(length, room) for _ in range(count))
            room -= length * count
        while room and counts.any():  # no multiset fits exactly: cut another piece
            window.append(take(int(np.flatnonzero(counts)[-1]), room))
            room -= window[-1][2]
        left -= capacity - room
        if room:
            sequences.extend(powers_of_two(window, capacity - room))
        else:
            sequences.append(window)
    return sequences


def powers_of_two(window: list[tuple[int, int, int]], total: int) -> Iterator[list[tuple[int, int, int]]]:
    """The pieces of a part-filled sequence, cut into sequences of a power of two tokens each."""
    pieces = list(reversed(window))
    while total:
        room = 1 << (total.bit_length() - 1)
        total, part = total - room, []
        while room:
            document, start, length = pieces.pop()
            used = min(room, length)
            part.append((document, start, used))
            if length > used:
                pieces.append((document, start + used, length - used))
            room -= used
        yield part


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Every document's tokens dealt to sequences of at most ``sequence_tokens``, one row per piece.

    Rows are ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``:
    the piece's place in its document and in its sequence, and the CRC-32 of its ids
    as little-endian 32-bit numbers.  Every document ends with ``end_id``, so an empty
    or null text is one token.  A repeated row is packed as often as it occurs, and a
    null ``doc_id`` is carried along.  An empty table gives no rows.

    Blocks of ``block_bytes`` of text are packed on their own, without a shuffle; that
    bounds a task's memory.  ``tokenizer_file`` defaults to the word vocabulary in the
    folder that ``TOKENIZER_DIR`` names and must be readable on every executor.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(path)
        sequence = TaskContext.get().partitionId() << 36
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, size
            out, sequence = _pieces(held, sequence, sequence_tokens)
            held.clear()
            size = 0
            return out

        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                ids, rows = tokenizer.encode_block(data, offsets)
                at = rows[1:]  # the closing id follows each row's own
                held.append((batch.column(0)[first:last], np.insert(ids, at, end_id), rows + np.arange(len(rows))))
                size += len(data)
                if size >= block_bytes:
                    yield flush()
        if held:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The worker process keeps its tokenizer, and the words it has seen, from task to task."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def _pieces(held: list, sequence: int, capacity: int) -> tuple[pa.RecordBatch, int]:
    doc_ids = pa.concat_arrays([x[0] for x in held])
    ids = np.concatenate([x[1] for x in held]).astype("<u4")
    shifts = np.cumsum([0, *(len(x[1]) for x in held)])
    first = np.concatenate([x[2][:-1] + s for x, s in zip(held, shifts[:-1], strict=True)])
    lengths = np.diff(np.append(first, len(ids)))
    rows, crcs = [], []
    for window in pack_lengths(lengths, capacity):
        offset = 0
        for document, start, length in window:
            begin = int(first[document]) + start
            rows.append((document, start, length, sequence, offset))
            crcs.append(zlib.crc32(ids[begin : begin + length]))
            offset += length
        sequence += 1
    table = np.array(rows, np.int64).reshape(-1, 5)
    document = table[:, 0]
    columns = [
        doc_ids.take(pa.array(document)).cast(pa.int64()),
        *(pa.array(x, pa.int64()) for x in (table[:, 1], table[:, 2], np.array(crcs, np.int64), lengths[document], table[:, 3], table[:, 4])),
    ]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(columns, names), sequence
