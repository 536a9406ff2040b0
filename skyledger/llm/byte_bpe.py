"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: joining two adjacent encodings gives the encoding of their concatenated
bytes. A text is therefore split in half, the halves are encoded recursively, and the results are
joined by re-encoding a window around the split point.

A token sequence is the encoding of its bytes if and only if every adjacent token pair is the
encoding of its own bytes, because the first merge across a boundary would also occur in that pair
in isolation. Once re-encoding a window leaves its first and last tokens unchanged, every adjacent
pair comes from a valid encoding, so nothing outside the window can change. Until then the window doubles.

Merges never cross the piece boundaries produced by pre-tokenization, so pieces are simply concatenated.
Each task therefore encodes only the distinct pieces in a batch and reduces all their trees together,
one level at a time.
"""

import base64
import heapq
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import text_bytes

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used to train the public 50k rank files. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 8
LEAF_CHARS = 1 << 16
LEAF_IDS = 1 << 14
# Matrix-based merging is quadratic in the window length, so longer windows use a heap.
MATRIX_WINDOW_BYTES = 128
MATRIX_CELLS = 1 << 17
BATCH_BYTES = 1 << 22

_PIECE = regex.compile(SPLIT_PATTERN)
# Equivalent pattern for ASCII text, where the standard re module is faster.
_ASCII_PIECE = re.compile(
    r" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?[^\sA-Za-z\d]+|\s+(?!\S)|\s+", re.ASCII
)
# Unicode whitespace. After a non-whitespace character it always starts a new piece, regardless of context.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SAFE_BOUNDARY = re.compile(rf"(?<=[^{_SPACE}])[{_SPACE}]")


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a tiktoken file, defaulting to ``RANKS_FILE`` in ``TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return ranks


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text, matching tiktoken's output.

    Special tokens are treated as ordinary text. Null or empty text yields an empty array.
    Preserves all rows, overwrites any existing ``token_ids`` column, and does not shuffle.
    """
    encoder = Encoder(ranks)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, encoder)

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(text_bytes()))


def decode_tokens(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown ID. Preserves all rows,
    overwrites any existing ``decoded`` column, and does not shuffle.
    """
    vocabulary = _vocabulary(ranks)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            decoded = (
                _decode(ids.values, vocabulary) if ids.is_valid else None
                for ids in id_lists
            )
            for rows in _bounded_batches(decoded):
                yield pa.array(rows, pa.binary())

    return docs.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one UDF, so each task needs one Python worker, not two."""
    encoder = Encoder(ranks)
    vocabulary = _vocabulary(ranks)

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(batches, encoder):
            decoded = pa.array(
                [_decode(ids.values, vocabulary) for ids in id_lists], pa.binary()
            )
            yield pa.StructArray.from_arrays([id_lists, decoded], ["ids", "decoded"])

    result_struct = F.arrow_udf(round_trip, "struct<ids: array<int>, decoded: binary>")(
        text_bytes()
    )
    output_columns = {
        "token_ids": F.col("token_ids.ids"),
        "decoded": F.col("token_ids.decoded"),
    }
    return docs.withColumn("token_ids", result_struct).withColumns(output_columns)


class Encoder:
    """Batch BPE encoder for a fixed vocabulary.

    An encoding has one entry per input byte: the ID of the token starting at that offset, or the
    ``blank`` sentinel.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.blank = max(ranks.values()) + 1
        self._ranks = ranks
        self._vocabulary = _vocabulary(ranks)
        self._sizes = pc.binary_length(self._vocabulary).fill_null(0).to_numpy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * (self.blank + 1) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ids = np.array([*merges.values(), self.blank], np.int32)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token IDs for each text. ``texts`` must contain at least one item."""
        pretokenized = [_pretokenize(text) for text in texts]
        pieces = pa.concat_arrays(pretokenized).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.cumsum([0, *map(len, pretokenized)])),
            encoded.values,
        )

    def reduce(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode disjoint ranges of ``data`` by tree reduction, splitting each at powers of two."""
        ids = np.full(len(data), self.blank, np.int32)
        leaf_starts, range_ends = _expand_ranges(starts, ends, LEAF_BYTES)
        self._merge(
            data, leaf_starts, np.minimum(leaf_starts + LEAF_BYTES, range_ends), ids
        )
        half = LEAF_BYTES
        while (needs_join := ends - starts > half).any():
            starts = starts[needs_join]
            ends = ends[needs_join]
            splits, range_ends = _expand_ranges(starts + half, ends, 2 * half)
            ids = self.join(
                data, ids, splits - half, splits, np.minimum(splits + half, range_ends)
            )
            half *= 2
        return ids

    def join(
        self,
        data: np.ndarray,
        ids: np.ndarray,
        starts: np.ndarray,
        splits: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return ``ids`` with the encodings joined across each split point. Joining an empty side is a no-op."""
        is_boundary = np.append(ids != self.blank, False)
        is_boundary[ends] = True
        offsets = np.flatnonzero(is_boundary)
        # Convert byte offsets to token indices.
        start, split, end = np.searchsorted(offsets, [starts, splits, ends])[
            :, (starts < splits) & (splits < ends)
        ]
        low = split - 1
        high = split + 1
        joined = ids.copy()
        while len(split):
            self._merge(data, offsets[low], offsets[high], joined)
            first, last = offsets[low], offsets[high - 1]
            grow_left = (low > start) & (joined[first] != ids[first])
            grow_right = (high < end) & (joined[last] != ids[last])
            low = np.maximum(low - grow_left * (split - low), start)
            high = np.minimum(high + grow_right * (high - split), end)
            start, low, split, high, end = np.array([start, low, split, high, end])[
                :, grow_left | grow_right
            ]
        return joined

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary maps directly to its token, even if no merges produce it."""
        offsets = np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy()))
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8, offsets[-1])
        vocab_ids = (
            pc.index_in(pieces, self._vocabulary).fill_null(self.blank).to_numpy()
        )
        starts = offsets[:-1]
        ends = offsets[1:]
        in_vocab = vocab_ids != self.blank
        ids = self.reduce(data, starts[~in_vocab], ends[~in_vocab])
        ids[starts[in_vocab]] = vocab_ids[in_vocab]
        token_starts = np.flatnonzero(ids != self.blank)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), ids[token_starts]
        )

    def _merge(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, out: np.ndarray
    ) -> None:
        """Run standard BPE on each window: repeatedly merge the lowest-rank pair, taking the leftmost on ties."""
        sizes = ends - starts
        for width in 1 << np.arange(MATRIX_WINDOW_BYTES.bit_length()):
            windows = np.flatnonzero((width // 2 < sizes) & (sizes <= width))
            batch_size = MATRIX_CELLS // width
            for batch_start in range(0, len(windows), batch_size):
                batch = windows[batch_start : batch_start + batch_size, None]
                offsets = starts[batch] + np.arange(width + 1)
                in_window = offsets < ends[batch]
                matrix = np.full(in_window.shape, self.blank, np.int32)
                offsets = offsets[in_window]
                matrix[in_window] = self._byte_ids[data[offsets]]
                out[offsets] = self._merge_rows(matrix)[in_window]
        is_long = sizes > MATRIX_WINDOW_BYTES
        for start, end in zip(starts[is_long], ends[is_long]):
            out[start:end] = self._merge_long(data[start:end].tobytes())

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply one merge per row per iteration. Each row ends in ``blank`` to prevent merges across rows."""
        ids, rows = matrix.ravel(), np.arange(len(matrix))
        # For the token starting at each cell: the rank of its merge with the next token, and the previous token's start.
        pair_ranks = self._merged(ids, np.roll(ids, -1))
        prev_starts = np.arange(-1, len(ids) - 1)
        while len(rows):
            start = rows * matrix.shape[1] + pair_ranks.reshape(matrix.shape).take(
                rows, axis=0
            ).argmin(axis=1)
            can_merge = pair_ranks[start] != self.blank
            rows, start = rows[can_merge], start[can_merge]
            token = pair_ranks[start]
            prev = prev_starts[start]
            middle = start + self._sizes[ids[start]]
            end = start + self._sizes[token]
            ids[start], ids[middle], pair_ranks[middle], prev_starts[end] = (
                token,
                self.blank,
                self.blank,
                start,
            )
            pair_ranks[prev], pair_ranks[start] = self._merged(
                ids[prev], token
            ), self._merged(token, ids[end])
        return ids.reshape(matrix.shape)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token ID, or ``blank`` (which ranks after all tokens) if it has none."""
        return self._pair_ids[
            self._pairs.get_indexer(left.astype(np.int64) * (self.blank + 1) + right)
        ]

    def _merge_long(self, data: bytes) -> list[int]:
        get_rank, size = self._ranks.get, len(data)
        # For the token starting at each offset: its end (0 once removed by a merge) and the previous token's start.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return [
            get_rank(data[start:end]) if end else self.blank
            for start, end in zip(range(size), ends)
        ]


def _encode_batches(
    batches: Iterator[pa.Array], encoder: Encoder
) -> Iterator[pa.ListArray]:
    for texts in batches:
        for rows in _bounded_batches(text.as_py() for text in texts):
            yield encoder.encode([row.decode(errors="replace") for row in rows])


def _pretokenize(text: str) -> pa.Array:
    """Split ``text`` into UTF-8 pieces with the split pattern. Long texts are first bisected at a safe boundary."""
    if len(text) > LEAF_CHARS and (
        boundary := _SAFE_BOUNDARY.search(text, len(text) // 2)
    ):
        return pa.concat_arrays(
            [
                _pretokenize(text[: boundary.start()]),
                _pretokenize(text[boundary.start() :]),
            ]
        )
    return pa.array(
        (_ASCII_PIECE if text.isascii() else _PIECE).findall(text), pa.binary()
    )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of each ``range(start, end, step)`` and the matching ``end`` for each value."""
    counts = -((starts - ends) // step)
    base_offsets = starts - step * (np.cumsum(counts) - counts)
    return np.repeat(base_offsets, counts) + step * np.arange(counts.sum()), np.repeat(
        ends, counts
    )


def _vocabulary(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by ID, with nulls for unused IDs."""
    tokens_by_id = dict(zip(ranks.values(), ranks))
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())


def _decode(ids: pa.Array, vocabulary: pa.Array) -> bytes | None:
    """Recursively decode and concatenate both halves. At a leaf, the token bytes are already contiguous."""
    if len(ids) > LEAF_IDS:
        halves = [
            _decode(half, vocabulary)
            for half in (ids[: len(ids) // 2], ids[len(ids) // 2 :])
        ]
        return None if None in halves else b"".join(halves)
    try:
        tokens = vocabulary.take(ids)
    except IndexError:
        return None
    return (
        None
        if tokens.null_count
        else tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
    )


def _bounded_batches(values: Iterator[bytes | None]) -> Iterator[list]:
    batch, size = [], 0
    for value in values:
        batch.append(value)
        size += len(value or b"")
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
