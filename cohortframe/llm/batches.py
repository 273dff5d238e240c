"""Words, hashes and packed columns of a batch of texts, for the work inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# Text that a task works on at once, unless one document is longer. Its arrays take some tens of times as much.
CHUNK_BYTES = 4 << 20

MIN_COMPRESSION_LENGTH = 200

_ROW_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(pattern: bytes) -> bytes:
    """A table for ``bytes.translate`` that gives 1 for the bytes that match the pattern and 0 for the others."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_WHITESPACE_BYTES = build_byte_mask(rb"[^\x20\x09-\x0D]")
_UTF8_CONTINUATION_BYTES = build_byte_mask(rb"[\x80-\xBF]")


def chunks(
    batches: Iterable[pa.RecordBatch], most_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``most_bytes`` of ``text``. No document is cut."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for _, rows in iter_runs(
            (np.cumsum(sizes) - sizes) // (most_bytes or CHUNK_BYTES)
        ):
            yield batch[rows]


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Each text in UTF-8; a null one is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a vocabulary from ``Words.encoded``, and the bounds of each value in them."""
    bounds = offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[: bounds[-1]], bounds


def prefix_as_uint64(values: pa.Array) -> np.ndarray:
    """The first eight bytes of each value of a vocabulary as one number, with the first byte lowest."""
    data, bounds = flatten_bytes(values)
    eights = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(8, np.uint8)), 8
    )[bounds[:-1]]
    return (eights * (np.arange(8) < np.diff(bounds)[:, None])).view(np.uint64).ravel()


@dataclass(frozen=True)
class TokenizedTexts:
    """Where the words of some texts lie in ``data``, which holds every text followed by a line break.

    Text ``i`` begins at byte ``text_starts[i]`` and has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Iterable[bytes],
        letters: bytes = NON_WHITESPACE_BYTES,
        marks: bytes | None = None,
    ) -> TokenizedTexts:
        """Split texts into runs of the ``byte_class`` of letters. Each byte of the class of marks is a word alone."""
        texts = list(texts)
        data = b"\n".join([*texts, b""])
        inside = np.frombuffer(b"\0" + data.translate(letters), bool)
        begins = inside[1:] > inside[:-1]
        finishes = inside[1:] < inside[:-1]
        if marks:
            is_mark = np.frombuffer(b"\0" + data.translate(marks), bool)
            begins = begins | is_mark[1:]
            finishes = finishes | is_mark[:-1]
        text_starts = offsets([len(text) + 1 for text in texts])
        return cls(data, text_starts, np.flatnonzero(begins), np.flatnonzero(finishes))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_starts)

    def lowered(self) -> TokenizedTexts:
        """The same words with A to Z in lower case."""
        return TokenizedTexts(
            self.data.lower(), self.text_starts, self.starts, self.ends
        )

    def where(self, keep: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.data, self.text_starts, self.starts[keep], self.ends[keep]
        )

    def values(self) -> pa.Array:
        """The bytes of each word."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's place among them."""
        coded = self.values().dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocabulary, codes = self.encoded()
        return hash_values(vocabulary)[codes]

    def code_points(self, byte_positions: np.ndarray) -> np.ndarray:
        """Positions in ``data`` as code points from the start of the text that each lies in."""
        skipped = np.flatnonzero(
            np.frombuffer(self.data.translate(_UTF8_CONTINUATION_BYTES), bool)
        )
        text_starts = self.text_starts[
            np.searchsorted(self.text_starts, byte_positions, "right") - 1
        ]
        n_skipped = np.searchsorted(skipped, byte_positions) - np.searchsorted(
            skipped, text_starts
        )
        return byte_positions - text_starts - n_skipped


def offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch between ``bounds`` that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after another."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The ``offsets`` of the stretches of equal neighbours."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each stretch of equal neighbours, as their value and their places."""
    bounds = run_offsets(values).tolist()
    return (
        (int(values[start]), slice(start, end))
        for start, end in zip(bounds, bounds[1:])
    )


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals, in order. Ones that merely touch stay apart."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    is_first = np.concatenate([[True], starts[1:] >= reach[:-1]])[: len(starts)]
    return starts[is_first], reach[np.roll(is_first, -1)]


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """The words at which ``width`` consecutive words of one text begin."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def hash_values(values: pa.Array, seed: int = 0) -> np.ndarray:
    """The XXH64 of each text."""
    return np.array(
        [xxhash.xxh64_intdigest(value, seed) for value in encode_utf8(values)],
        np.uint64,
    )


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of some integer columns, which depends on their order."""
    combined = np.zeros(1, np.uint64)
    for column in columns:
        combined = (combined + column.astype(np.uint64, copy=False)) * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """For each word, a hash of it and the ``width - 1`` next ones. It means nothing beyond ``window_starts``."""
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    return combine_hashes(
        padded[shift : shift + len(word_hashes)] for shift in range(width)
    )


def pack(
    values: np.ndarray, bounds: np.ndarray | None = None, ascending: bool = False
) -> pa.Array:
    """The 64-bit integers between each two ``bounds`` as one value, so that a shuffle does not pay for a row apiece.

    Long stretches are compressed, mostly ``ascending`` ones as differences. The more partitions a chunk is dealt to,
    the shorter its stretches get, and those are left plain, which takes no work per stretch.
    """
    values, bounds = values.astype(np.uint64), (
        np.array([0, len(values)]) if bounds is None else bounds
    )
    if len(values) <= MIN_COMPRESSION_LENGTH * (len(bounds) - 1):
        buffers = [
            None,
            pa.py_buffer((8 * bounds).astype(np.int32)),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    compressor = zstandard.ZstdCompressor(1)
    return pa.array(
        [
            _compress(part, ascending, compressor)
            for part in np.split(values, bounds[1:-1])
        ]
    )


def _compress(
    values: np.ndarray, ascending: bool, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Bytes of equal significance are compressed together. The result has an odd length, unlike plain values."""
    stored = np.diff(values, prepend=np.uint64(0)) if ascending else values
    writer = compressor.compressobj(values.nbytes)
    pieces = [bytes([ascending])]
    for plane in stored.view(np.uint8).reshape(-1, 8).T.copy():
        pieces += writer.compress(plane), writer.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    packed = b"".join([*pieces, writer.flush()])
    return packed.ljust(len(packed) | 1)


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The integers that ``pack`` was given, signed and one stretch after another."""
    return unpack_with_bounds(column)[0]


def unpack_with_bounds(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.binary_length(column).to_numpy()
    packed = encode_utf8(column)
    reader = zstandard.ZstdDecompressor()
    lengths = sizes // 8
    parts = [np.zeros(0, np.int64)]
    for row, rows in iter_runs(np.where(sizes % 2, np.arange(len(sizes)), -1)):
        if row < 0:
            parts.append(np.frombuffer(b"".join(packed[rows]), np.int64))
        else:
            planes = np.frombuffer(
                reader.decompress(packed[row][1:]), np.uint8
            ).reshape(8, -1)
            stored = planes.T.copy().view(np.int64).ravel()
            parts.append(np.cumsum(stored) if packed[row][0] else stored)
            lengths[row] = len(stored)
    return np.concatenate(parts), offsets(lengths)


def build_list_array(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.Array:
    """A list per row, from values and the ascending numbers of the rows that they belong to."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
