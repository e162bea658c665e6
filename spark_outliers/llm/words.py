"""Words of a text and 64-bit hashes of word windows, computed on the text's UTF-8 bytes.

Every separator here is an ASCII character, so byte positions split the text exactly as
character positions would, and no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spark_outliers.session import ship_package

BLANKS = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 18  # bytes of text hashed at once
_ROWS = 2048  # rows of a batch worked on at once


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            for k, base in enumerate(self.bases):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                self.tables[k] = np.multiply.accumulate(factors)
        return self.tables[0][:n], self.tables[1][:n]


_powers = _Powers(_BASE)


def rolling(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for every given range, modulo 2**64."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    return rolling(hashes, slice(0, n), slice(length, n + length)) if n > 0 else hashes[:0]


class Splitter:
    """Splits texts into maximal runs of bytes outside ``separators``."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.gap = separators[:1]
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        fold = np.arange(256)
        if fold_case:
            fold[ord("A") : ord("Z") + 1] += 32
        self.value = mix(fold.astype(np.uint64) + np.uint64(1))

    def spans(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions where words start and end (exclusive)."""
        if not len(raw):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        inside = self.inside[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0] if inside[0] else [], edges, [len(raw)] if inside[-1] else []]).astype(np.int64)
        return edges[::2], edges[1::2]

    def hashes(self, raw: np.ndarray) -> np.ndarray:
        """One 64-bit hash per word."""
        return self._hashes(raw, *self.spans(raw))

    def _hashes(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):  # a long text goes piece by piece, cut between words
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + 2 * _SEGMENT, "right")))
            low = starts[i]
            out[i:j] = rolling(self.value[raw[low : ends[j - 1]]], starts[i:j] - low, ends[i:j] - low)
            i = j
        return out

    def texts(self, column: pa.Array, *lengths: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each text its word hashes and, per length, its window hashes.

        Many texts are hashed together, so that the cost per text stays small.
        """
        held: list[np.ndarray] = []
        size = 0
        for raw in raw_texts(column):
            if held and size + len(raw) > _SEGMENT:
                yield from self._together(held, lengths)
                held, size = [], 0
            held.append(raw)
            size += len(raw) + 1
        if held:
            yield from self._together(held, lengths)

    def _together(self, held: list[np.ndarray], lengths: tuple[int, ...]) -> Iterator[tuple[np.ndarray, ...]]:
        raw = np.frombuffer(self.gap.join(held), np.uint8)
        starts, ends = self.spans(raw)
        words = self._hashes(raw, starts, ends)
        found = [windows(words, n) for n in lengths]
        first = np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in held)])).tolist()
        for a, b in zip(first[:-1], first[1:]):
            yield words[a:b], *(w[a : max(a, b - n + 1)] for w, n in zip(found, lengths))


def raw_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[a:b]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller batches, so that a task holds little that is made from them."""
    for batch in batches:
        for k in range(0, batch.num_rows, _ROWS):
            yield batch.slice(k, _ROWS)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to small Arrow batches of ``df``; it returns the rows for each."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if (out := function(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the data folder, as stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
