"""Names for words, word sequences and byte strings, computed over whole Arrow batches.

A name is a 64-bit hash of the content, so equal strings get equal names in every
task without any exchange. All functions work on the bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BREAK = np.zeros(256, bool)
_BREAK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_NAMES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

# Strings are polynomials modulo a prime. (Modulo a power of two, patterns exist that collide for any base.)
_PRIME_BITS = 61
_PRIME = np.uint64(2**_PRIME_BITS - 1)
_BASE = 0x19E3779B97F4A7C1
_LETTERS = np.random.default_rng(11).choice(np.arange(1, 2**16), 256, replace=False).astype(np.uint64)
#: Powers are summed in limbs of 21 bits, so sums are exact for strings of up to 2**27 bytes.
_LIMB = 21
_powers: dict[int, np.ndarray] = {}


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``limit`` bytes of text, or one longer text."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word ``[^\\x20\\x09-\\x0D]+``; words end with their text."""
    if not len(raw):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gap = _BREAK[raw]
    first = ~gap
    last = first.copy()
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    full = np.flatnonzero(np.diff(bounds))
    first[bounds[full]] = ~gap[bounds[full]]
    last[bounds[full + 1] - 1] = ~gap[bounds[full + 1] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mixed(names: np.ndarray) -> np.ndarray:
    """Spread the bits of names, so that any part of them can serve as a random order."""
    names = names ^ (names >> np.uint64(30))
    names *= _MIX_A
    names ^= names >> np.uint64(27)
    names *= _MIX_B
    names ^= names >> np.uint64(31)
    return names


def _reduced(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers & _PRIME) + (numbers >> np.uint64(_PRIME_BITS))
    return np.where(numbers >= _PRIME, numbers - _PRIME, numbers)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime of numbers below it."""
    half, low_half, low_bits = np.uint64(32), np.uint64(2**32 - 1), np.uint64(2**29 - 1)
    a_high, a_low, b_high, b_low = a >> half, a & low_half, b >> half, b & low_half
    middle, low = a_high * b_low + a_low * b_high, a_low * b_low
    total = (a_high * b_high << np.uint64(3)) + (middle >> np.uint64(29)) + ((middle & low_bits) << half)
    return _reduced(total + (low >> np.uint64(_PRIME_BITS)) + (low & _PRIME))


def _powers_of(base: int, size: int) -> np.ndarray:
    """The powers of ``base`` from 0 on, ``size`` of them or more."""
    found = _powers.get(base, np.ones(1, np.uint64))
    while len(found) < size:
        step = np.array([pow(base, len(found), int(_PRIME))], np.uint64)
        found = np.concatenate([found, _product(found, step)])
    _powers[base] = found
    return found


def string_names(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Names of the byte strings ``raw[start:end]``."""
    letters, powers = _LETTERS[raw], _powers_of(_BASE, len(raw))[: len(raw)]
    sums, names = np.zeros(len(raw) + 1, np.uint64), np.zeros(len(starts), np.uint64)
    for shift in range(0, _PRIME_BITS, _LIMB):
        np.cumsum(letters * ((powers >> np.uint64(shift)) & np.uint64(2**_LIMB - 1)), out=sums[1:])
        part = _reduced(sums[ends] - sums[starts])
        names += ((part << np.uint64(shift)) & _PRIME) | (part >> np.uint64(_PRIME_BITS - shift))
    names = _product(_reduced(names), _powers_of(pow(_BASE, -1, int(_PRIME)), len(raw) + 1)[starts])
    return mixed(names + (ends - starts).astype(np.uint64))


def word_names(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words, and the index of each text's first word."""
    raw, bounds = text_bytes(column)
    first, end = word_spans(raw, bounds)
    return string_names(raw, first, end), np.searchsorted(first, bounds)


def byte_names(raw: np.ndarray) -> np.ndarray:
    return _BYTE_NAMES[raw]


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of the strings that the two named strings make together."""
    names = left * _MIX_A
    names += right
    names ^= names >> np.uint64(32)
    names *= _MIX_B
    return names


def lengthened(names: np.ndarray, have: int, want: int) -> np.ndarray:
    """From the names of ``have`` items from each position on, those of ``want`` items.

    The name of a longer string is made from the names of two shorter ones that
    cover it, so the length doubles with every step.
    """
    while have < want:
        step = min(have, want - have)
        names = paired(names[:-step], names[step:])
        have += step
    return names


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def as_long(names: np.ndarray) -> pa.Array:
    return pa.array(names.view(np.int64))
