"""Words of UTF-8 texts, for the operators that read texts inside tasks.

Two word forms are used.  Plain words are runs without ASCII white space.
Folded words are runs of digits, letters and non-ASCII characters, with A-Z in
lower case.  Both work on bytes: every byte of a non-ASCII character is 128 or
more, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240304).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def folded_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_FOLD).split() if text else []


def folded_text(text: bytes | None) -> bytes:
    """The text with A-Z lower-cased and a blank for all that is in no folded word."""
    return (text or b"").translate(_FOLD)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 4096)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers[:n], _inverses[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, equal for equal runs wherever they stand."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about a megabyte that end between words."""
    at = 0
    while len(text) - at > _PIECE:
        end = at + _PIECE
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each plain word, in order."""
    found = []
    for piece in _pieces(text or b""):
        codes = np.frombuffer(piece, np.uint8)
        space = np.ones(len(codes) + 2, bool)
        space[1:-1] = _SPACE[codes]
        edges = np.flatnonzero(space[1:] != space[:-1])
        found.append(run_hashes(_VALUES[codes], edges[::2], edges[1::2]))
    return np.concatenate(found)
