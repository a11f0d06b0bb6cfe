"""Words of many texts at once, as numpy arrays of positions and hashes.

A word is a run of bytes other than ASCII white space in the text's UTF-8, which
is the same as a run of such characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# For bytes.translate: A-Z become a-z, other ASCII than letters and digits a space.
PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
BATCH_BYTES = 1 << 19

_U = np.uint64
_MIX, _JOIN = _U(0xD6E8FEB86659FD93), _U(0x9E3779B97F4A7C13)
_P1, _P2, _P3, _P4, _P5 = map(_U, (  # the five primes of XXH64
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
_LOW = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_LANES = np.array([sum((b >> k & 1) << 8 * k for k in range(8)) for b in range(256)], np.uint64)


class Words(NamedTuple):
    """Words of a few texts: ``text`` (bytes, padded), word bounds in it, first word of each text and the total."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def runs(sizes: Iterable[int], most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Split items of the given sizes into runs (from, to) of ``most`` in all, or of one larger item."""
    start = total = at = 0
    for at, size in enumerate(sizes, 1):
        if total and total + size > most:
            yield start, at - 1
            start, total = at - 1, 0
        total += size
    if at > start:
        yield start, at


def words_of(texts: list[bytes]) -> Words:
    raw = np.frombuffer(b"\n".join([*texts, bytes(16)]), np.uint8)
    solid = SOLID[raw]
    solid[len(raw) - 16:] = False
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    if solid[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(raw, starts, ends, np.searchsorted(starts, begins))


def _at(text: np.ndarray, kind: str) -> np.ndarray:
    """The number that starts at each byte of ``text``."""
    width = np.dtype(kind).itemsize
    return np.ndarray((len(text) - width + 1,), kind, text, strides=(1,))


def _mix(x: np.ndarray) -> np.ndarray:
    x ^= x >> _U(32)
    x *= _MIX
    x ^= x >> _U(29)
    return x


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    eight, size = _at(words.text, "<u8"), words.ends - words.starts
    out = _mix((eight[words.starts] & _LOW[np.minimum(size, 8)]) + size.astype(_U) * _JOIN)
    rest, done = np.flatnonzero(size > 8), 8
    while len(rest):
        more = eight[words.starts[rest] + done] & _LOW[np.minimum(size[rest] - done, 8)]
        out[rest] = _mix(out[rest] * _JOIN + more)
        done += 8
        rest = rest[size[rest] > done]
    return out


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of sequences a then b."""
    return _mix(a * _JOIN + b)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words, across text ends too."""
    if len(hashes) < n:
        return hashes[:0]
    out, width, power, span = None, 0, hashes, 1
    while True:
        if n & span:
            if out is None:
                out, width = power, span
            else:
                m = len(hashes) - width - span + 1
                out, width = join_hashes(out[:m], power[width:width + m]), width + span
        if 2 * span > n:
            return out
        power, span = join_hashes(power[:-span], power[span:]), 2 * span


def inside(words: Words, n: int) -> np.ndarray:
    """For every ``n`` consecutive words, whether they lie in one text."""
    total = len(words.starts)
    ok = np.ones(max(0, total - n + 1), bool)
    for back in range(1, n):
        at = words.firsts[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def xxh64(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many spans of ``text``, which has 16 spare bytes at its end."""
    turn = lambda x, r: (x << _U(r)) | (x >> _U(64 - r))
    eight, four = _at(text, "<u8"), _at(text, "<u4")
    last, h = len(eight) - 1, _U((seed + int(_P5)) % (1 << 64)) + sizes.astype(_U)
    for k in range(3):
        word = turn(eight[np.minimum(starts + 8 * k, last)] * _P2, 31) * _P1
        h = np.where(sizes >= 8 * (k + 1), turn(h ^ word, 27) * _P1 + _P4, h)
    at = np.minimum(starts + (sizes & ~7), last)
    h = np.where(sizes & 4, turn(h ^ (four[at].astype(_U) * _P1), 23) * _P2 + _P3, h)
    at = np.minimum(starts + (sizes & ~3), last)
    for k in range(3):
        h = np.where((sizes & 3) > k, turn(h ^ (text[at + k].astype(_U) * _P5), 11) * _P1, h)
    h ^= h >> _U(33)
    h *= _P2
    h ^= h >> _U(29)
    h *= _P3
    h ^= h >> _U(32)
    for i in np.flatnonzero(sizes >= 32).tolist():  # long spans take XXH64's other path
        h[i] = xxhash.xxh64_intdigest(text[starts[i]:starts[i] + sizes[i]], seed)
    return h


def bit_votes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each part ``bounds[i]:bounds[i + 1]`` (none empty), how many hashes set each of the 64 bits."""
    cuts = np.unique(np.concatenate([bounds[:-1], np.arange(0, len(hashes), 255)]))
    octets = hashes.view(np.uint8).reshape(-1, 8)
    sums = np.stack([np.add.reduceat(_LANES[octets[:, k]], cuts) for k in range(8)], axis=1)
    return np.add.reduceat(sums.view(np.uint8).astype(np.int64), np.searchsorted(cuts, bounds[:-1]), axis=0)
