"""Words of whole texts as 64-bit hashes, for counting and comparing runs of words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: The pattern of a word, wherever words are counted: anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes hashed in one step; longer texts take several.
BLOCK = 1 << 17

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A character that ``plain_words`` takes for part of a word, as ``_BREAKS`` does for bytes.
PLAIN_CHARACTER = r"[0-9A-Za-z]|[^\x00-\x7F]"
_BREAKS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2 ** 63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``_FACTOR ** i`` and its inverse modulo 2**64, for i below ``size``."""
    def table(factor: int) -> np.ndarray:
        column = np.full(size, factor, np.uint64)
        column[0] = 1
        return np.cumprod(column)

    return table(_FACTOR), table(pow(_FACTOR, -1, 2 ** 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hashes, starts, ends``: one hash per word of a UTF-8 text, in order, and its place in bytes.

    Equal words have equal hashes.
    """
    found, start = [], 0
    while start < len(text):
        end = min(len(text), start + BLOCK)
        while end < len(text) and not SPACE[text[end]]:  # a block ends where a word does
            end += 1
        hashes, starts, ends = _block_words(np.frombuffer(text, np.uint8, end - start, start))
        found.append((hashes, starts + start, ends + start))
        start = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, starts, ends = map(np.concatenate, zip(*found))
    return hashes, starts, ends


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order.  Equal words have equal hashes."""
    return word_places(text)[0]


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(max(2 * BLOCK, 1 << (len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts, ends


def plain_words(text: str) -> np.ndarray:
    """One hash per word of a text, without regard to case and ASCII punctuation."""
    return word_hashes(text.lower().encode().translate(_BREAKS))


def window_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words; none if there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_FACTOR) + words[k:k + count]
    return mix(total)
