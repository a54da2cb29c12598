"""Hashed byte n-grams of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes as the language and quality models see them: A-Z lowered.
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
# The same, with every ASCII character that is no letter as a space.
LETTERS = np.where((np.arange(256) >= 128) | ((LOWERED >= 97) & (LOWERED <= 122)), LOWERED, 32).astype(np.uint8)
BLOCK_BYTES = 1 << 19


def blocks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """Texts in UTF-8, about BLOCK_BYTES at a time (a longer text alone); null is empty."""
    block, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data)
    if block:
        yield block


def gram_codes(texts: list[bytes], n: int, bits: int, seen_as: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash (below 2**bits) of the n bytes at each position, and where each text starts.

    Blanks follow each text, so no n-gram spans two texts and none is without an n-gram.
    """
    gap = b" " * n
    data = seen_as[np.frombuffer(gap.join([*texts, gap]), np.uint8)].astype(np.uint32)
    starts = np.cumsum([0, *(len(t) + n for t in texts[:-1])])
    end = starts[-1] + len(texts[-1]) + n
    codes = data[:end].copy()
    for i in range(1, n):
        codes *= np.uint32(0x01000193)
        codes += data[i:end + i]
    codes *= np.uint32(0x9E3779B1)
    return codes >> np.uint32(32 - bits), starts


def summed(weights: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the sum of its n-grams' rows of ``weights``, looked up a block at a time."""
    total = np.zeros((len(starts), weights.shape[1]))
    for low in range(0, len(codes), BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, len(codes))
        first, last = np.searchsorted(starts, [low, high - 1], side="right") - 1
        inside = np.maximum(starts[first:last + 1] - low, 0)
        total[first:last + 1] += np.add.reduceat(weights[codes[low:high]], inside, axis=0, dtype=np.float64)
    return total


def word_hashes(texts: list[bytes], seen_as: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and how many words each text has.

    Words are runs of bytes other than space and the control characters 9 to 13.
    """
    data = seen_as[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    in_word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(np.diff(in_word.view(np.int8), prepend=0))
    begins, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(begins, text_ends), prepend=0)
    if not len(begins):
        return np.zeros(0, np.uint64), counts
    letters = data[in_word].astype(np.uint64) + np.uint64(1)
    sizes = ends - begins
    word_at = np.cumsum(sizes) - sizes
    powers = np.full(sizes.max(), np.uint64(0x9E3779B97F4A7C15))
    powers = np.multiply.accumulate(powers)
    letters *= powers[np.arange(len(letters)) - np.repeat(word_at, sizes)]
    return mixed(np.add.reduceat(letters, word_at)), counts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of a well-known hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every n words in a row."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(0x100000001B3) + words[i:i + len(total)]
    return mixed(total)
