"""Wrap long lines at content-defined boundaries and remove text at those boundaries.

Web text often has a whole paragraph on one line. Fixed-width wrapping would break a passage
differently depending on its position. Instead, a line breaks before each word whose hash is a local
minimum, so a passage produces the same lines in every document, except at its ends.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np

# Number of words compared on each side of a word. Lines average WRAP_WORDS words as a result.
NEIGHBOURS = 3
WRAP_WORDS = 2 * NEIGHBOURS + 1

# Force a break at this length when there is no local minimum, e.g. in a run of one repeated word.
MAX_LINE_WORDS = 16

NEWLINE = ord("\n")
IS_SPACE = bytes(bytes([code]).isspace() for code in range(256))

# Each word gets a multiplicative hash of its first eight bytes. For shorter words the multiplier
# is shifted so that bytes past the end of the word overflow and do not affect the product.
HASH_MULTIPLIERS = np.array(
    [(0x9E3779B97F4A7C15 << 8 * (8 - n)) % 2**64 for n in range(9)], np.uint64
)

# Byte offsets: inclusive start, exclusive end.
ByteRange = tuple[int, int]


def wrap_lines(text: bytes) -> list[ByteRange]:
    """Return the byte ranges of non-blank lines, wrapping each long line independently."""
    padded = b"\n%b\n       " % text
    is_space = np.frombuffer(padded.translate(IS_SPACE), bool)
    word_boundaries = (is_space[1:] != is_space[:-1]).nonzero()[0]
    if not len(word_boundaries):
        return []
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    uint64_windows = np.ndarray(len(text), "<u8", padded, offset=1, strides=1)
    word_hashes = uint64_windows[starts] * HASH_MULTIPLIERS.take(
        ends - starts, mode="clip"
    )

    line_starts = (np.frombuffer(padded, np.uint8) == NEWLINE).nonzero()[0]
    first_words = starts.searchsorted(line_starts)
    non_blank_lines = (first_words[:-1] < first_words[1:]).nonzero()[0]
    starts[first_words[non_blank_lines]] = line_starts[non_blank_lines]
    ends[first_words[1:][non_blank_lines] - 1] = line_starts[1:][non_blank_lines] - 1

    breaks = _find_line_breaks(word_hashes, first_words)
    return list(zip(starts[breaks[:-1]].tolist(), ends[breaks[1:] - 1].tolist()))


def _find_line_breaks(word_hashes: np.ndarray, first_words: np.ndarray) -> np.ndarray:
    """Return each wrapped line's first word index, then the word count, as in ``first_words``."""
    padded = np.zeros(len(word_hashes) + WRAP_WORDS, np.uint64)
    hashes = padded[NEIGHBOURS:-NEIGHBOURS]
    hashes[:-1] = word_hashes
    hashes[first_words] = 0
    num_windows = len(padded) - NEIGHBOURS + 1
    window_min = reduce(
        np.minimum, [padded[n : n + num_windows] for n in range(NEIGHBOURS)]
    )
    is_break = (hashes < window_min[: len(hashes)]) & (
        hashes <= window_min[-len(hashes) :]
    )
    is_break[first_words] = True
    breaks = is_break.nonzero()[0]
    for long_line in (breaks[1:] - breaks[:-1] > MAX_LINE_WORDS).nonzero()[0]:
        is_break[breaks[long_line] : breaks[long_line + 1] : MAX_LINE_WORDS] = True
    return is_break.nonzero()[0]


def trim_to_whole_lines(text: bytes, start: int, end: int) -> ByteRange:
    """Shrink a byte range to whole lines of the unwrapped text. The result may be empty."""
    trimmed_start = (
        start if is_line_start(text, start) else text.find(b"\n", start, end) + 1 or end
    )
    trimmed_end = end if is_line_end(text, end) else text.rfind(b"\n", start, end)
    return trimmed_start, max(trimmed_start, trimmed_end)


def is_line_start(text: bytes, start: int) -> bool:
    return start == 0 or text[start - 1] == NEWLINE


def is_line_end(text: bytes, end: int) -> bool:
    return end == len(text) or text[end] == NEWLINE


def remove_ranges(text: bytes, ranges: Sequence[ByteRange]) -> bytes:
    """Remove sorted byte ranges of wrapped lines, without merging text from different lines."""
    starts = [0, *(end + 1 for _, end in ranges)]
    ends = [*(max(start - 1, 0) for start, _ in ranges), len(text)]
    parts, prev_end = [], 0
    for start, end in zip(starts, ends):
        if text[start:end].strip():
            parts += [
                b"\n" if NEWLINE in text[prev_end:start] else b" ",
                text[start:end],
            ]
            prev_end = end
    return b"".join(parts[1:])
