"""Language-agnostic document statistics for distinguishing prose from navigation menus, spam and noise."""

import math
import string
from collections import Counter

import numpy as np
import zstandard

# Byte classes whose relative frequencies are measured.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "separators": b"|/\\_=~",
    "symbols": b"#$%&*+<>@[]^`{}",
}
STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "compressed_share",
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "log_words_per_line",
    "distinct_lines",
    "finished_lines",
)
SHORT_WORD_LENGTH = 3
SENTENCE_ENDS = (b".", b"!", b"?", b'"')

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()],
    np.float64,
)


def compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. All values are finite, even for an empty text."""
    compressor = zstandard.ZstdCompressor(level=1)
    return np.array(
        [_compute_statistics(text, compressor) for text in texts], np.float32
    ).reshape(-1, len(STATISTICS))


def _compute_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    n_bytes = max(len(text), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_counts = Counter(text.split())
    counts = np.fromiter(word_counts.values(), np.int64)
    lengths = np.fromiter(map(len, word_counts), np.int64)
    n_words = max(counts.sum(), 1)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    n_lines = max(len(lines), 1)
    return [
        *np.sqrt(_BYTE_CLASS_MATRIX @ byte_freqs),
        -nonzero_freqs @ np.log2(nonzero_freqs),
        min(len(compressor.compress(text)) / n_bytes, 1),
        math.log(n_words),
        math.log1p(counts @ lengths / n_words),
        counts @ (lengths <= SHORT_WORD_LENGTH) / n_words,
        len(word_counts) / n_words,
        counts.max(initial=0) / n_words,
        math.log(n_words / n_lines),
        len(set(lines)) / n_lines,
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / n_lines,
    ]
