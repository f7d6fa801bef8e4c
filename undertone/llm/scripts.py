"""Tokenize texts into single-script words and extract hashed character n-gram features."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np

# Unicode blocks of the common scripts, as inclusive code point ranges. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 is reserved for non-word characters, and 1 for unlisted scripts.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
_FEATURE_BITS = 17
N_FEATURES = 1 << _FEATURE_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)


class WordBatch(NamedTuple):
    """The words in a batch of texts, in input order. Offsets are in code points."""

    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    script: np.ndarray
    # One feature per word, and two rows of per-character features: unigrams and trigrams.
    word_features: np.ndarray
    character_features: np.ndarray


class Alphabet:
    """Script and lowercase lookup tables for all code points. Words consist of letters and combining marks."""

    def __init__(self):
        self._lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        in_word = np.strings.isalpha(self._lower.view("U1"))
        for code_point in range(0x3000):
            in_word[code_point] |= unicodedata.category(chr(code_point))[0] == "M"
            self._lower[code_point] = ord(chr(code_point).lower()[0])
        self._script = np.ones(len(in_word), np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
            for first, last in ranges:
                self._script[first : last + 1] = script_id
        self._script *= in_word
        self._lower *= in_word

    def words(self, texts: list[str]) -> WordBatch:
        """Tokenize ``texts`` into runs of same-script characters and compute their features."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        scripts = self._script.take(code_points)
        lower = self._lower.take(code_points)
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        starts = boundaries[scripts[boundaries] > 0]
        ends = boundaries[scripts[boundaries - 1] > 0]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_ids = np.searchsorted(text_starts, starts, "right") - 1

        hashes = _mix_hash(lower)
        in_word = scripts[1:-1] > 0
        trigrams = _mix_hash(_mix_hash(hashes[:-2] + lower[1:-1]) + lower[2:]).compress(
            in_word
        )
        lengths = ends - starts
        word_hashes = _mix_hash(
            np.add.reduceat(trigrams, np.cumsum(lengths) - lengths, dtype=np.uint32)
        )
        char_hashes = np.stack([_mix_hash(hashes[1:-1].compress(in_word)), trigrams])
        shift = 32 - _FEATURE_BITS
        return WordBatch(
            text_ids,
            starts - text_starts[text_ids],
            lengths,
            scripts[starts],
            word_hashes >> shift,
            char_hashes >> shift,
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 15) * _MULTIPLIER + np.uint32(1)
