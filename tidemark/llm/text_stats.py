"""Counts that describe one text: words, symbols, repeated lines and repeated passages.

Words are runs of characters other than space and the ASCII controls tab to carriage return,
which is exactly how ``bytes.split`` divides UTF-8 text.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

WORD_BREAKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = "!?,.;:"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 5


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_capitals: int
    n_digits: int
    n_marks: int
    n_shouts: int


def _repeated_lines(data: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_window_words(words: list[bytes]) -> int:
    """Words covered by windows of five words that occur twice or more in the text."""
    windows = list(zip(*(words[k:] for k in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + WINDOW_WORDS - max(start, end)
            end = start + WINDOW_WORDS
    return covered


def count_text(text: str | None) -> TextCounts:
    """The counts of one whole text; a null text counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n_lines, n_dup_lines = _repeated_lines(data)
    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - sum(map(text.count, WORD_BREAKS)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=n_dup_lines,
        n_repeat_words=_repeated_window_words(words),
        n_lines=n_lines,
        n_distinct_words=len(set(words)),
        n_capitals=len(data) - len(data.translate(None, CAPITALS)),
        n_digits=len(data) - len(data.translate(None, DIGITS)),
        n_marks=sum(map(text.count, MARKS)),
        n_shouts=text.count("!") + text.count("?"),
    )
