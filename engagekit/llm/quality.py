"""Line-first cleaning: drop bad lines, then documents that lose too much with them.

Every line is held against three rules: prose ends in a closing mark, navigation
is a row of short items between separators, and boilerplate carries the stock
phrases of page furniture. Lines that fail go. The closing mark is asked of whole
paragraphs, whose lines may be wrapped, and one that holds a complete sentence may lack
it at its end. A document is rejected if it is too
short, repeats itself, or if more than ``MAX_LOST`` of its words went with its lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from engagekit.llm.rows import with_results

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST = 0.5
SYMBOLS = b"#*$%&|<>"

#: Marks that end a line of prose, closing quotes and brackets after them aside.
CLOSING = tuple(mark.encode() for mark in ".!?:;…。！？।॥۔؟؛")
QUOTES = "\"'”’»)]".encode()
#: Separators between the items of a menu or a trail of links.
SEPARATORS = frozenset(mark.encode() for mark in ("|", "»", "›", ">", "·", "•", "/"))
MIN_SEPARATORS = 3
#: Lines of fewer words than this need no closing mark: titles and list items.
TITLE_WORDS = 12
#: Marks that end a sentence, words that end in one without ending a sentence, and the
#: fewest words of a sentence that show a broken-off paragraph to be prose.
STOPS = tuple(mark.encode() for mark in ".!?…。！？।॥۔؟")
ABBREVIATIONS = frozenset(b"dr. mr. mrs. ms. prof. st. vs. no. fig. inc. etc. e.g. i.e.".split())
SENTENCE_WORDS = 4
#: Characters of a line in hard-wrapped text at most.
WRAPPED_WIDTH = 120
#: Stock phrases of page furniture, lower case.
BOILERPLATE = re.compile(
    b"all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)"
    b"|enable javascript|lorem ipsum|subscribe to our newsletter|skip to (?:main )?content"
    b"|sign in to continue|share on (?:facebook|twitter)")

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, clean_text string")


class Verdict(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    clean_text: str


def is_furniture(words: list[bytes]) -> bool:
    """Whether a line is navigation or boilerplate; a table's row stands between bars and is neither."""
    return (words[0] + words[-1] != b"||" and sum(word in SEPARATORS for word in words) >= MIN_SEPARATORS
            or len(words) <= 40 and bool(BOILERPLATE.search(b" ".join(words).lower())))


def is_closed(words: list[bytes]) -> bool:
    return words[-1].rstrip(QUOTES).endswith(CLOSING)


def starts_small(word: bytes) -> bool:
    return word.decode()[0].islower()


def holds_sentence(words: list[bytes]) -> bool:
    """Whether a sentence ends before the last word."""
    start = 0
    for at, (word, after) in enumerate(zip(words, words[1:]), 1):
        bare = word.rstrip(QUOTES)
        if bare.endswith(STOPS) and len(bare) > 2 and bare.lower() not in ABBREVIATIONS and not starts_small(after):
            if at - start >= SENTENCE_WORDS:
                return True
            start = at
    return False


def paragraphs(lines: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """Neighbouring lines put together where the text runs on.

    It does if the next line starts with a small letter, or if most lines are as full as
    their width lets them be and this one has no room for the next word either.
    """
    sizes = [len(b" ".join(words).decode()) for words in lines]
    width = max(sizes, default=0)
    full = [size + 1 + len(after[0].decode()) > width for size, after in zip(sizes, lines[1:])]
    wrapped = width <= WRAPPED_WIDTH and len(full) > 1 and 2 * sum(full) >= len(full)
    start = 0
    for at in range(1, len(lines) + 1):
        if at == len(lines) or not (wrapped and full[at - 1] or starts_small(lines[at][0])):
            yield lines[start:at]
            start = at


def failing_lines(lines: list[list[bytes]]) -> list[bool]:
    """For the words of each line: whether it is navigation, boilerplate or broken-off prose."""
    fails = [bool(words) and is_furniture(words) for words in lines]
    unfinished = [len(words) >= TITLE_WORDS and not fail and not is_closed(words) for words, fail in zip(lines, fails)]
    if not any(unfinished):
        return fails
    at = 0
    for is_text, block in groupby(zip(lines, fails), lambda line: bool(line[0]) and not line[1]):
        block = [words for words, _ in block]
        for part in paragraphs(block) if is_text else [block]:
            if is_text and any(unfinished[at:at + len(part)]):
                prose = any(map(is_closed, part)) or holds_sentence([word for words in part for word in words])
                if not prose:
                    fails[at:at + len(part)] = unfinished[at:at + len(part)]
            at += len(part)
    return fails


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def judge(text: bytes | None) -> Verdict:
    """Counts, verdict and remaining text of one document; null counts as no words."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = text.split(b"\n")
    filled = [line for line in lines if line and not line.isspace()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)

    good, left = [], 0
    split = [line.split() for line in lines]
    for line, own, fails in zip(lines, split, failing_lines(split)):
        if not fails:
            good.append(line)
            left += len(own)
    return Verdict(
        len(words), len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)),
        len(filled) - len(set(filled)), repeated, failed,
        not failed and len(words) - left <= MAX_LOST * len(words), b"\n".join(good).decode())


def clean_lines(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` with its counts, ``kept`` and ``clean_text``.

    Null and empty texts have no words, fail the base rules and are not kept. Rows
    are judged one by one, so repeated rows get equal verdicts.
    """
    return with_results(docs, text, judge, FIELDS, keep)
