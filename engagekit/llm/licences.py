"""Licence texts and notices in documents, by likeness to known templates.

Case and punctuation don't count. Likeness is the Dice coefficient over pairs of
neighbouring words, repeats included. A template can only be alike enough if its size
is near that of the text, so sizes rule out most templates before any comparison.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.rows import with_results

MIN_DICE = 0.8

#: Notices and short licences by name; several wordings may share a name.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("all-rights-reserved", "All rights reserved."),
)
#: ASCII marks become blanks, so that "and/or" is two words.
MARKS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def normalise(text: bytes) -> list[bytes]:
    return text.lower().translate(MARKS).split()


@cache
def templates() -> tuple[list[tuple[str, int, Counter]], frozenset]:
    """(name, pairs, counts) of each template, and all their pairs."""
    found = []
    for name, text in TEMPLATES:
        words = normalise(text.encode())
        found.append((name, len(words) - 1, Counter(zip(words, words[1:]))))
    return found, frozenset(pair for *_, counts in found for pair in counts)


def notices(text: bytes | None) -> tuple[list[tuple[str, float, int, int]]]:
    """(licence, dice, first line, lines) for the best match of each licence in a text.

    Every stretch of lines that starts and ends with a template's words is compared, up
    to the largest size that a template could match.
    """
    known, pairs = templates()
    lines = [normalise(line) for line in (text or b"").split(b"\n")]
    marked = [i for i, words in enumerate(lines) if not pairs.isdisjoint(zip(words, words[1:]))]
    # A notice may be broken anywhere, so a last line can have one word of it.
    best: dict[str, tuple[float, int, int]] = defaultdict(lambda: (0.0, 0, 0))
    largest = max(size for _, size, _ in known) * (2 / MIN_DICE - 1)
    for first in marked:
        words: list[bytes] = []
        for last in range(first, len(lines)):
            words += lines[last]
            size = len(words) - 1
            if size > largest:
                break
            if not lines[last]:
                continue
            fitting = [t for t in known if 2 * min(size, t[1]) >= MIN_DICE * (size + t[1])]
            if fitting:
                own = Counter(zip(words, words[1:]))
                for name, other, counts in fitting:
                    dice = 2 * (own & counts).total() / (size + other)
                    if dice >= MIN_DICE and dice > best[name][0]:
                        best[name] = dice, first, last - first + 1
    return ([(name, *match) for name, match in sorted(best.items()) if match[0]],)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, licence, dice, first_line, n_lines) for each licence that a document names.

    Null and empty texts name none. Equal rows are reported once each.
    """
    found = with_results(docs, text, notices,
                         "notices array<struct<licence:string,dice:double,first_line:long,n_lines:long>>", [key])
    return found.select(key, F.explode("notices").alias("notice")).select(key, "notice.*")
