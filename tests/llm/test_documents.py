"""Document operators against brute force on small tables made up for the tests.

The table holds nulls, empty and very long texts, repeated rows and columns whose
names clash with those that the operators add.
"""

from __future__ import annotations

import os
import random
import textwrap

import pytest
import xxhash
from tokenizers import Tokenizer

from engagekit.llm import bpe, decontaminate, licences, quality, simhash, substrings, tokenfiles
from engagekit.session import scratch_path

SCHEMA = "doc_id long, text string, n_words string, kept string, ids string, row string"
WORDS = [a + b for a in "bdfgklmn" for b in ("a", "e", "io", "ur", "an")]


def vocabulary() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)

    def prose(count: int) -> str:
        return " ".join(rng.choice(WORDS) for _ in range(count))

    shared, page = prose(70), prose(400)
    near = page.split()
    near[200] = "changed"
    return {1: page, 2: prose(90) + "\n" + shared + "\t" + prose(20), 3: shared + " " + prose(80), 4: None, 5: "",
            6: " \n\t ", 7: page, 8: " ".join(near), 9: "word " * 70_000, 10: "x" * 200_000, 11: "one two",
            12: prose(49), 13: "Ünï çödé " + shared, 14: "word " * 60}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "a", "b", "c", "d") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], rows[1]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.mark.parametrize("limits", [{}, {"HOT_STRINGS": 3}, {"HOT_STRINGS": 3, "MAX_BROADCAST": 0}, {"HOT_STRINGS": 2}])
def test_repeated_passages(docs, empty, texts, monkeypatch, limits):
    """Also with busy minimisers, and with too many that repeat to tell them apart."""
    for name, value in limits.items():
        monkeypatch.setattr(substrings, name, value)
    first: dict[tuple, int] = {}
    for i, text in texts.items():
        words = words_of(text)
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), i)
    found = substrings.remove_repeated(docs, reflow=True).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        words = words_of(texts[row.row.doc_id])
        gone = set()
        for at in range(len(words) - 49):
            if first[tuple(words[at:at + 50])] < row.row.doc_id:
                gone |= set(range(at, at + 50))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(gone), kept)
    assert substrings.remove_repeated(empty).count() == 0


def test_near_duplicates(docs, empty, texts):
    def brute(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (prints[i], root[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_links_of_a_crowd_are_found(spark):
    """Fingerprints a few bits around one centre, more than an anchor compares in pairs."""
    rng = random.Random(2)
    prints = {-1, 0}
    while len(prints) < 300:
        value = 0x1234567890ABCDEF
        for bit in rng.sample(range(63), rng.choice((1, 2, 3, 9))):
            value ^= 1 << bit
        prints.add(value)
    pairs = [(a, b) for a in prints for b in prints if a > b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]

    def groups(edges) -> set[frozenset]:
        of = {p: {p} for p in prints}
        for a, b in edges:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for member in of[b]:
                    of[member] = of[a]
        return {frozenset(g) for g in of.values()}

    found = [tuple(r) for r in simhash.links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()]
    assert groups(found) == groups(pairs)


def test_quality_counts_and_lines(docs, empty):
    verdict = quality.judge(b"a b c a b c\n\nHome | News | Sport | Shop\na b c a b c\n")
    assert verdict[:6] == (19, 32, 3, 1, 12, True)
    prose = "\n".join(" ".join(f"{word}{i}" for word in WORDS[:14]) + "." for i in range(9)).encode()
    clean = quality.judge(prose + b"\nHome | News | Sport | Shop\nAll rights reserved.")
    assert clean.kept and clean.clean_text == prose.decode()
    rows = quality.clean_lines(docs).collect()
    assert len(rows) == 16 and {r.doc_id for r in rows if r.base_failed} >= {4, 5, 6, 9, 11, 12, 14}
    assert quality.clean_lines(empty).count() == 0


def test_prose_without_closing_marks_on_its_lines():
    prose = " ".join("In " + " ".join(f"{word}{i}" for word in WORDS[:14]) + "." for i in range(9))
    wrapped, unfinished = textwrap.fill(prose, 80), prose + " Then they went on"
    teaser = "Read more about the way that leads from the harbour to the old town and"
    for text in (wrapped, unfinished, textwrap.fill(unfinished, 80)):
        verdict = quality.judge(f"{text}\n\n{teaser}".encode())
        assert verdict.kept and verdict.clean_text == text + "\n"


def test_encoding_matches_the_library(spark, docs, empty, texts):
    library = Tokenizer.from_file(vocabulary())
    encoded = bpe.encode(docs, vocabulary())
    rows = bpe.decode(encoded, vocabulary()).collect()
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert len(rows) == 16
    assert all(r.ids == want[r.doc_id] and r.text == (texts[r.doc_id] or "") for r in rows)
    both = bpe.encode(docs, vocabulary(), decoded="text").select("doc_id", "ids", "text").collect()
    assert sorted(map(str, both)) == sorted(str(r) for r in bpe.decode(encoded, vocabulary()).select("doc_id", "ids", "text").collect())
    assert bpe.encode(empty, vocabulary()).count() == 0


def test_stream_equals_whole_text(monkeypatch):
    monkeypatch.setattr(bpe, "STEP", 160)
    machine, library, rng = bpe.transducer(vocabulary()), Tokenizer.from_file(vocabulary()), random.Random(3)
    parts = ["a", "th", "ing", "é", "日本", "!", "'s", "12", "\n", " ", "  ", "<|endoftext|>", "🙂", "-", "\t", "'", " don't ", "ll"]
    for _ in range(60):
        text = "".join(rng.choices(rng.sample(parts, rng.randint(1, len(parts))), k=rng.choice((5, 50, 3000))))
        assert bpe.encode_all(machine, [text.encode()])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files(spark, docs, empty, texts):
    import numpy as np

    path, none = scratch_path(spark, "tokens"), scratch_path(spark, "tokens")
    tokenfiles.write_tokens(docs, path, vocabulary())
    rows = tokenfiles.read_tokens(spark, path).orderBy("start").collect()
    library, start = Tokenizer.from_file(vocabulary()), 0
    assert [r.doc_id for r in rows] == sorted([*texts, 1, 2])
    for row in rows:
        want = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)
    small = scratch_path(spark, "tokens")
    tokenfiles.write_tokens(docs.coalesce(1), small, vocabulary(), file_bytes=1)
    assert tokenfiles.read_tokens(spark, small).orderBy("start").collect() == rows
    tokenfiles.write_tokens(empty, none, vocabulary())
    assert tokenfiles.read_tokens(spark, none).count() == 0


def test_benchmark_variants(spark, docs, empty):
    question = ("A train leaves the old town with 40 people, and at the next stop Maria sees 40 people, "
                "so how many seats of 95 are free after 3 hours?")
    variant = question.replace("40", "61").replace("Maria", "Ahmed").replace("95", "120").replace("3 hours", "7 hours")
    broken = question.replace("40", "61", 1).replace("95", "61").replace("3 hours", "61 hours")
    rows = [(1, f"Some text. {question} More."), (2, f"other words. {variant}"), (3, f"so. {broken}"), (4, None), (5, ""),
            (6, "nothing of the kind is asked here, " * 9), (None, question)]
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found.collect()) == [(1, 7, False), (2, 7, True)]
    assert decontaminate.find_leaks(empty, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_lists_match_only_with_the_same_values(spark):
    asked = {1: "What is the next number: 2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43?",
             2: "Which of these rivers is the longest: Danube, Rhine, Elbe, Oder, Weser, Main, Neckar, Isar, Inn, Lech?"}
    rows = [(1, "In stock: 12, 40, 7, 9, 1, 66, 18, 20, 31, 5, 8, 90, 14, 2, 77."),
            (2, "Clubs: Arsenal, Chelsea, Everton, Fulham, Leeds, Burnley, Wolves, Brentford, Palace, Forest, Villa."),
            (3, asked[1]), (4, "So. " + asked[2])]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(list(asked.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found.collect()) == [(3, 1, False), (4, 2, False)]


def test_short_questions_match_with_other_values(spark):
    asked = {1: "How far is Paris from Rome?", 2: "Who wrote Hamlet?"}
    rows = [(1, "He said: how far is Berlin from Prague? Nobody knew."), (2, "How far is Berlin from Berlin, one asks."),
            (3, "Who wrote Faust? And who wrote Hamlet, by the way?"), (4, "How far is it from here?")]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(list(asked.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found.collect()) == [(1, 1, True), (3, 2, False)]


def test_questions_behind_marks_between_blanks(spark):
    question = ("A bus leaves the old town with 40 people, and at the next stop Maria sees 40 people, "
                "so how many seats - of 95 - are free after 3 hours?")
    rows = [(1, f"Tea - coffee | milk & \u2764\ufe0f sugar. {question} More."), (2, f"- {question.replace('40', '61')}")]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert sorted((r.doc_id, r.reworded) for r in found.collect()) == [(1, False), (2, True)]


def test_short_questions(spark):
    questions = [(1, "What is the name of the largest moon of Saturn?"), (2, "Name three kinds of bread."), (3, "???"),
                 (4, "Tom has 5 red apples and eats 2 of them.")]
    rows = [(1, "Exercise 5\nWhat is the name of the largest moon of Saturn?"), (2, "Now, name three kinds of bread!"),
            (3, "This is the name of the largest moon of Saturn."), (4, "Name three kinds of cheese, or of bread."),
            (5, "so Anna has 7 red apples and eats 3 of them"), (6, "")]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(questions, "item_id long, text string"))
    assert sorted(tuple(row) for row in found.collect()) == [
        (1, 1, 2, 10, False), (2, 2, 1, 5, False), (5, 4, 1, 10, True)]


@pytest.mark.parametrize("mark", ["\u0964", "\u06d4", "\u061f", "."])
def test_prose_in_any_script_is_kept(mark):
    lines = [" ".join(f"{word}{line}" for word in WORDS[:18]) + mark for line in range(10)]
    assert quality.judge("\n".join(lines).encode()).clean_text == "\n".join(lines)
    table = [*lines, "| one | two | three |", "| 1 | 2 | 3 |", "Home | News | Sport | Shop"]
    assert quality.judge("\n".join(table).encode()).clean_text == "\n".join(table[:-1])


def test_licence_notices(docs, empty):
    text = "Some words first.\nLicensed under the apache license\nversion 2.0\nand others.\nAll rights reserved"
    assert [(m[0], m[2], m[3]) for m in licences.notices(text.encode())[0]] == [
        ("Apache-2.0", 1, 2), ("all-rights-reserved", 4, 1)]
    assert licences.notices(None) == ([],) and licences.scan(docs).count() == 0 == licences.scan(empty).count()
