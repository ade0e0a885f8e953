"""Find benchmark questions in documents, also with other numbers, names and units.

Numbers, names and units become typed placeholders, so a question and its variants
share one template. Windows of template words are joined by hash. Where enough of
them line up, the values in the slots decide: in a copy or a variant, each value of
the question stands for one value of the document throughout; where they don't, only
the phrasing is alike. Windows with hardly any words but placeholders, as lists of numbers
or names have, say nothing of a question's phrasing; there the values themselves must
match. Questions shorter than a window are one window of their own length. All of it runs
as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.rows import few_or_stored

WINDOW = 8
#: Template words in a row that make a match, or the whole question if it is shorter.
MIN_WORDS = 12
#: Different words, a kind of placeholder being one, that a window needs to match with other values.
MIN_DIFFERENT = 5

NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"
#: Units that may follow a number, singular forms; a plural s is allowed.
UNITS = ("km", "m", "cm", "mm", "mile", "inch", "feet", "foot", "kg", "g", "mg", "pound", "ounce", "l", "ml",
         "liter", "litre", "gallon", "second", "minute", "hour", "day", "week", "month", "year", "dollar",
         "euro", "cent", "percent", "degree", "mph", "kmh")
#: Words that open sentences and are no names. All other capitalised words are, wherever they
#: stand, so that a question has one template whatever comes before it.
OPENERS = ("what", "which", "who", "whom", "whose", "when", "where", "why", "how", "the", "an", "this", "that", "these",
           "those", "there", "it", "its", "he", "she", "they", "we", "you", "his", "her", "their", "our", "your", "my",
           "is", "are", "was", "were", "do", "does", "did", "has", "have", "had", "can", "could", "would", "should",
           "if", "in", "on", "at", "of", "for", "from", "to", "by", "with", "and", "or", "but", "so", "as", "then",
           "after", "before", "each", "every", "all", "some", "no", "not", "one", "two")
#: What may stand around a value and isn't part of it.
MARK = r"[\p{P}\p{S}&&\P{Sc}]"


def spaced_words(text: Column) -> Column:
    """The text without what stands between blanks and has no letter or digit: dashes, bars, emoji."""
    return F.btrim(F.regexp_replace(text, r"(?<!\S)[^\s\p{L}\p{N}]++(?!\S)", ""), F.lit(" \t\n\x0b\f\r"))


def split_words(text: Column) -> Column:
    """Words without punctuation and marks."""
    return F.split(F.regexp_replace(text, r"[\p{P}\p{S}]+", ""), r"\s+")


def template_words(text: Column) -> Column:
    """The words of ``spaced_words`` with placeholders for values, one for each word."""
    named = F.regexp_replace(
        spaced_words(text),
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}\p{{N}}])(?!(?i:{'|'.join(OPENERS)})\b)[\p{{L}}\p{{M}}'’-]+", NAME)
    numbered = F.regexp_replace(F.lower(named), r"\p{N}+(?:[.,:/]\p{N}+)*", NUMBER)
    return split_words(F.regexp_replace(numbered, rf"(?<={NUMBER}\s?)(?:{'|'.join(UNITS)})s?\b", UNIT))


def value_words(text: Column, first: Column, count: Column) -> Column:
    """Some of the text's words, lower case, without marks around them; aligned with the template."""
    return F.transform(F.slice(F.split(F.lower(spaced_words(text)), r"\s+"), first, count),
                       lambda word: F.regexp_extract(word, rf"^{MARK}*+(.*?){MARK}*$", 1))


def windows(text: Column, widths: list[Column]) -> Column:
    """(width, hashes) for each of ``widths``: a hash for each window of so many template words.

    Windows narrower than ``WINDOW``, which stand for whole questions, also come with their
    values, as a name can look like a word there and the other way round.
    """
    def hashes(words: Column, width: Column, hash_at: Callable[[Column], Column]) -> Column:
        last = F.size(words["plain"]) - width + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), hash_at))

    def of_width(words: Column, width: Column) -> list[Column]:
        def values(at: Column) -> Column:
            return F.xxhash64(F.lit("values"), F.slice(words["plain"], at, width))

        def template(at: Column) -> Column:
            window = F.slice(words["template"], at, width)
            return F.when(F.size(F.array_distinct(window)) >= MIN_DIFFERENT, F.xxhash64(window)).otherwise(values(at))

        return [F.struct(width.alias("width"), found.alias("hashes")) for found in (
            hashes(words, width, template), F.when(width < WINDOW, hashes(words, width, values)))]

    # As a lambda's variable, the words are computed once for a text, not for each window.
    words = F.struct(template_words(text).alias("template"), split_words(F.lower(spaced_words(text))).alias("plain"))
    return F.transform(F.array(words), lambda words: F.array(
        *[found for width in widths for found in of_width(words, width)]))[0]


def window_rows(rows: DataFrame, text: str, widths: list[Column], place: str) -> DataFrame:
    """``rows`` without ``text``, once for each of its windows, with ``width``, ``place`` and ``hash``."""
    kept = [c for c in rows.columns if c != text]
    return (rows.select(*kept, F.explode(windows(F.col(text), widths)).alias("of"))
            .select(*kept, "of.width", F.posexplode("of.hashes").alias(place, "hash")))


def consistent(slots: Column) -> Column:
    """Whether each value of one side stands for one value of the other throughout."""
    return ((F.size(F.array_distinct(slots)) == F.size(F.array_distinct(F.transform(slots, lambda s: s["item"]))))
            & (F.size(F.array_distinct(slots)) == F.size(F.array_distinct(F.transform(slots, lambda s: s["doc"])))))


def among(found: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``found`` whose hash is in ``wanted``."""
    return found.join(few_or_stored(wanted.select("hash").distinct(), "hashes"), "hash", "left_semi")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item_id, first_word, n_words, reworded) for each benchmark question in a document.

    ``reworded`` tells variants from verbatim copies; of questions with hardly any words but
    values only the latter are found. Null and empty texts and rows without a key match
    nothing. Equal rows give one match.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = (benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
             .dropna().dropDuplicates().where(spaced_words(F.col("text")) != "")
             .select("item", F.col("text").alias("question"), template_words(F.col("text")).alias("template"))
             .withColumn("size", F.size("template")))
    width = F.least("size", F.lit(WINDOW))
    widths = [F.lit(row[0]) for row in items.select(width).distinct().collect()]  # WINDOW different ones at most
    wanted = window_rows(items.select("item", "size", "question"), "question", [width], "place")
    found = window_rows(texts, "text", widths or [F.lit(WINDOW)], "at")
    aligned = few_or_stored(
        among(found, wanted).join(wanted, ["hash", "width"])
        .groupBy("key", "item", (F.col("at") - F.col("place")).alias("shift"))
        .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count_distinct("place").alias("hits"),
             F.first("size").alias("size"), F.first("width").alias("width"))
        .where(F.col("hits") + F.col("width") - 1 >= F.least(F.lit(MIN_WORDS), "size")), "aligned")
    count = F.col("last") - F.col("first") + F.col("width")
    beside = (texts.join(aligned, "key").join(items.select("item", "question", "template"), "item")
              .select("key", "item", (F.col("shift") + F.col("first")).alias("first_word"), count.alias("n_words"),
                      F.slice("template", F.col("first") + 1, count).alias("template"),
                      value_words(F.col("question"), F.col("first") + 1, count).alias("asked"),
                      value_words(F.col("text"), F.col("shift") + F.col("first") + 1, count).alias("held")))
    pairs = F.filter(F.arrays_zip("template", "asked", "held"),
                     lambda w: w["template"].rlike(f"[{NUMBER}{NAME}{UNIT}]"))
    slots = F.transform(pairs, lambda w: F.struct(w["asked"].alias("item"), w["held"].alias("doc")))
    leaks = (beside.withColumn("slots", slots).where(consistent(F.col("slots")))
             .select("key", "item", "first_word", "n_words",
                     F.exists("slots", lambda s: s["item"] != s["doc"]).alias("reworded")))
    return leaks.select(F.col("key").alias(key), F.col("item").alias("item_id"), "first_word", "n_words",
                        "reworded").distinct()
