"""Words of text lines and their counts.

A line splits at every single space (U+0020) only, like Java's ``String.split(" ")``:
trailing empty strings are dropped, so an all-space line has no words and an empty line has
one empty word; leading and inner empty strings (doubled spaces) are words. Tabs, CR,
case, punctuation and Unicode form are kept; words compare exactly.

Counting is a ``groupBy`` with partial aggregation before the shuffle, so a very common word
costs one partial row per task, not one row per occurrence. The running count goes
through the skew-safe scan in :mod:`tidewater.operators.scan`. Very common words are found without
shuffling the vocabulary: words are first counted in groups by hash, and only words of crowded
groups are then counted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import java_split
from tidewater.operators.scan import DEFAULT_HOT_KEY_ROWS, tasks_for
from tidewater.operators.rolling import running_count

WORD_SEPARATOR = " "
# Words fall into so many groups by hash when very common ones are looked for. A task sends one
# pair of numbers per group at most.
WORD_GROUPS = 1 << 20


def tokenize(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per word: ``keep`` columns, ``pos`` (zero-based in the line), ``word``."""
    return lines.select(
        *keep, F.posexplode(java_split(F.col(value), WORD_SEPARATOR)).alias("pos", "word")
    )


def word_counts(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per ``by + (word,)``: columns ``*by``, ``word``, ``cnt``."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(words: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Each occurrence with ``cnt`` = occurrences of the word so far, in ``(seq, pos)`` order."""
    crowded = None if hot_key_rows is None else crowded_words(words.select("word", "seq"), hot_key_rows)
    if crowded is None:
        hot_key_rows = None
    tasks = tasks_for(words.sparkSession, words.count())
    counted = running_count(words, "word", ["seq", "pos"], name="cnt", hot_key_rows=hot_key_rows, key_sizes=crowded, tasks=tasks)
    return counted.select("seq", "pos", "word", "cnt")


def crowded_words(words: DataFrame, most: int, groups: int = WORD_GROUPS) -> DataFrame | None:
    """The rows of ``words`` whose ``word`` may occur more than ``most`` times; None if no word can.

    A word occurs at most as often as all words of its group together. All rows of a word are
    returned or none. The groups collected are at most ``groups``, and at most rows / ``most``.
    """
    group = F.pmod(F.xxhash64("word"), F.lit(groups))
    counts = words.groupBy(group.alias("__group")).agg(F.count(F.lit(1)).alias("n"))
    crowded = [(row[0],) for row in counts.where(F.col("n") > most).select("__group").collect()]
    if not crowded:
        return None
    found = words.sparkSession.createDataFrame(crowded, "__group bigint")
    return words.withColumn("__group", group).join(F.broadcast(found), "__group", "left_semi").drop("__group")


def word_count_line(word: str = "word", cnt: str = "cnt"):
    """``(word,cnt)``, the text a word-count sink prints."""
    return F.concat(F.lit("("), F.col(word), F.lit(","), F.col(cnt).cast("string"), F.lit(")"))
