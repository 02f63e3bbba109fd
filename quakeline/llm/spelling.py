"""Group spelling variants: find words that differ by one letter, and the frequent form of each.

One inserted, deleted or replaced letter changes only one half of a word. So each word gives
its two halves as chunks, the other word gives its positional grams, and words that share a
chunk within a shift of one are compared. Two long halves alone would leave too many words to
compare. The changed half is therefore halved again in the same way, down to three letters, and
all chunks that stay equal go into one key. Words with equal keys differ in three neighbouring
letters at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakeline.llm.scratch import settle

#: Parts that a word is halved into at most. Only words of over 192 letters have parts of over three.
PARTS = 64


def words_of(texts: DataFrame, text_col: str, shortest: int = 1) -> DataFrame:
    """Every occurrence of a word in ``text_col`` as a row, in the column ``word``.

    A word is an unbroken run of A-Z, a-z and the characters U+00C0 to U+00FF, with A-Z in
    lower case. Words of fewer than ``shortest`` letters are left out, and so are null and
    empty texts. The other columns are kept; one called ``word`` is replaced.
    """
    lower = F.translate(F.col(f"`{text_col}`"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    kept = [F.col(f"`{c}`") for c in texts.columns if c not in (text_col, "word")]
    return texts.select(*kept, F.explode(found).alias("word"))


def _keys(word: Column, size: Column, extra: int) -> Column:
    """Hashes of all but one part of a word; as if it had ``size`` letters, and ``extra`` more in that part."""
    parts = F.least(F.lit(PARTS), F.pow(F.lit(2), F.length(F.bin(F.floor((size - 1) / 3)))).cast("int"))
    cut = lambda i: F.floor(i * size / parts).cast("int")

    def key(i: Column) -> Column:
        return F.xxhash64(size, i, F.substring(word, F.lit(1), cut(i)), F.substring(word, cut(i + 1) + extra + 1, size))

    return F.transform(F.sequence(F.lit(0), parts - 1), key)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has distinct values of ``word`` and their number ``n``. Each pair comes once, as
    ``word``, ``n``, ``near`` and ``near_n``.
    """
    word, size = F.col("word"), F.length("word")
    chunks = words.select(F.explode(_keys(word, size, 0)).alias("key"), "word", "n")
    grams = words.select(F.explode(F.concat(_keys(word, size, 0), _keys(word, size - 1, 1))).alias("key"), word.alias("near"), F.col("n").alias("near_n"))
    once = (F.length("near") > size) | (word < F.col("near"))
    pairs = chunks.join(grams, "key").where(once & (F.levenshtein("word", "near", 1) == 1))
    # a doubled letter can be the new one at either place
    return pairs.select("word", "n", "near", "near_n").distinct()


def spelling_variants(words: DataFrame, word_col: str, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Count words and name the frequent form of each rare variant.

    ``words`` has a row for each occurrence. Returned are the distinct words of at least
    ``shortest`` letters with ``least`` occurrences or more: ``word``, ``form``, ``root``,
    ``n``, ``n_near`` and ``form_n``. ``form`` is the most frequent word one letter away, if it
    occurs at least ``ratio`` times as often, else null; the first in code-point order wins a
    tie. ``root`` is where the forms lead in the end, or the word itself.

    Nulls are ignored, an empty table gives no rows, and other columns are not read.
    """
    word = F.col(f"`{word_col}`").alias("word")
    counts = words.select(word).where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted = settle(counts.where(F.col("n") >= least), "words")
    pairs = settle(near_words(counted), "near_words")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = F.col("best.near_n") >= ratio * F.col("n")
    named = counted.join(nearest, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near_n")).alias("form_n"),
    )
    named = settle(named, "forms")
    roots = _ends(named.where("form is not null").select("word", F.col("form").alias("root")))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(steps: DataFrame) -> DataFrame:
    """Follow links from ``word`` to ``root`` until their ends; each pass doubles the way covered."""
    ends = settle(steps, "roots")
    while True:
        further = ends.toDF("root", "next")
        if ends.join(further, "root", "left_semi").isEmpty():
            return ends
        ends = settle(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
