"""Spelling variants: words that differ by one letter, each led to the form that is written far more often.

Two such words have nearly the same letters. As sets of (letter, how many of it so far) they differ in one member if a letter
was inserted or deleted, and in two if one was replaced. The alphabet is dealt into groups, and a word gets a signature for
every choice of one or two groups to leave out, made of its letters in all others. Whatever the differing members are, they lie in
groups that some choice leaves out. So near words always share a signature; words that share one are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import saved

#: Groups of letters: with more of them, signatures keep more letters and fewer words share one, but a word has more signatures.
ONE_OUT = 4
TWO_OUT = 7


def signatures(word: Column) -> Column:
    """The word's signatures. They hold the length, too: words of equal length can only differ by a replaced letter."""
    letters, length = F.array_sort(F.split(word, "")), F.length(word)

    def without(groups: int, out: tuple[int, ...]) -> Column:
        return F.array_join(F.filter(letters, lambda c: ~F.pmod(F.crc32(c), F.lit(groups)).isin(*out)), "")

    replaced = [F.xxhash64(F.lit(i), length, without(TWO_OUT, out)) for i, out in enumerate(combinations(range(TWO_OUT), 2))]
    # The length of the longer of two words: this word is the longer one, or the other has one letter more.
    changed = [F.xxhash64(F.lit(-1 - i), length + more, without(ONE_OUT, (i,))) for i in range(ONE_OUT) for more in (0, 1)]
    return F.array(*replaced, *changed)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (distinct ``word``, ``n``) one inserted, deleted or replaced letter apart, both ways."""
    signed = saved(words.select("word", "n", F.explode(signatures(F.col("word"))).alias("_s")), "word-signatures")
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("_s").alias("_t"))
    # Compared inside the join, so that only near words leave it.
    close = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = signed.join(other, (F.col("_s") == F.col("_t")) & close).select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))).select("col.*")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of ``forms`` (word, form): where its forms lead in the end. Forms must not lead in circles."""
    found = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        step = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        # Each round doubles how far a word sees.
        moved = saved(found.join(step, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "word-roots")
        found = moved.drop("_moved")
        if moved.filter("_moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The words of ``words``, a row for each time that one is written, with the spelling that each is a variant of.

    Returned are words of at least ``min_length`` letters that occur ``min_count`` times or more: ``word``, ``form``, ``root``, ``n``, ``n_near``
    and ``form_n``. ``form`` is the most frequent word (of equally frequent ones the first) that is one letter away, if it is written at least
    ``times`` times as often. ``root`` is where the forms lead, or the word itself. Null words are left out; an empty table gives an empty result.
    """
    counted = saved(words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count), "word-counts")
    best = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("_best"))
    form_n = -F.col("_best.col1")
    chosen = counted.join(best, "word", "left").withColumn("_formed", F.coalesce(form_n >= times * F.col("n"), F.lit(False)))
    judged = saved(
        chosen.select("word", F.when(F.col("_formed"), F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("_formed"), form_n).alias("form_n")),
        "word-forms",
    )
    ends = roots(judged.filter("form IS NOT NULL"))
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
