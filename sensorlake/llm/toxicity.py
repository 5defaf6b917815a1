"""Scoring toxicity after undoing obfuscation.

Disguised words ("1d10t", "i.d.i.o.t", "i d i o t", "idiooot") are read as the output of a noisy channel: each
character stands for one of several letters or for nothing, and repeated letters for one or two. A Viterbi search finds the
most likely letters under a character trigram model, counted over the whole corpus. The restored text is then
scored by words and word beginnings whose precision is learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.hashing import chunks

#: What a character may stand for besides itself.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou"}
#: Characters that may stand for nothing within a word.
GAPS = frozenset(".-_*~^'`,")
#: Letters of a word's beginning that make a feature of their own.
STEM = 5
#: A feature that marks over so many times as many toxic documents explains a document's label better.
COMMONER = 3
#: Restored words of at most so many characters are kept for their next occurrence.
REMEMBERED = 64

_EDGES = "\"'.,;:!?()[]{}<>*%$&#@~^_-+|/\\"
_OPENING = "\"'.,;:?([]{}<>*%&#~^_-+/\\"
#: Punctuation that ends a sentence or a quotation; the rest of _EDGES is more often part of a disguise.
_CLOSING = "\"'.,;:!?)]}>*_~"
#: Edges that stand for no letter: without them, a word is restored to the same letters.
_SILENT = "".join(c for c in _EDGES if c not in DISGUISES)
_LAST_RUN = re.compile(r"([^\w\s])\1*$")
_REPEATED = re.compile(r"(.)\1+")
_DRAWN_OUT = re.compile(r"(.)\1\1+")
_SPACED = re.compile(r"(?<!\S)\S(?:[ .\-_*]\S)+(?!\S)")


def readings(word: str) -> set[str]:
    """``word`` as it stands and without what may be punctuation around it: "(a$$!)" can mean "(a$$!", "a$$!", "a$$" or "a"."""
    ends = {word, word.rstrip(_CLOSING), _LAST_RUN.sub("", word.rstrip(_SILENT)), word.rstrip(_EDGES)}
    return {w.strip(_SILENT) for end in ends for w in (end, end.lstrip(_OPENING))}


def trigram_counts(texts: DataFrame) -> np.ndarray:
    """How often each three of 32 symbols follow each other in all ``texts``: a-z are 1 to 26, other letters' bytes 27, the rest 0."""
    code = np.zeros(256, dtype=np.int32)
    code[128:] = 27
    code[97:123] = code[65:91] = np.arange(1, 27)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 15, dtype=np.int64)
        for batch in batches:
            for some in chunks(batch.column(0)):
                c = code[some.data]
                if len(c) > 2:
                    total += np.bincount((c[:-2] << 10) + (c[1:-1] << 5) + c[2:], minlength=1 << 15)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    found = np.zeros(1 << 15)
    for row in texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        found[row["code"]] = row["n"]
    return found


class Restorer:
    """Finds the most likely letters behind a disguised word. Features outside ``only`` are left out, if that is given."""

    def __init__(self, counts: np.ndarray, only: Container[str] | None = None):
        self.only = only
        by = counts.reshape(32, 32, 32) + 0.1
        self.cost = (-np.log(by / by.sum(2, keepdims=True))).tolist()
        self._known = lru_cache(1 << 16)(self._decoded)
        self._seen = lru_cache(1 << 16)(self._of_word)

    def word(self, word: str) -> str:
        """The most likely letters of the whole ``word``; only short ones are remembered."""
        if word.isalpha() and not _DRAWN_OUT.search(word):
            return word
        return self._known(word) if len(word) <= REMEMBERED else self._decoded(word)

    def _decoded(self, word: str) -> str:
        code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27
        best = {(0, 0): (0.0, None)}  # last two letters: cost, and the letters so far as (those before, last)
        drawn_out = {i for run in _DRAWN_OUT.finditer(word) for i in range(run.start() + 1, run.end())}
        for i, c in enumerate(word):
            options = DISGUISES.get(c, "") + (c if c.isalpha() else "")
            after: dict = {}
            for (a, b), (cost, path) in best.items():
                steps = [(self.cost[a][b][code(o)] + (0 if o == c else 1), (b, code(o)), (path, o)) for o in options]
                if c in GAPS or not options or i in drawn_out:
                    steps.append((1.0, (a, b), path))
                for more, state, longer in steps:
                    if state not in after or cost + more < after[state][0]:
                        after[state] = (cost + more, longer)
            best = after
        path = min((cost + self.cost[a][b][0], i, path) for i, ((a, b), (cost, path)) in enumerate(best.items()))[2]
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def features(self, text: str | None) -> set[str]:
        """The distinct words of the restored text, and beginnings of the longer ones, marked by ``-``."""
        text = (text or "").lower()
        found = set()
        for word in set(text.split()):
            if features := self._seen(word) if len(word) <= REMEMBERED else self._of_word(word):
                found.update(features)
        for run in _SPACED.finditer(text):
            letters = re.sub(r"[ .\-_*]", "", run[0])
            found.update(self._with_beginnings({self.word(letters), self.word(letters[1:])}))  # the first may be a word of its own: "a" or "I"
        return found

    def _of_word(self, word: str) -> tuple[str, ...]:
        plain = word.strip(_SILENT)
        if plain.isalpha() and not _REPEATED.search(plain):  # nearly all words: nothing to restore
            return self._kept((plain, plain[:STEM] + "-") if len(plain) > STEM else (plain,))
        found = set() if plain.isalpha() else {word.rstrip(_EDGES).lstrip(_OPENING)}
        for reading in (plain,) if plain.isalpha() else readings(word):
            found.add(self.word(reading))
            if _REPEATED.search(reading):
                found.add(self.word(_REPEATED.sub(r"\1", reading)))
        return self._with_beginnings(found)

    def _with_beginnings(self, words: set[str]) -> tuple[str, ...]:
        return self._kept(tuple((words | {w[:STEM] + "-" for w in words if len(w) > STEM}) - {""}))

    def _kept(self, features: tuple[str, ...]) -> tuple[str, ...]:
        return features if self.only is None else tuple([w for w in features if w in self.only])


def learned(labelled: DataFrame, counts: np.ndarray, least: int = 5, precision: float = 0.9) -> dict[str, float]:
    """Precision of the features that mark toxic documents and that ``least`` of them have.

    Copies of a toxic document share all their rare words, harmless ones too. So a feature must be among the likely causes in at
    least a tenth of its toxic documents: none of the document's other features marks over ``COMMONER`` times as many.
    There are at most a fifth as many as the labelled documents have words in all: the size of the labelled sample bounds what reaches the driver.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, bad, good = Restorer(shared.value), Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                (bad if toxic == 1 else good).update(own.features(text))
        words = list(bad | good)
        numbers = [pa.array([of[w] for w in words], pa.int64()) for of in (bad, good)]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *numbers], ["word", "bad", "good"])

    sums = labelled.select(F.col("text").cast("string"), "toxic").mapInArrow(count, "word string, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    rate = F.col("bad") / (F.col("bad") + F.col("good") + 0.3)
    marks = {r["word"]: r for r in sums.filter((F.col("bad") >= least) & (rate >= precision)).select("word", "bad", rate.alias("rate")).collect()}
    support = labelled.sparkSession.sparkContext.broadcast({w: r["bad"] for w, r in marks.items()})

    def causes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, likely = support.value, Counter()
        own = Restorer(shared.value, only=bad)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                present = own.features(text)
                most = max((bad[w] for w in present), default=0)
                likely.update(w for w in present if COMMONER * bad[w] >= most)
        yield pa.RecordBatch.from_arrays([pa.array(list(likely), pa.string()), pa.array(list(likely.values()), pa.int64())], ["word", "n"])

    toxic = labelled.filter("toxic = 1").select(F.col("text").cast("string"))
    times = toxic.mapInArrow(causes, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"]: marks[r["word"]]["rate"] for r in times if 10 * r["n"] >= marks[r["word"]]["bad"]}


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, training_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, in a new last column; a column of that name is replaced.

    ``labels`` has doc_id and toxic. The words' precision is learned from at most ``training_rows`` labelled documents, drawn by
    hash among those where ``may_learn``, a condition on doc_id, holds. The trigram model counts all documents. Null and empty texts
    have no words and get the lowest score; so does every text if no label can be used.
    """
    spark = docs.sparkSession
    counts = trigram_counts(docs.select(F.col("text").cast("string")))
    drawn = labels.filter(may_learn & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    rates = learned(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), counts)
    shared = spark.sparkContext.broadcast((counts, rates))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts, rates = shared.value
        restorer = Restorer(counts, only=rates)
        for texts in parts:
            yield pd.Series([1 - 0.98 * float(np.prod([1 - rates[w] for w in restorer.features(t)])) for t in texts], dtype=float)

    return docs.withColumn("score", score(F.col("text").cast("string")))
