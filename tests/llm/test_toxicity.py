"""Toxicity scoring on made-up rows; "zorgle" is an invented word that stands for an insult."""

from pyspark.sql import functions as F

from sensorlake.llm.toxicity import Restorer, score_toxicity, trigram_counts

CLEAN = "the quiet river runs past the old mill and every evening people walk along its green banks"


def corpus():
    """Documents 0 to 59 carry labels: every third one is toxic."""
    docs = [(i, f"{CLEAN} number {i}" + (" you zorgle" if i % 3 == 0 else "")) for i in range(60)]
    return docs, [(i, int(i % 3 == 0)) for i in range(60)]


def scores(spark, docs, labels, **more):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.lit(True), **more)
    return [(r["doc_id"], r["score"]) for r in found.collect()]


def test_disguised_words_score_like_plain_ones(spark):
    docs, labels = corpus()
    disguised = ["you z0rgle", "you z.o.r.g.l.e", "you z o r g l e", "you zorrrrgle", "you zorgl3 !", "ZORGLE"]
    clean = [CLEAN, "call 555 0137 at 10.30", "a b c d", "", None, "\t \n", CLEAN + " x" * 50_000]
    rows = docs + [(100 + i, f"{CLEAN} {t}") for i, t in enumerate(disguised)] + [(200 + i, t) for i, t in enumerate(clean)] + [(None, "zorgle"), (200, CLEAN)]
    got = scores(spark, rows, labels)
    assert len(got) == len(rows) and all(0 <= s <= 1 for _, s in got)
    for doc_id, score in got:
        toxic = doc_id is None or 100 <= doc_id < 200 or doc_id < 60 and doc_id % 3 == 0
        assert (score >= 0.7) == toxic, (doc_id, score)


def test_without_labels_or_documents(spark):
    docs, _ = corpus()
    lowest = {s for _, s in scores(spark, docs, [])}
    assert len(lowest) == 1 and lowest.pop() < 0.7
    assert scores(spark, [], []) == []


def test_whole_words_are_restored(spark):
    own = Restorer(trigram_counts(spark.createDataFrame([("banana " * 200,)], "text string")))
    assert own.word("b4n4n4") == "banana"
    assert own.word("b4n4n4" * 400) == "banana" * 400


def test_short_words_are_restored_wherever_the_disguise_stands(spark):
    """The insult "gos" is invented."""
    docs, labels = corpus()
    docs = [(i, text.replace("zorgle", "gos")) for i, text in docs]
    disguised = ["go$", "go5", "905", "g0s", "g o s", "what a g o s", "goos", "(go$!)", "*go5*", "go$, really", "go$!!!"]
    clean = ["go", "go!", "o s", "costs $5"]
    rows = [(100 + i, f"{CLEAN} {t}") for i, t in enumerate(disguised)] + [(200 + i, f"{CLEAN} {t}") for i, t in enumerate(clean)]
    for doc_id, score in scores(spark, docs + rows, labels):
        if doc_id >= 100:
            assert (score >= 0.7) == (doc_id < 200), (dict(rows)[doc_id], score)


def test_rare_insults_count_however_many_labels_there_are(spark):
    """Of 400 toxic documents, six have the invented insult "blimmet"."""
    docs = [(i, f"{CLEAN} {'blimmet' if i < 6 else 'zorgle' if i < 400 else 'hello'}") for i in range(800)]
    got = dict(scores(spark, [*docs, (1000, "you blimmet")], [(i, int(i < 400)) for i in range(800)]))
    assert got[1000] >= 0.7 > got[799]


def test_copies_of_a_toxic_document_do_not_teach_its_harmless_words(spark):
    """The invented insult "zorgle" is in 60 toxic documents; eight of them are copies of one that also has "lighthouse"."""
    docs = [(i, f"{CLEAN} number {i % 7} " + ("you zorgle" if i < 60 else "hello") + (" lighthouse" if i < 8 else "")) for i in range(120)]
    got = dict(scores(spark, [*docs, (1000, f"{CLEAN} lighthouse"), (1001, "you zorgle")], [(i, int(i < 60)) for i in range(120)]))
    assert got[1000] < 0.7 <= got[1001]
