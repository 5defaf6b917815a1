"""The corpus pipeline on made-up rows; "zorgle" is an invented word that stands for an insult."""

import os
import random

import pytest

import corpus_pipeline
from sensorlake.llm.common import saved

#: Column names that the operators use themselves.
COLUMNS = "doc_id long, text string, source string, lang string, score double, _id long, size string, row int"


def documents():
    """40 clean texts, 20 toxic ones, exact copies, near copies and odd rows."""
    random.seed(3)
    text = lambda n: " ".join(f"w{random.randrange(5000)}" for _ in range(n))
    clean = {i: text(60) for i in range(40)}
    toxic = {100 + i: text(60) + " zorgle" for i in range(20)}
    exact = {200 + i: clean[i].replace(" ", " \t", 1) for i in range(5)}
    near = {300 + i: clean[i] + " added" for i in range(5, 10)}
    odd = {400: "", 401: None, 402: "one"}
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, None, 0.9, 7, "s", 1) for i, t in (clean | toxic | exact | near | odd).items()]
    return rows + [rows[0], (None, text(60), "a", None, None, None, None, None)], toxic


def folder(spark, path, rows, labels):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_removes_what_it_should(spark, tmp_path):
    rows, toxic = documents()
    where = folder(spark, tmp_path, rows, [(r[0], int(r[0] in toxic)) for r in rows if r[0] is not None])
    docs, left = spark.read.parquet(f"{where}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = saved(stage(spark, docs, where), "stage")
        assert docs.columns == columns
        left.append(sorted((r["doc_id"] for r in docs.collect()), key=str))
        assert {(r["score"], r["_id"], r["size"], r["row"]) for r in docs.collect()} <= {(0.9, 7, "s", 1), (None,) * 4}
    safe = sorted((r[0] for r in rows if r[0] not in toxic), key=str)
    assert left[0] == safe
    # 401 is null and counts as the empty text of 400; document 0 is there twice.
    assert left[1] == sorted([*range(40), *range(305, 310), 400, 402, None], key=str)
    assert left[2] == sorted([*range(40), 400, 402, None], key=str)
    assert set(left[3]) <= set(left[2]) and 400 in left[3]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer vocabularies")
def test_whole_pipeline_packs_what_stays(spark, tmp_path):
    rows, toxic = documents()
    where = folder(spark, tmp_path / "some", rows, [(i, 1) for i in toxic])
    got = corpus_pipeline.run(spark, where).collect()
    assert got and not {r["doc_id"] for r in got} & set(toxic)
    assert corpus_pipeline.run(spark, folder(spark, tmp_path / "none", [], [])).collect() == []
