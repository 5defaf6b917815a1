"""Token counts against the vocabularies' own libraries, on made-up texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorlake.llm.packing import encoder
from sensorlake.llm.token_counts import count_tokens

SPELT = ["a", "It's", "  ", "\n\n", "\t", " word", "12345", "é", "日本", "🙂", "_", "...", " ", " ", "\x1c", "<|endoftext|>", "<|endof", " x y", "don't", "\x85", "é"]


def texts(seed: int) -> list:
    random.seed(seed)
    return [None, "", " ", "<|endoftext|>", "a b " * 3000, "x" * 5000, *["".join(random.choices(SPELT, k=random.randint(1, 60))) for _ in range(200)]]


def library_count(path: str):
    if path.endswith(".model"):
        pieces = SentencePieceProcessor(model_file=path)
        return lambda text: len(pieces.encode(text))
    whole = Tokenizer.from_file(path)
    return lambda text: len(whole.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [*enumerate(texts(5)), (None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text AS n_tokens", "doc_id", "text")
    whole = library_count(path)
    expected = sorted(((i, len((t or "").encode()), whole(t or "")) for i, t in rows), key=repr)
    # Tiny pieces and batches, so that many cuts are made.
    assert sorted(map(tuple, count_tokens(docs, path, piece=7, batch=40).collect()), key=repr) == expected
    assert sorted(map(tuple, count_tokens(docs, path).collect()), key=repr) == expected
    assert count_tokens(docs.limit(0), path).count() == 0


def test_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    for text in texts(6)[1:]:
        assert list(encoder(path)(text)) == whole.encode(text, add_special_tokens=False).ids
