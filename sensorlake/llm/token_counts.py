"""Token counts of whole texts: encoded in batches inside Arrow functions, of which only the lengths come back.

Texts are cut into pieces of about a megabyte at places where no token can lie across, and the pieces are encoded in
batches of about equal bytes. So a task holds the tokens of one batch, however long a text is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.packing import encoder, rank_file

#: Characters in a piece of a long text and in a batch, at least.
PIECE = BATCH = 1 << 20

#: One space between two word characters. Tokens begin at such a space or after it, never before it.
SAFE = re.compile(r"\w \w")


@cache
def counter(vocabulary: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of many texts as the vocabulary's library does by default, without begin and end tokens.

    ``.model`` files are read by sentencepiece, ``.json`` files by tokenizers or, if a rank file lies beside them, by the
    equal but faster encoder that packing uses.
    """
    if vocabulary.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=vocabulary)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if rank_file(vocabulary):
        ids_of = encoder(vocabulary)
        return lambda texts: [len(ids_of(text)) for text in texts]
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    whole.no_truncation()
    whole.no_padding()
    return lambda texts: [len(found) for found in whole.encode_batch_fast(texts, add_special_tokens=False)]


def safe_pieces(text: str, size: int, skip: int = 0) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters whose token counts add up to that of the text.

    Each cut is before a single space, which is left out if ``skip`` is 1. A text without such a place stays whole.
    """
    at = 0
    while len(text) - at > size and (cut := SAFE.search(text, at + size)):
        yield text[at : cut.start() + 1]
        at = cut.start() + 1 + skip
    yield text[at:]


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", piece: int = PIECE, batch: int = BATCH) -> DataFrame:
    """``n_bytes`` (in UTF-8) and ``n_tokens`` of every row's whole text, beside its id.

    A null text counts as empty and has no tokens. Repeated rows and null ids are counted like any other row; other columns
    aren't read. An empty table gives an empty result.
    """
    # sentencepiece puts a space before every text it is given.
    skip = int(vocabulary.endswith(".model"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = counter(vocabulary)
        for rows in batches:
            texts = rows.column(1)
            totals = np.zeros(len(texts), dtype=np.int64)
            owners, held, size = [], [], 0
            for row, text in enumerate(texts):
                for part in safe_pieces(text.as_py() or "", piece, skip):
                    owners.append(row)
                    held.append(part)
                    size += len(part)
                    if size >= batch:
                        np.add.at(totals, owners, lengths(held))
                        owners, held, size = [], [], 0
            if held:
                np.add.at(totals, owners, lengths(held))
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(0), n_bytes, pa.array(totals)], [id_col, "n_bytes", "n_tokens"])

    counts = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_tokens")]
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(count, T.StructType([docs.schema[id_col], *counts]))
