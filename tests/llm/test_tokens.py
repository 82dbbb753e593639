"""Token counts and ids against the SentencePiece library."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

from revlens.llm.sentence_pieces import decoded, tokenized
from revlens.llm.token_counts import read_model, with_token_counts

TEXTS = [None, "", " ", "  ", "a", " a  b ", "hello\nworld", "tab\t\tx", "x▁y", "naïve café 日本語 𠮷 ①", "<s> </s> <0x41> <unk>",
         "null\x00byte", "word" * 5000, "many  spaces" + " " * 40 + "end", "same", "same", "It's 3.14, isn't it? #tag"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_model())


def test_counts_and_ids_match_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id int, text string, n_tokens string")
    model = read_model()
    rows = (tokenized(with_token_counts(docs, model, limit=5), model)
            .withColumn("decoded", decoded("ids", model)).orderBy("doc_id").collect())
    for row, text in zip(rows, TEXTS, strict=True):
        ids = library.encode(text or "")
        assert (row.ids, row.n_tokens, row.over_limit) == (ids, len(ids), len(ids) > 5)
        assert row.decoded == library.decode(ids)
        assert row.n_bytes == len((text or "").encode())


def test_decoding_ids_of_no_valid_text(spark, library):
    rows = [[1, 259, 264, 2], [229, 148], [0, 264], []]
    found = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "n int, ids array<int>")
    texts = [r[0] for r in found.orderBy("n").select(decoded("ids", read_model())).collect()]
    assert texts == [library.decode(r) for r in rows]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert tokenized(with_token_counts(docs, read_model()), read_model()).count() == 0
