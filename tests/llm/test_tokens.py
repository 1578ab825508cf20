"""Token ids and decoded texts, against the tokenizer library run on whole texts."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from sparkfold.llm.tokens import checked_tokenizer, decode_documents, document_tokens, encode_documents

# Texts made up for the test: control strings, unusual white space, marks that combine, long words.
ODD_TEXTS = [
    None, "", " \t\n", " ", "a    b", "Hello  WORLD, it's <|endoftext|>fine<|startoftext|>",
    "<|ENDOFTEXT|> <| endoftext |>", "x\x1cy\x85z\x0bw", "é ́e 한", "İSTANBUL ΣΑΣ ½²",
    "\U0001F642‍↔️", "ab" * 30_000, "word " * 30_000, "same text", "same text", "\x00 nul"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizer(definition):
    return checked_tokenizer(definition)


def plain(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_odd_texts_equal_the_library(spark, definition, tokenizer, monkeypatch):
    monkeypatch.setattr("sparkfold.llm.tokens.CHUNK_BYTES", 100)
    monkeypatch.setattr("sparkfold.llm.tokens.BUCKET_BYTES", 50_000)
    monkeypatch.setattr("sparkfold.llm.tokens.WORDS_AT_ONCE", 2)
    monkeypatch.setattr("sparkfold.llm.tokens.DOCUMENTS_AT_ONCE", 3)
    monkeypatch.setattr("sparkfold.llm.tokens.WORDS_PER_ROW", 3)
    rows = [(i, text, "extra", 1) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, chunk int")
    encoded = decode_documents(encode_documents(docs, definition), definition)
    got = {r.doc_id: (r.ids, r.decoded) for r in encoded.collect()}
    assert got == {i: plain(tokenizer, text) for i, text in enumerate(ODD_TEXTS)}


def test_no_documents(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs, definition).count() == 0


def test_decoding_joins_pieces_by_place(spark, definition):
    rows = spark.createDataFrame([(1, [3306, 49407, 1002, 3306]), (2, []), (3, None), (4, [3306, 10 ** 6, -1])],
                                 "name int, ids array<int>")
    assert {r.name: r.decoded for r in decode_documents(rows, definition).collect()} == {
        1: "hello</w> <|endoftext|> world</w> hello</w>", 2: "", 3: "", 4: "hello</w>"}


def test_documents_in_another_order_fail(spark, definition):
    new_each_time = F.udf(lambda: os.urandom(8).hex()).asNondeterministic()
    shuffled = spark.range(50).select(F.col("id").alias("doc_id"), new_each_time().alias("text"))
    with pytest.raises(Exception, match="another order"):
        encode_documents(shuffled, definition).collect()


def test_tokenizers_that_keep_white_space_are_turned_away():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="word by word"):
            checked_tokenizer(file.read())


def test_documents_of_a_table(spark, sf_dir, tokenizer):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = document_tokens(spark, sf_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        ids, text = plain(tokenizer, texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
