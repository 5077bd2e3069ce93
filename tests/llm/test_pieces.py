"""Ids and texts equal those of the sentencepiece library, whatever the text."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightmart.llm.pieces import ID_TYPE, PieceCoder, decode_ids, default_model, encode_texts, encoded_documents

# texts made up for the tests, some deliberately odd
TEXTS = [None, "", " ", "   three  spaces ", "tab\tand\r\nlines\n\n", "</s><unk><0x41>", "a▁b", "ﬁ ① é 日本語 हिन्दी 😀\x00", "x" * 5000, " " * 100, "the same", "the same"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def test_random_texts_encode_as_in_the_library(library):
    rng, coder = random.Random(3), PieceCoder(default_model())
    pieces = [library.id_to_piece(rng.randrange(259, len(library))).replace("▁", " ") for _ in range(2000)]
    alphabets = ["  theino\n\t", "▁ aé日<s>.,", pieces]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(30))) for alphabet in alphabets for _ in range(700)]
    texts += ["".join(chr(rng.choice([rng.randrange(128), rng.randrange(0x7FF), rng.randrange(0xE000, 0x1FFFF)])) for _ in range(12)) for _ in range(700)]
    ids = [np.frombuffer(own, ID_TYPE).tolist() for own in coder.encode(texts)]
    assert ids == library.encode(texts)
    assert [coder.decode(own) for own in ids] == library.decode(ids)


def test_any_ids_decode_as_in_the_library(library):
    """Also bytes that make no character, and special tokens."""
    rng, coder = random.Random(4), PieceCoder(default_model())
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, len(library))]) for _ in range(rng.randrange(8))]
        assert coder.decode(ids) == library.decode(ids)


def test_tables_with_odd_texts(spark, library):
    rows = [(i if i else None, text, "other") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert found[i or None].ids == library.encode(text or "") and found[i or None].text == library.decode(library.encode(text or ""))
    assert decode_ids(encode_texts(docs.limit(0))).count() == 0


def test_documents_of_a_folder(spark, data_dir, library):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = encoded_documents(spark, folder).withColumn("n_tokens", F.col("n_tokens")).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def test_packed_ids_are_those_of_the_tokenizer(spark):
    """Special tokens within texts included, and white space that goes on too long for the pattern."""
    from tokenizers import Tokenizer

    from flightmart.llm.packing import END_ID, token_pieces
    from flightmart.llm.tokens import default_tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = [*TEXTS, "a<|endoftext|>b", "<|endoftext", " " * 1_000_000, "it's DON'T ½²_x 12٣"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in token_pieces(docs).orderBy("doc_id", "piece").collect():
        assert r.start == len(found.setdefault(r.doc_id, b"")) // 4
        found[r.doc_id] += r.ids
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in found.items()} == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID] for i, text in enumerate(texts)}
