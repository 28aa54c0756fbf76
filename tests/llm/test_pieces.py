"""Piece encoding against the vocabulary's own encoder, and exact round trips."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tillsight.llm.pieces import MODEL_FILE, PieceCodec, decode_pieces, encode_and_verify, encode_texts, load_codec

ODD = ["", " ", "  a", "a  b\nc ", " " * 45 + "z", "x" * 40 + " " * 70, "日本語 テスト", "\t\tx  y   ", "a" * 400, "Привет,  мир!", "\U0001F600 hi", "\0 \r\n", "é é"]


@pytest.fixture(scope="module")
def codec():
    return load_codec()


def test_equals_the_vocabularys_encoder(codec):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("abcdeéR thing \n.,'01", k=rng.randint(1, 50))) for _ in range(3000)]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    got = [np.frombuffer(x, np.int32) for x in codec.encode(texts)]
    assert [x.tolist() for x in got] == model.encode(texts)
    assert [codec.decode(x) for x in got] == texts


def test_small_vocabulary():
    pieces = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), "ab", "▁ab", "abc", "▁", "a", "b", "c"]
    codec = PieceCodec(pieces, [0.0] * 257 + [-1.0, -2.0, -3.0, -4.0, -5.0, -6.0, -7.0], list(range(1, 257)), {0})
    ids = np.frombuffer(codec.encode(["abc b?"])[0], np.int32)
    assert [pieces[i] for i in ids] == ["▁ab", "c", "▁", "b", "<0x3F>"]


def test_tables_round_trip(spark, codec):
    rows = [(i, t, 1) for i, t in enumerate([*ODD, None, "mark ▁ inside▁", "long text " * 20_000, "same", "same"])] + [(None, "no id", 2)]
    out = encode_and_verify(spark.createDataFrame(rows, "doc_id long, text string, pieces int"), codec).collect()
    assert len(out) == len(rows) and all(r.restored for r in out)
    assert {r.doc_id: r.pieces for r in out}[len(ODD)] is None
    assert encode_and_verify(spark.createDataFrame([], "doc_id long, text string"), codec).count() == 0


def test_encoding_and_decoding_apart(spark, codec):
    texts = [*ODD, None, "mark ▁ inside▁"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, id int")
    encoded = encode_texts(docs, codec)
    assert encoded.columns == ["text", "id", "pieces"]
    assert {r.id: r.decoded for r in decode_pieces(encoded.drop("text"), codec).collect()} == dict(enumerate(texts))
