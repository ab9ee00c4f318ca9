import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from matchframe.llm.pieces import PieceTable, encode_texts, round_trip_digests

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no model file")

ODD = ["", " ", "  ", "   a", "a ", "\n", "\n\n a\n", " \n ", "▁", "a▁b", "<s>", "</s> <unk> <0x0A>", "\x00\x01",
       "日本語のテキスト 梦벨", "👩‍👩‍👧 emoji🙂", "ſtraße ÉÈ", " " * 40 + "x" + " " * 17, "a" * 300, "\t\r\n x", "The  the   THE",
       "1234567890 3.14", "é", "�", " nbsp"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def samples():
    # Random strings, made up for the test.
    r = random.Random(3)
    parts = ["the", "tion", "ing", " ", "  ", "é", "ß", "\n", ".", ",", "er", "qu", "Ñ", "wh", "x", "z", "1", "-", "th", "s"]
    return ODD + ["".join(r.choices(parts, k=r.randint(1, 60))) for _ in range(3000)] + [
        "".join(chr(r.choice([r.randint(32, 126), r.randint(160, 1400), r.randint(0x3040, 0x9FFF)])) for _ in range(30))
        for _ in range(500)]


def test_ids_and_text_match_the_library(library):
    table = PieceTable(MODEL)
    for text in samples():
        ids = library.encode(text, add_bos=True, add_eos=True)
        mine = table.encode(text)
        assert np.frombuffer(mine, "<u4").tolist() == ids, repr(text)
        assert table.decode(mine) == library.decode(ids), repr(text)


def test_digests_of_a_table(spark, library):
    texts = [None, *ODD]
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    got = {r.doc_id: r for r in round_trip_digests(docs, MODEL).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        row = got[i or None]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert encode_texts(docs.limit(0), MODEL).count() == 0
    assert len(encode_texts(docs.where("doc_id = 1"), MODEL).first().ids) == 8
