from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from hirelens.llm import pieces, ragged

from conftest import sf_dir


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_ids_and_texts_equal_the_library(odd_documents, documents, model_file, library):
    random.seed(4)
    signs = [" ", "  ", "\n", "a", "é", "日", "▁", "😀", "𓀀", "\t", "<s>", "<0x0A>", "12", "\x00", "ing", "=="]
    texts = ["".join(random.choices(signs, k=random.randint(0, 14))) for _ in range(3000)]
    long = ["a" * 3000, " " * 700, "=-" * 400, "日本𓀀" * 900]
    for docs in (odd_documents, documents([*texts, *long])):
        found = pieces.decoded(pieces.encoded(docs, model_file), model_file).collect()
        assert len(found) == docs.count()
        for row in found:
            ids = library.encode(row.text or "")
            assert row.piece_ids == ids
            assert row.decoded == library.decode(ids)


def test_any_two_pieces_side_by_side(model_file, library):
    model = pieces.PieceModel(model_file)
    random.seed(6)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = ["".join(random.choices(names, k=random.randint(1, 5))) for _ in range(20_000)]
    for rows, data, bounds in ragged.chunks(pieces.opened_by_blank(pa.array(texts))):
        ids, at = model.encode(data, bounds)
        for text, a, b in zip(texts[rows], at, at[1:]):
            assert ids[a:b].tolist() == library.encode(text), text


def test_decoding_any_ids(model_file, library):
    model = pieces.PieceModel(model_file)
    for ids in ([0, 300], [1, 400, 2], [259, 259], [200, 201, 72], [3 + 0xE6, 3 + 0x97, 3 + 0xA5, 28705], [28705], []):
        assert model.decode(ids) == library.decode(ids)


def test_decoding_many_rows_at_once(model_file, library):
    model = pieces.PieceModel(model_file)
    ids = [[9000], [1, 400, 2], None, [200, 201, 72], [], [28705, 300], [3 + 0xE6], [3 + 0x97, 3 + 0xA5], [1], [28705, 28705]]
    for start in range(len(ids)):
        found = model.decode_rows(pa.array(ids, pa.list_(pa.int32())).slice(start)).to_pylist()
        assert found == [library.decode(x or []) for x in ids[start:]]


def test_digests_of_real_documents(spark, model_file, library):
    docs = spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    found = pieces.digests(docs, model_file).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_no_documents(no_documents, model_file):
    assert pieces.digests(no_documents, model_file).count() == 0
