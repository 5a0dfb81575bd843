from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from hirelens.llm import bpe

from conftest import sf_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    with open(ranks, "rb") as f:
        own = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own, special_tokens={})


def test_ids_equal_tiktoken_and_decode_to_the_text(odd_documents, documents, ranks, reference):
    random.seed(5)
    signs = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "a", "é", "1", "٣", "!", "　", "\xa0", "\x85", "😀", "日本", "ſ", "²"]
    texts = ["".join(random.choices(signs, k=random.randint(0, 12))) for _ in range(3000)]
    for docs in (odd_documents, documents([*texts, "a" * 3000, " " * 700, "=-" * 400, "y" * 257])):
        found = bpe.decoded(bpe.encoded(docs, ranks), ranks).collect()
        assert len(found) == docs.count()
        for row in found:
            assert list(row.token_ids) == reference.encode_ordinary(row.text or "")
            assert row.decoded == (row.text or "")


def test_digests_of_real_documents(spark, ranks, reference):
    docs = spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = bpe.digests(docs, ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = reference.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_no_documents(no_documents, ranks):
    assert bpe.digests(no_documents, ranks).count() == 0
    assert bpe.encoded(no_documents, ranks).count() == 0


def test_ranks_must_cover_every_byte():
    with pytest.raises(ValueError):
        bpe.Vocabulary(base64.b64encode(b"a") + b" 0\n")
