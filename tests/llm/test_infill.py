from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from hirelens.llm import infill

from conftest import sf_dir


def expected(doc_id, text):
    """(lines, form, prefix characters, middle characters, output) worked out for one text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = infill.transformed(docs).withColumn("back", infill.restored()).collect()
    assert len(found) == docs.count()
    for row in found:
        assert tuple(row[1:6]) == expected(row.doc_id, texts[row.doc_id])
        assert row.back == (texts[row.doc_id] or "")
    return found


def test_cuts_equal_those_of_single_texts(spark, odd_documents, documents):
    check(odd_documents)
    random.seed(3)
    signs = ["\n", "\n", "é", "😀 ", "word ", "<", "<S", "P>", "\r", "<M>"]
    check(documents(["".join(random.choices(signs, k=random.randint(0, 12))) for _ in range(2000)]))
    found = check(spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet"))
    assert {r.form for r in found} >= {"psm", "spm"}


def test_digests_and_no_documents(odd_documents, no_documents):
    for row in infill.digests(odd_documents).join(odd_documents.select("doc_id", "text"), "doc_id").collect():
        assert row.restored_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert infill.digests(no_documents).count() == 0


def test_rate_leaves_the_rest_plain(documents):
    docs = documents(["one\ntwo\n"] * 2000)
    forms = [r.form for r in infill.transformed(docs, rate=30, suffix_first_rate=0).collect()]
    assert 0.25 < forms.count("psm") / 2000 < 0.35 and set(forms) == {"psm", "plain"}


@pytest.mark.parametrize("steps", [[1], [60], [1, 5000], [1] * 50 + [100_000], range(1, 400)])
def test_index_gives_every_offset(steps):
    offsets = np.cumsum(np.random.default_rng(1).choice(np.array(list(steps)), 20_000))
    index = infill.RankIndex(offsets)
    assert (index.at(np.arange(len(offsets))) == offsets).all()
    assert len(index.firsts) < len(offsets) / 2


def test_evenly_spaced_lines_take_one_segment():
    assert len(infill.RankIndex(np.arange(0, 10**7, 80)).firsts) == 1
