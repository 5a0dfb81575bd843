from __future__ import annotations

import re

from hirelens.llm import licenses

from conftest import sf_dir

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def exact(text):
    """The exact phrases of a text by brute force: (n_words, n_base, first_word, last_word, base_labels)."""
    words = WORDS.findall((text or "").translate(LOWER))
    places = [
        (i, label)
        for label, texts in licenses.PHRASES.items()
        for phrase in texts
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def check(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = licenses.scanned(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == exact(texts[r.doc_id]), texts[r.doc_id]
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    return {r.doc_id: r for r in found}


def test_exact_phrases_equal_brute_force(spark, odd_documents, documents):
    check(odd_documents)
    check(spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet"))
    check(
        documents(
            [
                "CC BY",
                "cc-by cc by, CC  BY",
                "all rights reserved all rights reserved",
                "General\tPublic.License",
                "GENERAL PUBLİC LICENSE",
                "cc by" * 3,
                "ALL RIGHTS",
                "K cc by",
                "all all rights reserved reserved",
            ]
        )
    )


def test_notices_may_differ_a_little(documents):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [
        mit,
        mit.replace("hereby ", ""),
        mit.replace("obtaining a", "obtaining one single"),
        "permission is granted to a person",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0.",
    ]
    found = check(documents(texts))
    assert [found[i].labels for i in range(7)] == ["mit", "mit", "mit", "", "apache", "gnu-lgpl,gpl", "cc-by,cc-by-nc"]


def test_short_notices_may_miss_a_pair_but_not_the_name(documents):
    texts = {
        "Licensed under the Apache License 2.0": "apache",
        "released under the permissive MIT license": "mit",
        "licensed under the CC BY-SA 4.0 license": "cc-by,cc-by-sa",
        "Distributed under the Apache 2.0 license": "apache",
        "licensed under CC BY 4.0": "cc-by",
        "released under the new license": "",
        "under the terms of the GNU Lesser General Public License": "gnu-lgpl,gpl",
        "under the terms of the GNU General Public License": "gnu-gpl,gpl",
    }
    found = check(documents(list(texts)))
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())


def test_repeated_rows_and_no_rows(documents, no_documents):
    docs = documents(["all rights reserved"])
    assert [r.n_base for r in licenses.scanned(docs.unionByName(docs)).collect()] == [1, 1]
    assert licenses.scanned(no_documents).count() == 0
