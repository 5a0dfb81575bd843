from __future__ import annotations

import hashlib
import zlib

import pytest

from hirelens.llm import merkle

from conftest import sf_dir


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, text)]
    return sha("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def climb(nodes, at):
    """(root, siblings on the way, how to fold another leaf) of one small tree, level by level."""
    steps = []
    while len(nodes) > 1:
        first = at - at % 3
        steps.append((nodes[first:at], nodes[at + 1 : first + 3]))
        nodes, at = [sha(nodes[i : i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], steps


def expected(docs):
    by_source = {}
    for row in docs.collect():
        by_source.setdefault(row.source, []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r, r.text) for r in sorted(by_source[s], key=lambda r: r.doc_id)] for s in sources}
    subroots = [climb(leaves[s], 0)[0] for s in sources]
    for k, source in enumerate(sources):
        root, above = climb(subroots, k)
        for at, row in enumerate(sorted(by_source[source], key=lambda r: r.doc_id)):
            steps = climb(leaves[source], at)[1] + above
            damaged = row.text and row.text.replace("\n", "") if zlib.crc32(str(row.doc_id).encode()) % 2 == 0 else row.text
            folded = leaf(row, damaged)
            for before, after in steps:
                folded = sha([*before, folded, *after])
            proof = sha(x for before, after in steps for x in [*before, *after])
            yield (row.doc_id, leaves[source][at], subroots[k], root, proof, folded, folded == root)


def check(docs):
    found = merkle.proofs(docs).collect()
    assert sorted(map(tuple, found)) == sorted(expected(docs))
    return found


def test_proofs_equal_those_of_a_tree_built_row_by_row(spark, odd_documents):
    check(odd_documents)
    found = check(spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet"))
    assert {r.verified for r in found} == {True, False}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 243, 244, 729])
def test_trees_of_all_heights(spark, n):
    docs = spark.range(n).selectExpr("id * 7 doc_id", "'a\n' text", "null lang", "'one' source", "2L n_chars")
    check(docs)


def test_many_sources(spark):
    docs = spark.range(1500).selectExpr(
        "id doc_id", "'x' text", "'en' lang", "if(id % 400 = 3, null, concat('é', id % 400)) source", "1L n_chars"
    )
    check(docs)


def test_a_version_copies_only_the_way_to_the_root(spark):
    docs = spark.range(100).selectExpr("id doc_id", "'a\nb' text", "null lang", "'one' source", "3L n_chars")
    rows = merkle.manifest(docs).collect()
    assert all(len(r.copies) == 6 and r.copies[0] == r.leaf and r.copies[-1] == r.root for r in rows)


def test_repeated_ids_and_no_rows(spark, odd_documents, no_documents):
    assert merkle.proofs(no_documents).count() == 0
    twice = merkle.proofs(odd_documents.unionByName(odd_documents))
    assert twice.count() == 2 * odd_documents.count()
    assert twice.select("root").distinct().count() == 1
