"""Graph, text and approximate queries checked against brute-force Python versions."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions.text import normalize_key
from hirelens.operators import approx, curated, graph, network
from hirelens.operators import text as text_ops


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def components_by_min(uf, nodes):
    groups = defaultdict(list)
    for n in nodes:
        groups[uf.find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_long_chain(spark):
    n = 200
    edges = [(i, i + 1) for i in range(0, n, 1) if i % 50 != 49] + [(1000, 1001)]
    df = spark.createDataFrame(edges, "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(n + 1)] + [(5000,)], "node long")
    got = {r[0]: r[1] for r in graph.connected_components(df, nodes).collect()}
    uf = UnionFind()
    for a, b in edges:
        uf.union(a, b)
    for v in list(range(n + 1)) + [1000, 1001, 5000]:
        assert got[v] == uf.find(v), v


@pytest.fixture(scope="module")
def small(spark):
    return sf_dir("sf0.01")


def test_candidate_identity_clusters(spark, small):
    cands = spark.read.parquet(f"{small}/candidates.parquet")
    got = {r[0]: (r[1], r[2]) for r in network.candidate_identity_clusters(cands).collect()}
    uf = UnionFind()
    by_key = {}
    ids = []
    for cid, email, phone in cands.select("candidate_id", "email", "phone").collect():
        ids.append(cid)
        uf.find(cid)
        keys = []
        if email is not None and email.strip():
            keys.append(("e", email.strip().lower()))
        if phone is not None and phone.strip():
            keys.append(("p", phone.strip()))
        for k in keys:
            if k in by_key:
                uf.union(cid, by_key[k])
            else:
                by_key[k] = cid
    assert got == components_by_min(uf, ids)
    assert any(size > 1 for _, size in got.values())


def test_company_network_components(spark, small):
    work = spark.read.parquet(f"{small}/work_experience.parquet")
    got = {r[0]: (r[1], r[2]) for r in network.company_network_components(work).collect()}
    uf = UnionFind()
    first = {}
    companies = set()
    for cid, company in work.select("candidate_id", "company_name").distinct().collect():
        if cid is None or company is None or company == "":
            continue
        companies.add(company)
        uf.find(company)
        if cid in first:
            uf.union(company, first[cid])
        else:
            first[cid] = company
    assert got == components_by_min(uf, companies)


def numpy_pagerank(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


def test_pagerank_with_dangling_nodes(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "d", 1.0), ("e", "d", 3.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r[0]: r[1] for r in graph.pagerank(df).collect()}
    want = numpy_pagerank(edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_company_mobility_rank(spark):
    work = spark.read.parquet(f"{sf_dir('sf0.001')}/work_experience.parquet")
    got = {r[0]: r[1] for r in network.company_mobility_rank(work).collect()}
    jobs = {}
    for eid, cid, company, start in work.select(
        "experience_id", "candidate_id", "company_name", "start_date"
    ).collect():
        if cid is not None:
            jobs[eid] = (cid, start, company)
    per = defaultdict(list)
    for eid, (cid, start, company) in jobs.items():
        per[cid].append(((start is not None, start), eid, company))
    moves = Counter()
    for seq in per.values():
        seq.sort()
        for (_, _, a), (_, _, b) in zip(seq, seq[1:]):
            if a and b and a != b:
                moves[(a, b)] += 1
    want = numpy_pagerank([(a, b, float(w)) for (a, b), w in moves.items()])
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-8)


def trigram_set(key):
    return {key[i : i + 3] for i in range(len(key) - 2)}


def test_fuzzy_duplicate_names(spark):
    # Names made up for the test, including near copies, spacing and case variants.
    names = [
        "Maria Gonzalez", "maria  gonzalez", "Maria Gonzales", "María González", "Jon Smithson",
        "John Smithson", "Jonathan Smithson", "Li Wei", "Li  Wei", "Ab", None, "Chen Xiu Ying",
        "chen xiu ying",
    ]
    cands = spark.createDataFrame(
        [(i + 1, n, None, None, None, None, None, None, None) for i, n in enumerate(names)], schemas.CANDIDATES
    )
    real = spark.read.parquet(f"{sf_dir('sf0.001')}/candidates.parquet")
    for df in (cands, real):
        got = {(r[0], r[1]): r[2] for r in network.fuzzy_duplicate_names(df).collect()}
        keyed = [
            (cid, normalize_key(n))
            for cid, n in df.select("candidate_id", "full_name").collect()
            if n is not None and len(normalize_key(n)) >= 3
        ]
        want = {}
        for i, (a, ka) in enumerate(keyed):
            for b, kb in keyed[i + 1 :]:
                sa, sb = trigram_set(ka), trigram_set(kb)
                sim = len(sa & sb) / len(sa | sb)
                if sim >= 0.8:
                    want[(min(a, b), max(a, b))] = sim
        for pair, sim in got.items():
            assert pair in want and sim == pytest.approx(want[pair], abs=1e-12)
        assert len(got) >= 0.9 * len(want)


def test_names_with_equal_parts_are_hardly_compared(spark):
    # Made-up names: 1,600 people of 40 families, of whom only the last two are nearly alike.
    parts = ["".join(x) for x in itertools.product("bdgklmrt", "aeiou", "n")]
    names = [f"{first}{first[::-1]} {last}ovi{last}" for first in parts for last in parts]
    keys = spark.createDataFrame([(n,) for n in [*names, "benedikta kallenberg", "benedikta kallenberge"]], "name_key string")
    hashed = keys.withColumn("key_hash", F.xxhash64("name_key"))
    sets = {r.key_hash: trigram_set(r.name_key) for r in hashed.collect()}
    alike = [len(sets[r.ha] & sets[r.hb]) / len(sets[r.ha] | sets[r.hb]) for r in network.likely_pairs(hashed, 0.8).collect()]
    assert max(alike) >= 0.8
    assert len(alike) < 100


def python_terms(text):
    return [m.group(0).lower() for m in re.finditer(r"[^\W_]+", text)]


def test_description_terms_are_never_grouped_by_description(spark):
    rows_in = spark.createDataFrame([(1, "a b a"), (2, "b")], "experience_id long, description string")
    counts = text_ops.description_term_counts(rows_in)
    assert {tuple(r) for r in counts.collect()} == {("a", 2, 1), ("b", 2, 2)}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2 and "Aggregate [experience_id#" in plan and "Aggregate [term#" in plan


def test_description_term_counts(spark):
    # Descriptions made up for the test: accents, digits, underscores, punctuation and repeats.
    rows = [
        (1, 1, None, None, None, None, "Build APIs; build tests.\nbuild_ops 24/7 — café"),
        (1, 1, None, None, None, None, "Build APIs; build tests.\nbuild_ops 24/7 — café"),
        (2, 1, None, None, None, None, ""),
        (3, 2, None, None, None, None, None),
        (4, 2, None, None, None, None, "Ünïcode naïve CAFÉ 3d-printing x²"),
    ]
    built = spark.createDataFrame(rows, schemas.WORK_EXPERIENCE)
    real = spark.read.parquet(f"{sf_dir('sf0.001')}/work_experience.parquet")
    for df in (built, real):
        got = {r[0]: (r[1], r[2]) for r in text_ops.description_term_counts(df).collect()}
        occ, docs = Counter(), Counter()
        seen = set()
        for eid, desc in df.select("experience_id", "description").collect():
            if eid in seen or not desc:
                continue
            seen.add(eid)
            terms = python_terms(desc)
            occ.update(terms)
            docs.update(set(terms))
        assert got == {t: (occ[t], docs[t]) for t in occ}


def test_normalized_title_counts(spark, small):
    work = spark.read.parquet(f"{small}/work_experience.parquet")
    got = {r[0]: (r[1], r[2]) for r in text_ops.normalized_title_counts(work).collect()}
    jobs, spellings = Counter(), defaultdict(set)
    for eid, title in work.select("experience_id", "job_title").distinct().collect():
        if title is None:
            continue
        key = " ".join(unicodedata.normalize("NFKC", title).lower().split())
        if key:
            jobs[key] += 1
            spellings[key].add(title)
    assert got == {k: (jobs[k], len(spellings[k])) for k in jobs}


def test_approx_distinct_applicants(spark, small):
    apps = spark.read.parquet(f"{small}/applications.parquet")
    got = {r[0]: r[1] for r in approx.approx_distinct_applicants_per_role(apps).collect()}
    exact = {
        r[0]: r[1]
        for r in apps.groupBy("job_role").agg(F.count_distinct("candidate_id")).collect()
    }
    assert set(got) == set(exact)
    for role, n in exact.items():
        assert abs(got[role] - n) <= 0.05 * n, role


def test_approx_tenure_quantiles(spark, small):
    wef = curated.work_experience_final(spark.read.parquet(f"{small}/work_experience.parquet"), "2025-02-01")
    got = {r[0]: (r[1], r[2], r[3]) for r in approx.approx_tenure_quantiles_by_title(wef).collect()}
    values = defaultdict(list)
    for title, years in wef.select("job_title", "number_of_years").collect():
        if years is not None:
            values[title].append(years)
    assert set(got) == set(values)
    for title, vs in values.items():
        vs.sort()
        n, p50, p90 = got[title]
        assert n == len(vs)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, p50), (0.9, p90)):
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            assert lo - tol <= target <= hi + tol
        assert p50 <= p90


def test_pagerank_rounds_keep_ranks_off_the_driver(spark, monkeypatch):
    plans, write = [], graph.stored

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(graph, "stored", stored)
    moves = [("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("a", "d", 3.0)]
    edges = spark.createDataFrame(moves, "src string, dst string, weight double")
    ranks = {r[0]: r[1] for r in graph.pagerank(edges).collect()}
    assert sum(ranks.values()) == pytest.approx(1)
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)
