"""Record linkage and employer networks built on the graph operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.functions import cleaning, text
from hirelens.operators import graph, ordered
from hirelens.operators.curated import distinct_by_id


def duplicate_candidate_emails(candidates: DataFrame) -> DataFrame:
    """Email keys (trimmed, lower-cased) shared by two or more candidates, with their ids."""
    keyed = candidates.select(cleaning.email_key("email").alias("email_key"), "candidate_id").where(
        F.col("email_key").isNotNull()
    )
    return (
        keyed.groupBy("email_key")
        .agg(
            F.count_distinct("candidate_id").alias("n_candidates"),
            F.array_sort(F.collect_set("candidate_id")).alias("candidate_ids"),
        )
        .where(F.col("n_candidates") >= 2)
    )


def candidate_identity_clusters(candidates: DataFrame) -> DataFrame:
    """Cluster candidates linked, directly or through others, by a shared email or phone.

    Each shared key becomes a star of edges to its smallest candidate id, and
    connected components label every candidate with the smallest id of its
    cluster.
    """
    ids = candidates.select("candidate_id").distinct()
    keys = candidates.select(
        "candidate_id",
        F.concat(F.lit("e:"), cleaning.email_key("email")).alias("ek"),
        F.concat(F.lit("p:"), cleaning.phone_key("phone")).alias("pk"),
    )
    memberships = keys.select("candidate_id", F.col("ek").alias("key")).unionByName(
        keys.select("candidate_id", F.col("pk").alias("key"))
    ).where(F.col("key").isNotNull())
    edges = graph.star_edges(memberships, "key", "candidate_id")
    comps = graph.connected_components(
        edges, ids.select(F.col("candidate_id").alias("node"))
    )
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("candidate_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def company_jobs(work_experience: DataFrame) -> DataFrame:
    """Distinct jobs with a candidate and a non-blank company name."""
    return distinct_by_id(
        work_experience.select("experience_id", "candidate_id", "company_name")
    ).where(F.col("candidate_id").isNotNull() & ~cleaning.is_blank(F.col("company_name")))


def company_network_components(work_experience: DataFrame) -> DataFrame:
    """Groups of employers connected through people who worked at both.

    Each candidate links their employers in a star around their
    alphabetically first employer; components are labelled by their smallest
    company name (byte order of UTF-8, which is code-point order).
    """
    jobs = company_jobs(work_experience)
    edges = graph.star_edges(jobs, "candidate_id", "company_name")
    nodes = jobs.select(F.col("company_name").alias("node")).distinct()
    comps = graph.connected_components(edges, nodes)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("company_name"),
        F.col("component").alias("component_id"),
        "component_size",
    )


def career_moves(work_experience: DataFrame) -> DataFrame:
    """Moves between consecutive jobs of a candidate at two different named employers."""
    jobs = distinct_by_id(
        work_experience.select("experience_id", "candidate_id", "company_name", "start_date")
    ).where(F.col("candidate_id").isNotNull())
    pairs = ordered.previous_value(
        jobs,
        ["candidate_id"],
        "start_date",
        "experience_id",
        "company_name",
        "src",
    ).select("src", F.col("company_name").alias("dst"))
    return pairs.where(
        ~cleaning.is_blank(F.col("src")) & ~cleaning.is_blank(F.col("dst")) & (F.col("src") != F.col("dst"))
    )


def company_mobility_rank(work_experience: DataFrame) -> DataFrame:
    """PageRank of employers over job-to-job moves (damping 0.85)."""
    moves = career_moves(work_experience)
    edges = moves.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    ranks = graph.pagerank(edges)
    return ranks.select(F.col("node").alias("company_name"), F.col("rank"))


# Near-duplicate names -------------------------------------------------------------

#: Random orders of the trigrams; a similar pair is found if it agrees on the first few of some order.
SKETCHES = 24
#: (fewest, most trigrams of a key, trigrams compared).  The ranges overlap by more than a
#: similar pair can differ in size, so each pair shares a range.
SKETCH_SIZES = ((1, 10, 4), (9, 2**31 - 1, 6))


def name_keys(candidates: DataFrame) -> DataFrame:
    """Candidates with a normalised name key of at least three characters.

    The Python normaliser only sees distinct raw names.
    """
    names = candidates.select("full_name").where(F.col("full_name").isNotNull()).distinct()
    keyed = names.withColumn("name_key", text.normalized_text("full_name"))
    return (
        candidates.select("candidate_id", "full_name")
        .join(keyed, "full_name")
        .where(F.char_length("name_key") >= 3)
        .select("candidate_id", "name_key")
    )


def sketched_keys(keys: DataFrame, sketches: int = SKETCHES) -> DataFrame:
    """(key_hash, n_grams, parity, bucket): a row for each sketch of each name key.

    A sketch hashes the first few trigrams in one random order.  ``parity`` folds
    the trigram set into 64 bits: two keys differ there in at most as many bits as
    their sets differ in trigrams.
    """
    grams = F.transform(text.trigrams(F.col("name_key")), lambda g: F.xxhash64(g))
    hashed = keys.select("key_hash", grams.alias("grams"), F.size(grams).alias("n_grams"))
    lengths = F.array_compact(
        F.array(*[F.when(F.col("n_grams").between(fewest, most), length) for fewest, most, length in SKETCH_SIZES])
    )

    def flipped(bits, gram):
        place = F.pmod(gram, F.lit(64)).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))

    def sketches_of(order):
        ranked = F.sort_array(F.transform("grams", lambda g: F.xxhash64(g, order)))
        return F.transform(lengths, lambda n: F.xxhash64(F.slice(ranked, 1, n), order, n))

    buckets = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(sketches)), sketches_of))
    return hashed.select(
        "key_hash",
        "n_grams",
        F.aggregate("grams", F.lit(0).cast("long"), flipped).alias("parity"),
        F.explode(buckets).alias("bucket"),
    )


def likely_pairs(keys: DataFrame, threshold: float, sketches: int = SKETCHES) -> DataFrame:
    """(ha, hb): hashes of keys that share a sketch and can be similar by size and parity bits."""
    rows = stored(sketched_keys(keys, sketches), "name-sketches")
    a, b = rows.alias("a"), rows.alias("b")
    # Of n trigrams in all, similar sets differ in at most (1 - threshold) / (1 + threshold) * n.
    most = (F.col("a.n_grams") + F.col("b.n_grams")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return (
        a.join(
            b,
            (F.col("a.bucket") == F.col("b.bucket"))
            & (F.col("a.key_hash") < F.col("b.key_hash"))
            & (F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= most),
        )
        .select(F.col("a.key_hash").alias("ha"), F.col("b.key_hash").alias("hb"))
        .distinct()
    )


def fuzzy_duplicate_names(candidates: DataFrame, threshold: float = 0.8, sketches: int = SKETCHES) -> DataFrame:
    """Pairs of candidates whose name keys have trigram Jaccard similarity >= ``threshold``.

    Distinct keys that agree on a MinHash sketch are held against each other by size and
    parity bits, which rule out nearly all dissimilar pairs; the exact Jaccard index
    decides on the rest.  A pair at 0.8 is found with probability above 0.99.
    Candidates sharing one key are paired directly with similarity 1.
    """
    keyed = stored(name_keys(candidates), "name-keys")
    keys = keyed.select("name_key").distinct().withColumn("key_hash", F.xxhash64("name_key"))
    cand = likely_pairs(keys, threshold, sketches)
    ga, gb = text.trigrams(F.col("ka")), text.trigrams(F.col("kb"))
    scored = (
        cand.join(keys.select(F.col("key_hash").alias("ha"), F.col("name_key").alias("ka")), "ha")
        .join(keys.select(F.col("key_hash").alias("hb"), F.col("name_key").alias("kb")), "hb")
        .withColumn("common", F.size(F.array_intersect(ga, gb)))
        .withColumn("similarity", F.col("common") / (F.size(ga) + F.size(gb) - F.col("common")))
        .where(F.col("similarity") >= threshold)
        .select("ka", "kb", "similarity")
    )
    ia = keyed.select(F.col("name_key").alias("ka"), F.col("candidate_id").alias("ia"))
    ib = keyed.select(F.col("name_key").alias("kb"), F.col("candidate_id").alias("ib"))
    across = scored.join(ia, "ka").join(ib, "kb").select("ia", "ib", "similarity")
    same = (
        ia.join(ib, F.col("ka") == F.col("kb"))
        .where(F.col("ia") < F.col("ib"))
        .select("ia", "ib", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(same)
    return pairs.select(
        F.least("ia", "ib").alias("candidate_id_a"),
        F.greatest("ia", "ib").alias("candidate_id_b"),
        "similarity",
    )
