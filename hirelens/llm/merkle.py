"""A Merkle manifest of a document table: one digest vouches for every row.

Rows are the leaves of one tree per source, and the roots of these trees are the leaves
of one more tree.  A node is the digest of up to ``ARITY`` neighbours.  Changing a row
makes a new version of the tree that shares every node with the old one except the
changed leaf and its ancestors, which are copied.

Trees are worked on in aligned blocks: a block holds ``BLOCK`` nodes of one level with all
that stands above them up to their common ancestor.  The ancestors of all blocks are again
nodes in blocks, and so on, so no task holds more than one block at a time, however large
a source is, and every version is continued upwards by the task of its own block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.llm import ragged

ARITY = 3
BLOCK_LEVELS = 5
BLOCK = ARITY**BLOCK_LEVELS

SIDES = ("before", "after")

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(nodes: list[str]) -> str:
    """SHA-256 of hexadecimal digests written one after the other."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


class Block:
    """Up to BLOCK neighbouring nodes and their ancestors inside the block.

    A block that holds its tree's whole level grows to the tree's root, any other one by
    BLOCK_LEVELS levels.  The nodes are never changed: ``version`` returns copies.
    """

    def __init__(self, nodes: list[str], whole: bool):
        self.levels = [nodes]
        while len(self.levels[-1]) > 1 if whole else len(self.levels) <= BLOCK_LEVELS:
            below = self.levels[-1]
            self.levels.append([digest(below[i : i + ARITY]) for i in range(0, len(below), ARITY)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, at: int) -> Iterator[dict[str, list[str]]]:
        """For each level, the nodes before and after the ancestor of node ``at`` that share its parent."""
        for level in self.levels[:-1]:
            first = at - at % ARITY
            yield {"before": level[first:at], "after": level[at + 1 : first + ARITY]}
            at //= ARITY


def version(leaf: str, siblings: list[dict[str, list[str]]]) -> list[str]:
    """The nodes that a tree with this leaf has for itself, from the leaf to its root."""
    copies = [leaf]
    for step in siblings:
        copies.append(digest([*step["before"], copies[-1], *step["after"]]))
    return copies


def leaf(columns: dict[str, Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, or ``-`` if it is null."""
    texts = [c.cast("string") for c in columns.values()]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``pos``, their place in their tree from 0, and ``size``, the number of rows in it.

    Rows are dealt into ranges, so a tree of any size is numbered by many tasks: each
    range counts its own rows, and only these counts are summed up.
    """
    at = F.monotonically_increasing_id()
    ranges = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("at", at)
    ranges = stored(ranges.withColumn("range", F.shiftright("at", 33)), "merkle-order")
    counts = ranges.groupBy(F.col(tree).alias("of"), F.col("range").alias("in")).agg(
        F.min("at").alias("first"), F.count("*").alias("n")
    )
    earlier = Window.partitionBy("of").orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *("of", "in", "first"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"),
        F.sum("n").over(Window.partitionBy("of")).alias("size"),
    )
    same = F.col(tree).eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))
    return ranges.join(counts, same).select(
        *rows.columns, (F.col("at") - F.col("first") + F.col("earlier")).alias("pos"), "size"
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, size, nodes): the nodes of each block in order, for rows (tree, pos, size, node, ...)."""
    members = F.struct("pos", *[c for c in nodes.columns if c not in ("tree", "pos", "size")])
    return nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(members)).alias("nodes")
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[dict, Block]]:
    """Each row of a batch of blocks, with its block."""
    for i in range(len(batch)):
        row = batch.slice(i, 1).to_pylist()[0]
        yield row, Block([x["node"] for x in row["nodes"]], row["size"] <= BLOCK)


def _tops(blocks: DataFrame) -> DataFrame:
    """The common ancestor of each block as a node of the level above: (tree, pos, size, node)."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tops = pa.array([block.top for _, block in _rows(batch)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], tops], ["tree", "pos", "size", "node"])

    kind = dict(blocks.dtypes)["tree"]
    tops = ragged.map_texts(blocks, f"tree {kind}, pos long, size long, node string", work)
    return stored(tops.withColumn("size", F.ceil(F.col("size") / BLOCK)), "merkle-nodes")


def _joined(blocks: DataFrame, ancestry: DataFrame) -> DataFrame:
    """``blocks`` with what :func:`_ancestry` found for each."""
    same = blocks["tree"].eqNullSafe(ancestry["tree"]) & (blocks["block"] == ancestry["block"])
    return blocks.join(ancestry, same).select(blocks["*"], "subroot", "root", "above")


def _paths(blocks: DataFrame, ancestry: DataFrame) -> DataFrame:
    """(tree, block, subroot, root, above) for each node of ``blocks``, seen as a block of the level below."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, block in _rows(batch):
            own = {name: row[name] for name in ("tree", "subroot", "root")}
            nodes = [
                own | {"block": x["pos"], "above": [*block.siblings(at), *row["above"]]}
                for at, x in enumerate(row["nodes"])
            ]
            yield pa.RecordBatch.from_pylist(nodes, schema)

    joined = _joined(blocks, ancestry)
    kinds = ("tree", "block", "subroot", "root", "above")
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("subroot", pa.string()), ("root", pa.string())])
    schema = schema.append(pa.field("above", pa.list_(pa.struct([(x, pa.list_(pa.string())) for x in SIDES]))))
    types = dict(joined.withColumn("block", F.lit(0).cast("long")).dtypes)
    return ragged.map_texts(joined, ", ".join(f"{name} {types[name]}" for name in kinds), work)


def _ancestry(blocks: DataFrame, joins_sources: bool = False) -> DataFrame:
    """What stands above each block: (tree, block, subroot, root, above).

    ``above`` holds the siblings of the block's ancestors up to the last root, and
    ``subroot`` the root of the block's own source.  ``joins_sources`` marks blocks of
    the tree whose leaves are the sources' roots.
    """
    tops = _tops(blocks)
    if (tops.agg(F.max("size")).first()[0] or 0) > 1:
        upper = _blocks(tops)
        return _paths(upper, _ancestry(upper, joins_sources))
    last = F.array().cast(f"array<struct<{', '.join(f'{x}: array<string>' for x in SIDES)}>>")
    if joins_sources:
        root = F.col("node").alias("root")
        return tops.select("tree", F.col("pos").alias("block"), F.lit("").alias("subroot"), root, last.alias("above"))
    sources = tops.select(F.lit("").alias("all"), F.col("tree").alias("source"), "node")
    sources = stored(_numbered(sources, "all", "source"), "merkle-sources")
    upper = _blocks(sources.select(F.col("all").alias("tree"), "pos", "size", "node"))
    found = _paths(upper, _ancestry(upper, joins_sources=True)).withColumnRenamed("block", "pos")
    first = F.lit(0).cast("long")
    return sources.join(found, "pos").select(
        F.col("source").alias("tree"), first.alias("block"), F.col("node").alias("subroot"), "root", "above"
    )


def manifest(docs: DataFrame, later: dict[str, Column] | None = None, id_col: str = "doc_id") -> DataFrame:
    """The tree over all rows of a documents table, and the version that each row's later content makes.

    ``later`` gives columns whose content may have changed since; without it every
    version equals the old tree.  Returns, one row per document: (source, id, leaf,
    subroot, root, siblings, copies).  ``siblings`` are the digests that lead from the
    leaf to the root, and ``copies`` the nodes that the version has for itself, from the
    changed leaf to its root: the row is unchanged if the last copy equals ``root``.

    Leaves stand in the order of source (null first) and id.  Nulls are content of their
    own, rows of equal id stand in the order of their digests, and no rows give no rows.
    """
    now = {c: F.col(c) for c in (id_col, *COLUMNS[1:])}
    digests = leaf(now).alias("node"), leaf(now | (later or {})).alias("later")
    leaves = stored(docs.select(F.col("source").alias("tree"), F.col(id_col).alias("id"), *digests), "merkle-leaves")
    blocks = stored(_blocks(_numbered(leaves, "tree", "id", "node", "later")), "merkle-blocks")
    joined = _joined(blocks, _ancestry(blocks))
    names = ["source", "id", "leaf", "subroot", "root", "siblings", "copies"]

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        id_type = batch.schema.field("nodes").type.value_type.field("id").type
        texts = pa.list_(pa.string())
        for row, block in _rows(batch):
            paths = [[*block.siblings(at), *row["above"]] for at in range(len(row["nodes"]))]
            columns = [
                pa.array([row["tree"]] * len(paths), pa.string()),
                pa.array([x["id"] for x in row["nodes"]], id_type),
                pa.array([x["node"] for x in row["nodes"]]),
                pa.array([row["subroot"]] * len(paths)),
                pa.array([row["root"]] * len(paths)),
                pa.array([[x for step in path for side in SIDES for x in step[side]] for path in paths], texts),
                pa.array([version(x["later"], path) for x, path in zip(row["nodes"], paths)], texts),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = (
        f"source string, id {dict(docs.dtypes)[id_col]}, leaf string, subroot string, root string, "
        "siblings array<string>, copies array<string>"
    )
    return ragged.map_texts(joined, schema, work).withColumnRenamed("id", id_col)


def proofs(docs: DataFrame) -> DataFrame:
    """Check every second document with its line breaks removed, the others as they are, against the manifest.

    (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): ``folded_root`` is
    what the checked content and the old siblings lead to.
    """
    damaged = F.when(ragged.id_bucket("doc_id", 2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return manifest(docs, {"text": damaged}).select(
        *("doc_id", "leaf", "subroot", "root"),
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        F.element_at("copies", -1).alias("folded_root"),
        (F.element_at("copies", -1) == F.col("root")).alias("verified"),
    )
