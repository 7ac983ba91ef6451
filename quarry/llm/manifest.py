"""A Merkle manifest: one digest that vouches for a whole table, with a proof for every row.

Each row's digest is a leaf. Within a group the leaves stand in order, and every run of
``RUN`` digests is hashed into one of the next level, until one is left, the group's
subroot. The subroots are hashed into the root in the same way. A row's proof is the other
digests of each run on its way up: whoever has the row, its proof and the root can check
the row without the table.

Blocks of ``RUN ** LEVELS`` leaves are folded at once. A block keeps each of its levels as
one string of concatenated hexadecimal digests, so parents are hashes of substrings of fixed
width, and the siblings of a digest are the substrings beside it. The digests of the blocks
are the leaves of the next tier, which is folded alike, so no task ever holds more than one
block, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import global_position

RUN = 8
LEVELS = 3
BLOCK = RUN**LEVELS
WIDTH = 64
NO_SIBLINGS = "array<struct<left:binary,right:binary>>"


def digest(value: Column) -> Column:
    """SHA-256 of text or bytes in lower-case hexadecimal digits, as bytes."""
    return F.sha2(value, 256).cast("binary")


def record_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: each value's length in bytes, a colon and the value; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest gives together with the siblings of its proof."""
    return F.aggregate(siblings, leaf, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def _parents(level: Column, alone: Column) -> Column:
    """The next level of a block; null once a block without neighbours is down to one digest."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (RUN * WIDTH)).cast("int") - 1)
    hashed = F.transform(runs, lambda i: F.sha2(F.substring(level, i * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256))
    return F.when(~alone | (F.octet_length(level) > WIDTH), F.array_join(hashed, "").cast("binary"))


def _siblings(at: Column) -> Column:
    """The digests beside the one at place ``at`` of a block, for each of its levels."""
    def beside(depth: int) -> Column:
        level, node = F.col(f"level_{depth}"), F.floor(at / RUN**depth).cast("int")
        left = F.substring(level, (node - node % RUN) * WIDTH + 1, node % RUN * WIDTH)
        right = F.substring(level, (node + 1) * WIDTH + 1, (RUN - 1 - node % RUN) * WIDTH)
        return F.when(F.col(f"level_{depth + 1}").isNotNull(), F.struct(left.alias("left"), right.alias("right")))

    return F.filter(F.array(*map(beside, range(LEVELS))), lambda pair: pair.isNotNull())


def _fold(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Fold ``nodes`` (tree, at, node, rest) tier by tier until every tree has one digest.

    Returns the tables of blocks, lowest tier first, and the top of each tree (tree, tier, top).
    """
    spark, tiers, tops = nodes.sparkSession, [], []
    while True:
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(
            F.struct((F.col("at") % BLOCK).cast("int").alias("at"), "node", "rest"))).alias("members"))
        counts = nodes.groupBy("tree").agg((F.max("at") < BLOCK).alias("alone"))
        blocks = blocks.join(counts, "tree").withColumn(
            "level_0", F.unhex(F.array_join(F.transform("members", lambda m: F.hex(m["node"])), "")))
        for depth in range(LEVELS):
            blocks = blocks.withColumn(f"level_{depth + 1}", _parents(F.col(f"level_{depth}"), F.col("alone")))
        blocks = blocks.withColumn("top", F.coalesce(*(F.col(f"level_{d}") for d in range(LEVELS, -1, -1))))
        path = f"{folder}/tier-{len(tiers)}"
        blocks.write.parquet(path)
        stored = spark.read.schema(blocks.schema).parquet(path)
        tops.append(stored.filter("alone").select("tree", F.lit(len(tiers)).alias("tier"), "top"))
        tiers.append(stored)
        open_blocks = stored.filter("NOT alone")
        if open_blocks.isEmpty():
            break
        nodes = open_blocks.select("tree", F.col("block").alias("at"), F.col("top").alias("node"),
                                   F.lit(None).cast("int").alias("rest"))
    every = tops[0]
    for more in tops[1:]:
        every = every.union(more)
    return tiers, every


def _prove(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each leaf's columns ``rest``, with all siblings on its way up and what ``above`` says.

    ``above`` (tree, tier, path, known) gives the siblings beyond each tree's top and a
    struct to hand down.
    """
    inherited = None
    for number in range(len(tiers) - 1, -1, -1):
        starts = above.filter(F.col("tier") == number).select("tree", F.lit(0).cast("long").alias("block"), "path", "known")
        inherited = starts if inherited is None else inherited.unionByName(starts)
        members = F.transform("members", lambda m: F.struct(
            m["at"].alias("at"), m["node"].alias("node"), m["rest"].alias("rest"),
            F.concat(_siblings(m["at"]), F.col("path")).alias("path")))
        placed = tiers[number].join(inherited, ["tree", "block"]).select("tree", "block", "known", F.inline(members))
        if number:
            inherited = placed.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("block"), "path", "known")
    return placed


def prove_rows(leaves: DataFrame, folder: str, order: str, group: str) -> DataFrame:
    """Add subroot, root and siblings to ``leaves``, whose column ``leaf`` holds row digests.

    Within a ``group`` (null is one, the first) rows stand by the column ``order``, nulls
    first, equal ones by digest; groups stand by the bytes of their text. A group of one row has its leaf as subroot. Repeated
    rows are leaves of their own. No rows give an empty result. ``siblings`` lists, from the
    leaf up, the digests to the left and right in its run. ``folder`` is a new shared folder.
    """
    spark = leaves.sparkSession
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("key"),
        F.col("leaf").alias("node"), F.struct(*(F.col(c) for c in leaves.columns)).alias("rest"))
    rows.write.parquet(f"{folder}/leaves")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/leaves")
    placed = global_position(rows, [F.asc("key"), F.asc("node")], "place", group="tree")
    tiers, tops = _fold(placed.select("tree", (F.col("place") - 1).alias("at"), "node", "rest"), f"{folder}/groups")
    subroots = global_position(tops, [F.asc("tree")], "place").select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("at"), F.col("top").alias("node"),
        F.struct("tree", "tier").alias("rest"))
    upper, roots = _fold(subroots, f"{folder}/subroots")
    above = roots.select("tree", "tier", F.array().cast(NO_SIBLINGS).alias("path"), F.struct("top").alias("known"))
    known = _prove(upper, above).select(
        "rest.tree", "rest.tier", "path", F.struct(F.col("node").alias("subroot"), F.col("known.top").alias("root")).alias("known"))
    return _prove(tiers, known).select("rest.*", "known.*", F.col("path").alias("siblings"))


def audit_rows(docs: DataFrame, folder: str, fields: Sequence[str], received: dict[str, str],
               order: str = "doc_id", group: str = "lang") -> DataFrame:
    """Check rows as they were received against the manifest of the rows as they were sent.

    A row's digest covers ``fields``; ``received`` names the columns that hold the received
    values of some of them. Returns, per row, the column ``order``, the row's leaf, its
    group's subroot, the root, ``proof_sha256`` (the digest of all siblings of its proof),
    ``folded_root`` (the root that the received row gives with that proof) and whether it is
    the root. Digests are lower-case hexadecimal text. Other columns are ignored. See
    ``prove_rows`` for nulls, repeated rows and empty tables.
    """
    leaves = docs.select(
        F.col(order).alias("row_key"), F.col(group).alias("row_group"), record_digest([F.col(f) for f in fields]).alias("leaf"),
        record_digest([F.col(received.get(f, f)) for f in fields]).alias("received"))
    proven = prove_rows(leaves, folder, "row_key", "row_group")
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"]).cast("string")), "")
    return proven.select(
        F.col("row_key").alias(order), *(F.col(c).cast("string").alias(c) for c in ("leaf", "subroot", "root")),
        F.sha2(proof, 256).alias("proof_sha256"), folded(F.col("received"), F.col("siblings")).cast("string").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
