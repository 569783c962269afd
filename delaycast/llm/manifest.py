"""A manifest of a dataset as a persistent hash tree, so that any changed document shows.

Each document is a leaf.  The leaves of a source, in the order of their ids,
make a tree in which up to 16 neighbours have one parent, and the roots of all
sources make the tree above them.  A changed leaf gives a new version of the
whole tree that copies only the nodes above that leaf and shares all others.

Nodes lie in aligned blocks of two levels.  Block by block the tree is built
upwards, one table per tier; downwards, each block learns what stands beside its
way to the root.  A version then copies the nodes inside its block and goes on
along that way, so versions never gather at the few nodes near the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.storage import stored

FANOUT, LEVELS = 16, 2
BLOCK = FANOUT ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars")
WAY = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value so that neighbours can't run into each other: its length in bytes and itself, or - for null."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def document_leaf(text: str) -> Column:
    """The leaf of a document with the text in the given column."""
    return digest(*[field(F.col(name)) for name in (*FIELDS, text)])


def _placed(nodes: DataFrame, order: list) -> DataFrame:
    """Number the nodes of each tree from 0 in the given order, and add the number of all as n.

    Rows are sorted over many tasks; a tree's place is the sum of its rows in earlier ones.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "sorted-nodes").withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * FANOUT + 1, FANOUT), ""), 256))


def _blocks(nodes: DataFrame, keep: tuple = ()) -> DataFrame:
    """Gather nodes (tree, n, place, node) in blocks and build the levels above them.

    A tree of n nodes has another level while more than one is left.
    """
    block = F.floor(F.col("place") / BLOCK)
    out = nodes.groupBy("tree", "n", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("place", "node", *keep))).alias("items"))
    out = out.withColumn("level_0", F.col("items.node"))
    for i in range(LEVELS):
        below = F.col(f"level_{i}")
        out = out.withColumn(f"level_{i + 1}", F.when(F.col("n") > FANOUT ** i, _parents(below)).otherwise(below))
    return stored(out, "tree-blocks")


def _climb(blocks: DataFrame) -> list[DataFrame]:
    """All tiers of blocks, from the given one up to that of the roots."""
    tiers = [blocks]
    while (tiers[-1].agg(F.max("n")).first()[0] or 0) > BLOCK:
        tiers.append(_blocks(_tops(tiers[-1])))
    return tiers


def _tops(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"), F.col(f"level_{LEVELS}")[0].alias("node"))


def _beside(place: Column) -> Column:
    """What stands left and right of the way from a place in its block to the block's top."""
    way = []
    for i in range(LEVELS):
        level, at = F.col(f"level_{i}"), F.floor(place % BLOCK / FANOUT ** i).cast("int")
        own = at % FANOUT
        sides = F.struct(F.array_join(F.slice(level, at - own + 1, own), "").alias("left"), F.array_join(F.slice(level, at + 2, FANOUT - 1 - own), "").alias("right"))
        way.append(F.when(F.col("n") > FANOUT ** i, F.array(sides)).otherwise(F.array().cast(WAY)))
    return F.concat(*way)


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The items of the lowest tier, each with its way to the root.

    ``above`` has the way of each tree's own root: tree, block (0), way, and columns to hand down.
    """
    handed = [c for c in above.columns if c not in ("tree", "block", "way")]
    for blocks in reversed(tiers):
        items = F.transform("items", lambda item: F.struct(item.alias("item"), _beside(item["place"]).alias("own")))
        rows = blocks.join(above, ["tree", "block"]).select("tree", *handed, "way", F.inline(items))
        above = rows.select("tree", *handed, F.col("item.place").alias("block"), "item", F.concat("own", "way").alias("way"))
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """Build the tree over documents and the version that each received document gives.

    ``leaves`` has doc_id, source, leaf and received (the leaf of the document as
    it arrived).  Returns, per row, doc_id, leaf, subroot (of its source), root,
    siblings (digests beside the way from leaf to root, level by level) and version:
    the nodes above the received leaf, the last being that version's root.
    Without a change these are the tree's own nodes.

    Sources stand in the order of their names, null first.  Null ids come first
    and rows with the same id in the order of their leaves; equal rows get a leaf each.
    """
    rows = leaves.select(field(F.col("source")).alias("tree"), "source", "doc_id", F.col("leaf").alias("node"), "received")
    rows = _placed(stored(rows, "leaves"), ["doc_id", "node", "received"])  # sorting reads them twice
    tiers = _climb(_blocks(rows, keep=("doc_id", "received", "source")))
    tops = _tops(tiers[-1])
    names = tiers[0].where("block = 0").select("tree", F.col("items")[0]["source"].alias("source"))
    sources = tops.join(names, "tree").select(F.lit("").alias("tree"), "source", F.col("tree").alias("below"), "node")

    upper = _climb(_blocks(_placed(sources, ["source"]), keep=("below",)))
    root = _tops(upper[-1]).select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(WAY).alias("way"), F.col("node").alias("root"))
    subroots = _descend(upper, root).select(
        F.col("item.below").alias("tree"), F.lit(0).cast("long").alias("block"), "way", "root", F.col("item.node").alias("subroot"))

    copied = F.aggregate(
        "way", F.array("item.received"),
        lambda nodes, side: F.concat(nodes, F.array(digest(side["left"], F.element_at(nodes, -1), side["right"]))))
    siblings = F.transform("way", lambda side: F.concat(side["left"], side["right"]))
    return _descend(tiers, stored(subroots, "subroots")).select(
        "item.doc_id", F.col("item.node").alias("leaf"), "subroot", "root", siblings.alias("siblings"), copied.alias("version"))


def document_manifest(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """``manifest`` of documents with doc_id, source, lang, n_chars and text, as recorded and as received.

    Any of these may be null, which differs from empty.  Further columns don't matter.
    """
    return manifest(docs.select("doc_id", "source", document_leaf("text").alias("leaf"), document_leaf(received).alias("received")))
