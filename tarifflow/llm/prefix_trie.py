"""The trie of conversation prefixes: what conversations share, and what caching it would save.

Turns are laid out in blocks of :data:`BLOCK` positional columns, one row per conversation and block, and
one ROLLUP over these columns aggregates the prefixes of all lengths together. A later block is grouped by
the node that the block before it ended in. Nodes are named by the sum of their turns' hashes, each taken
with its position, so that a parent's name is its child's less one hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.skew import join_groups
from tarifflow.llm.storage import stored
from tarifflow.operators.ordered import row_positions, running_sums

BLOCK = 8
STEPS = [f"t{i}" for i in range(1, BLOCK + 1)]
WORDS = [f"w{i}" for i in range(1, BLOCK + 1)]
NODE = ["depth", "node"]
# Conversations whose ids are written into one string, at most.
ID_RANGE = 4096


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its ``position`` from 1 in its conversation, ordered by turn (null first), role and text.

    Null roles and texts are empty, repeated rows are turns of their own, and rows without a ``conv_id`` are
    left out.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").isNotNull().cast("int").alias("has_turn"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["has_turn", "turn", "role", "text"]
    return row_positions(rows, order, ["conv_id"]).select("conv_id", "position", "role", "text")


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and block: turn hashes, word counts, and the node it starts from."""
    name = F.sha2(F.concat_ws(":", "position", F.length("role"), "role", "text"), 256)
    half = [F.conv(F.substring(name, at, 12), 16, 10).cast("decimal(38,0)") for at in (1, 13)]
    steps = turns.select("conv_id", (F.col("position") - 1).alias("at"), (half[0] * (1 << 48) + half[1]).alias("step"),
                         F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long")).dropna(), allowMissingColumns=True)
    slot, zero = F.col("at") % BLOCK, F.lit(0).cast("decimal(38,0)")
    blocks = steps.groupBy("conv_id", F.coalesce(F.floor(F.col("at") / BLOCK), F.lit(0)).alias("block")).agg(
        F.count("at").alias("n"), F.coalesce(F.sum("step"), zero).alias("steps"),
        *(F.max(F.when(slot == i, F.col(value))).alias(column[i])
          for value, column in (("step", STEPS), ("words", WORDS)) for i in range(BLOCK)))
    summed = running_sums(stored(blocks, "turn-blocks"), ["block"], {"steps": "steps", "n": "n"}, ["conv_id"],
                          with_totals=True)
    return summed.select("conv_id", "block", F.col("total_n").alias("turns"), *STEPS, *WORDS,
                         (F.col("cum_steps") - F.col("steps")).alias("start"), F.col("total_steps").alias("end"))


def _by_prefix(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` over the conversations of every node, with the node, its parent and its last word count."""
    columns = ", ".join(STEPS)
    grouped = blocks.sparkSession.sql(
        f"SELECT block, start, {columns}, {BLOCK} - bit_count(grouping_id()) AS level, {aggregates}, "
        f"array({', '.join(f'max({w})' for w in WORDS)}) AS words "
        f"FROM {{blocks}} GROUP BY block, start, ROLLUP ({columns})", blocks=blocks)
    last, zero = F.get(F.array(*STEPS), F.col("level") - 1), F.lit(0).cast("decimal(38,0)")
    node = F.col("start") + sum((F.coalesce(t, zero) for t in STEPS), zero)
    # Past a conversation's last turn the columns are null; a later block's top is the node it starts from.
    return grouped.where(last.isNotNull() | (F.col("level") == 0) & (F.col("block") == 0)).select(
        (F.col("block") * BLOCK + F.col("level")).cast("long").alias("depth"), node.cast("decimal(38,0)").alias("node"),
        (node - F.coalesce(last, zero)).cast("decimal(38,0)").alias("parent"),
        F.coalesce(F.get("words", F.col("level") - 1), F.lit(0)).alias("words"),
        *grouped.drop("block", "start", "level", "words", *STEPS).columns)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of :func:`numbered_turns`, and the node that each conversation ends in.

    A node is a distinct sequence of first turns (role and text); its members are the conversations that
    start with it. Nodes have ``depth`` and ``node`` as their key, ``conv_id`` (the smallest member),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below it, or itself) and
    ``saved_tokens``: the words that need not be read again, (n_convs - 1) times those of the last turn,
    summed over the node and all below it. The second table has ``depth``, ``node`` and ``conv_id``.
    ``conversations`` names conversations that count even if they have no turns. Without any, there is no
    node.

    Sums over subtrees need no walk down the tree: each node's words are credited to its smallest member.
    A subtree then holds the credits of its members, less those the smallest one has above the subtree.
    """
    blocks = stored(_blocks(turns, conversations), "prefix-blocks")
    nodes = stored(_by_prefix(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, max(turns) AS longest")
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "prefixes")
    credits = nodes.groupBy("conv_id").agg(F.sum("saved").alias("credit"),
                                           F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    sized = blocks.groupBy("conv_id").agg(F.count("*").alias("rows")).join(credits, "conv_id")
    below = _by_prefix(join_groups(blocks, sized, ["conv_id"], "rows"),
                       "coalesce(sum(credit), 0) AS credit, coalesce(sum(leaf), 0) AS n_leaves")
    above = running_sums(nodes, ["depth"], {"saved": "saved"}, ["conv_id"])
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    whole = stored(above.join(below.select(*NODE, "credit", "n_leaves"), NODE).join(children, NODE, "left").select(
        *NODE, "parent", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("credit") - F.col("cum_saved") + F.col("saved")).alias("saved_tokens")), "prefix-nodes")
    parents = whole.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"),
                                                   F.col("conv_id").alias("parent_conv_id"), "n_children")
    out = join_groups(whole.withColumnRenamed("n_children", "children"), parents, ["depth", "parent"], "n_children")
    return (out.select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves",
                       "saved_tokens"),
            blocks.where("block = 0").select(F.col("turns").alias("depth"), F.col("end").alias("node"), "conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end in it, in order, joined by commas.

    Ids of a range are joined first, so that a node in which most conversations end is a short stream of
    strings for the task that digests it.
    """
    order = [*NODE, "part"]
    parts = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    schema = pa.schema([("depth", pa.int64()), ("node", pa.decimal128(38, 0)), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, sha256()
        for batch in batches:
            done = []
            for depth, node, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (depth, node) == current:
                    state.update(b",")
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (depth, node), sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*current, state.hexdigest()), schema)],
                                             schema=schema)

    return (parts.repartition(*NODE).sortWithinPartitions(*order).select(*NODE, "ids")
            .mapInArrow(digest, "depth long, node decimal(38,0), ends_sha256 string"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of :func:`prefix_trie`, each with a digest of the conversations that end in it."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(end_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
