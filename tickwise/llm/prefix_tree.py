"""The tree of shared beginnings in a collection of conversations.

Conversations that begin with the same turns share a path from the root, so a
server that keeps what it has read needs to read each node once. Equal
conversations are first taken together as one sequence with a weight; then every
beginning of every sequence adds its weight to its node. Sequences that are no
other's beginning are the leaves.

Texts never move: a turn is known by two 64-bit hashes, and a beginning by the
combined hashes of its turns and their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["x", "y"]


def _beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth, the root included, with the node (``x, y``) and its parent."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("part"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).alias("part"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        zero.alias("a"), zero.alias("b"), zero.alias("words"))
    order = Window.partitionBy("conv_id").orderBy("part", F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.union(roots).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    along = Window.partitionBy("conv_id").orderBy("depth")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = placed.select("conv_id", "depth", "words", F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("x"),
                          F.bit_xor(F.xxhash64("depth", "b")).over(so_far).alias("y"))
    return nodes.withColumns({"parent_x": F.lag("x").over(along), "parent_y": F.lag("y").over(along),
                              "last": F.lead("depth").over(along).isNull()})


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], int, int]]:
    """Each node of a batch that is sorted by node, with the places where its rows start and end."""
    x, y = (batch.column(c).to_numpy() for c in NODE)
    starts = [0, *(np.flatnonzero((x[1:] != x[:-1]) | (y[1:] != y[:-1])) + 1).tolist(), len(x)]
    for a, b in zip(starts, starts[1:], strict=False):
        if b > a:
            yield (int(x[a]), int(y[a])), a, b


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        rows = [(*node, ids[a], ",".join(map(str, ids[a:b]))) for node, a, b in _runs(batch)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["x", "y", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, None
    for batch in batches:
        done = []
        parts = batch.column("ids").to_pylist()
        for node, a, b in _runs(batch):
            if node != current:
                done += [] if current is None else [(*current, state.hexdigest())]
                current, state = node, hashlib.sha256()
            else:
                state.update(b",")
            state.update(",".join(parts[a:b]).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["x", "y", "ends"])
    if current is not None:
        yield pa.record_batch({"x": pa.array([current[0]]), "y": pa.array([current[1]]),
                               "ends": pa.array([state.hexdigest()])})


def _digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids that end at each node.

    Many tasks write out the ids of one large node; the one that hashes them reads whole stretches of text.
    """
    ordered = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    joined = ordered.mapInArrow(_join_ids, "x long, y long, first long, ids string")
    return (joined.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(_hash_ids, "x long, y long, ends string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the root without a turn on.

    ``turns`` has ``conv_id`` (a long), ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id``, such as those without turns. Turns are ordered by
    ``turn``, null first. Turns that share a number stand in a fixed order of their
    contents, and repeated rows are turns of their own. A null role or text counts
    as empty; rows with a null ``conv_id`` belong to no conversation and are left
    out. Other columns are ignored. An empty table gives an empty result.

    Returns for each node:

    - ``conv_id``, the smallest that begins with it, ``depth`` and ``parent_conv_id``
      (null for the root);
    - ``n_convs`` that begin with it, its ``n_children``, and ``n_leaves`` below it or itself;
    - ``saved_tokens``: words that need not be read again if each node below it, and
      itself, is read once instead of once for each conversation;
    - ``ends_sha256`` of the ascending, comma-joined ids of conversations that end there.
    """
    rows = _beginnings(turns, conversations).checkpoint()
    ends = rows.where("last").select(*NODE, "conv_id")
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")).checkpoint()
    # From here on one conversation stands for all that equal it.
    weighted = rows.join(sequences.select("conv_id", "weight"), "conv_id")
    leaves = sequences.join(weighted.where("not last").select(*NODE).distinct(), NODE, "left_anti")
    weighted = weighted.join(leaves.select("conv_id", F.lit(1).cast("long").alias("leaf")), "conv_id", "left").checkpoint()
    nodes = weighted.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_x").alias("parent_x"),
        F.min("parent_y").alias("parent_y"), F.sum("weight").alias("n_convs"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves")).checkpoint()

    # A node's own words are taken off once, on the path of the conversation that names it.
    named = nodes.select("conv_id", "depth", F.lit(1).alias("own"))
    spare = (F.col("weight") - F.coalesce("own", F.lit(0))) * F.col("words")
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    saved = weighted.join(named, ["conv_id", "depth"], "left").select(*NODE, F.sum(spare).over(below).alias("spare"))
    saved = saved.groupBy(*NODE).agg(F.sum("spare").alias("saved_tokens"))

    children = nodes.where("depth > 0").groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"),
                           F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(saved, NODE).join(children, NODE, "left").join(_digest_ends(ends), NODE, "left")
             .join(parents, ["parent_x", "parent_y"], "left"))
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
