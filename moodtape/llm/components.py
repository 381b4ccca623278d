"""Connected components of arbitrarily large graphs, using partition-local contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape import settings
from moodtape.llm.hashing import mix64
from moodtape.llm.tasks import Batches, map_batches
from moodtape.operators.joins import join_lookup
from moodtape.storage.workspace import materialize

# Maximum number of edges that a task contracts at once.
EDGES_PER_TASK = settings.Setting("spark.moodtape.componentTaskLinks", 250_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one of its members.

    ``edges`` has two non-null bigint columns. In each iteration, every task merges the nodes
    connected by its local edges. A node shared by several tasks connects their components in the
    next, smaller graph. A high-degree node's edges may span any number of tasks; only one row per
    task is shuffled for it.
    """
    edges_per_task = EDGES_PER_TASK.get(edges.sparkSession)
    remaining_edges = materialize(edges.toDF("node", "component"))
    mappings = []
    while n_edges := remaining_edges.count():
        coalesced = remaining_edges.coalesce(math.ceil(n_edges / edges_per_task))
        merge_fn = partial(_merge_locally, len(mappings), edges_per_task)
        local_roots = map_batches(coalesced, merge_fn, "node bigint, root bigint")
        roots = materialize(
            local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        mapping = roots.withColumn("component", F.array_min("roots"))
        mappings.append(mapping.drop("roots"))
        root_edges = mapping.select(F.explode("roots").alias("node"), "component")
        remaining_edges = root_edges.filter("node != component")

    labels = mappings.pop() if mappings else remaining_edges
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        final_label = F.coalesce("final", "component").alias("component")
        labels = materialize(joined.select("node", final_label))
    return labels


def _merge_locally(step: int, task_links: int, batches: Batches) -> Batches:
    for endpoints in _batch_edges(batches, task_links):
        # Re-randomize root priorities in each iteration, so that even a path whose edges are all
        # in different tasks shrinks by a third.
        priorities = mix64(mix64(endpoints.ravel()) + step)
        _, first_indices, local_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        roots = _find_roots(len(nodes), *local_ids.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _batch_edges(batches: Batches, batch_size: int) -> Iterator[np.ndarray]:
    """Yield (2, n) endpoint arrays of ``batch_size`` edges each. The last may be smaller."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] >= batch_size:
            yield buffer[:, :batch_size]
            buffer = buffer[:, batch_size:]
    if buffer.size:
        yield buffer


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node, using hooking and pointer jumping."""
    parents = np.arange(n_nodes)
    while (left != right).any():
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        left, right = parents[left], parents[right]
    return parents
