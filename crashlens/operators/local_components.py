"""Per-task connected components step of :mod:`crashlens.operators.components`."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd


def local_roots(
    batches: Iterator[pd.DataFrame], seed: int, batches_per_chunk: int
) -> Iterator[pd.DataFrame]:
    """For each chunk of ``a``-``b`` edges, yield every ``node`` and its local component ``root``.

    The root is the first node in a pseudorandom order determined by ``seed``. This order is
    consistent across tasks and avoids worst-case behaviour caused by the node numbering.
    """
    while chunk := list(islice(batches, batches_per_chunk)):
        edges = pd.concat(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        order = np.argsort(pd.util.hash_array(nodes ^ seed))
        ranks = np.argsort(order)
        root_indices = _label_components(*np.split(ranks[endpoints], 2), len(nodes))
        yield pd.DataFrame({"node": nodes[order], "root": nodes[order][root_indices]})


def _label_components(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label nodes with their component's lowest 0-based index, by hooking and pointer jumping."""
    labels = np.arange(node_count)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
