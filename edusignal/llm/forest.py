"""Connected components inside one task, as an array of labels."""

from __future__ import annotations

import numpy as np


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking nodes ``a`` with nodes ``b``; every label is the smallest node of
    its component, before and after."""
    parent = np.arange(len(labels))
    a, b = labels[a], labels[b]
    while True:
        apart = a != b
        if not apart.any():
            return parent[labels]
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up
        a, b = parent[a], parent[b]
