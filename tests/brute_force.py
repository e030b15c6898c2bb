"""Brute-force reference implementations for testing the distributed graph and text algorithms."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from os.path import commonprefix


def is_within_one_edit(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between the two strings is at most one."""
    if abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def groups_of(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components, including nodes that appear only in ``edges``."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())
