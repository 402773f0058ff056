"""Reference implementation of connected components using depth-first search."""

from collections import defaultdict
from collections.abc import Iterable


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots
