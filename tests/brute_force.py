"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import defaultdict


def components(nodes, edges):
    """Return the connected components of a graph using breadth-first search."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    unvisited, result = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_nodes = unvisited.intersection(neighbours[node])
            unvisited -= new_nodes
            component.extend(new_nodes)
        result.add(frozenset(component))
    return result


def one_edit_apart(a, b):
    """Return whether the Levenshtein distance between two strings is exactly one."""
    shorter, longer = sorted((a, b), key=len)
    if a == b or len(longer) - len(shorter) > 1:
        return False
    prefix_length = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )
