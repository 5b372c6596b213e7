"""Brute-force reference implementations of the spatial and graph computations."""

from math import asin, cos, radians, sin, sqrt


def haversine_km(a, b):
    lon_term = (
        cos(radians(a[1])) * cos(radians(b[1])) * sin(radians(b[0] - a[0]) / 2) ** 2
    )
    return 2 * 6371 * asin(sqrt(min(1, sin(radians(b[1] - a[1]) / 2) ** 2 + lon_term)))


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def compute_shortest_path_costs(initial_costs, links, cost_fn, max_links):
    """Run Bellman-Ford over undirected links ``(a, b, ...)``.

    ``cost_fn(cost, link)`` returns the cumulative cost after traversing the link.
    """
    best_costs = dict(initial_costs)
    for _ in range(max_links):
        previous_costs = dict(best_costs)
        for link in links:
            for src, dst in (link[:2], link[1::-1]):
                if src in previous_costs:
                    cost = cost_fn(previous_costs[src], link)
                    best_costs[dst] = min(best_costs.get(dst, cost), cost)
    return best_costs
