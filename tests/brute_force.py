"""Brute-force reference implementations for jobs that are hard to express in SQL."""

import csv
import heapq
import io
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from decimal import Decimal

import pyarrow.parquet as pq

from freightmart.functions.cells import MISSING_TOKENS


def null_if_missing(value: str | None) -> str | None:
    return None if value in MISSING_TOKENS else value


def parse_number(value: str | None) -> Decimal | None:
    return (
        Decimal(value)
        if value and re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]{1,6})?", value)
        else None
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_feed_rows(data_dir: str) -> list[dict]:
    return [
        {name: null_if_missing(value) for name, value in row.items()}
        for row in read_table_rows(data_dir, "shipment_feed")
    ]


def parse_csv(content: str) -> tuple[list[str], list[dict]]:
    """Return the CSV header and the records as dicts. For duplicate column names, the first occurrence is used."""
    header, *records = list(
        filter(
            None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        )
    ) or [[]]
    padded = [record + [""] * len(header) for record in records]
    return header, [
        {name: record[header.index(name)] or None for name in header}
        for record in padded
    ]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    connected_components = []
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        connected_components.append(component)
    return connected_components


def all_shortest_paths(edge_weights: dict[tuple, int]) -> dict[tuple, tuple[int, int]]:
    """Return the minimum (distance, hops) for each connected pair by running Dijkstra's algorithm from every node."""
    adjacency = defaultdict(list)
    for (source, target), distance in edge_weights.items():
        adjacency[source].append((target, distance))
    shortest = {}
    for source in list(adjacency):
        queue = [(0, 0, source)]
        while queue:
            distance, hops, node = heapq.heappop(queue)
            if (source, node) not in shortest:
                shortest[source, node] = distance, hops
                for target, weight in adjacency[node]:
                    heapq.heappush(queue, (distance + weight, hops + 1, target))
        del shortest[source, source]
    return shortest


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
