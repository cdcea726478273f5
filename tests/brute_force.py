"""Brute-force reference implementations used to compute expected test results."""

import re
from collections.abc import Hashable, Iterable
from fractions import Fraction

import pyarrow.parquet as pq

from tiergate.sources.schemas import SALE_FIELDS


def reason_of(sale: tuple) -> str | None:
    _, product_name, quantity, price, email, _ = sale
    if None in sale or product_name == "":
        return "Missing/Null Values"
    if quantity <= 0:
        return "Invalid Quantity"
    if price < 0:
        return "Invalid Price"
    return None if is_valid_email(email) else "Malformed Email"


def is_valid_email(email: str) -> bool:
    local_part, _, host = email.removesuffix("\n").partition("@")
    domain, _, tld = host.rpartition(".")
    parts = (
        re.sub("[._-]", "a", local_part),
        re.sub("[._-]", "a", domain),
        tld.replace("_", "a"),
    )
    return all(part.isalnum() for part in parts)


def load_audited_rows(data_dir: str, table_name: str = "raw_sales") -> list[dict]:
    """Load a table's rows, adding a ``sale`` field tuple and a rejection ``reason`` to each."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    for row in rows:
        row["sale"] = tuple(row[field] for field in SALE_FIELDS)
        row["reason"] = reason_of(row["sale"])
    return rows


def normalize_text(text: str) -> str:
    return text.rstrip(" ").lower()


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def clusters(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    cluster_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = cluster_by_node[src] | cluster_by_node[dst]
        cluster_by_node.update(dict.fromkeys(merged, merged))
    return cluster_by_node


def sigma_clip(values: list) -> tuple:
    """Iteratively clip at 3 sigma; return passes, inlier and outlier counts, inlier min and max."""
    inliers, passes = values, 0
    while True:
        mean = sum(map(Fraction, inliers)) / len(inliers)
        variance = sum((Fraction(value) - mean) ** 2 for value in inliers) / len(
            inliers
        )
        in_bounds = [
            value for value in inliers if (Fraction(value) - mean) ** 2 <= 9 * variance
        ]
        if len(in_bounds) == len(inliers):
            return (
                passes,
                len(inliers),
                len(values) - len(inliers),
                min(inliers),
                max(inliers),
            )
        inliers, passes = in_bounds, passes + 1
