"""Brute-force reference implementations for logic that SQL cannot express."""

import heapq
import json
import math
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
import regex

CENT = Decimal("0.01")
REQUIRED = object()


class InvalidValueError(Exception):
    """Raised when a value is invalid for its column. The argument is the error code."""


def parse_strict_json(text):
    """Parse JSON with floats as decimals. Return None if the text is not strict JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def require(condition, error="bad_cast"):
    if not condition:
        raise InvalidValueError(error)


def text(max_length=math.inf):
    def convert(value):
        require(isinstance(value, str))
        require(len(value) <= max_length, "too_long")
        return value

    return convert


def integer(bits):
    def convert(value):
        require(type(value) is int)
        require(-(2 ** (bits - 1)) <= value < 2 ** (bits - 1), "overflow")
        return value

    return convert


def boolean(value):
    require(isinstance(value, bool))
    return value


def double(value):
    require(type(value) in (int, Decimal) and math.isfinite(value))
    return float(value)


def money(value):
    require(type(value) in (int, Decimal))
    require(Decimal(value).copy_abs() < Decimal("99999999.995"), "overflow")
    return Decimal(value).quantize(CENT, ROUND_HALF_UP) + 0


# Target table -> JSON key -> (converter, default for a missing key or REQUIRED).
KEYS = {
    "categories": {
        "name": (text(50), REQUIRED),
        "description": (text(), None),
        "active": (boolean, True),
    },
    "products": {
        "name": (text(100), REQUIRED),
        "category": (text(50), None),
        "price": (money, None),
        "stock": (integer(32), None),
        "description": (text(), None),
    },
    "shop_customers": {
        "name": (text(100), REQUIRED),
        "email": (text(100), None),
        "phone": (text(20), None),
        "address": (text(), None),
        "active": (boolean, True),
    },
    "street_nodes": {
        "id": (integer(64), REQUIRED),
        "lat": (double, REQUIRED),
        "lon": (double, REQUIRED),
        "kind": (text(50), "intersection"),
        "name": (text(200), None),
        "district": (text(100), None),
    },
    "street_edges": {
        "src": (integer(64), None),
        "dst": (integer(64), None),
        "distance_m": (double, None),
        "max_speed": (integer(32), 50),
        "street": (text(200), None),
        "road_type": (text(50), "street"),
        "minutes": (double, None),
    },
}
UNIQUE_KEYS = {"categories": "name", "shop_customers": "email", "street_nodes": "id"}


def parse_batches(shop, target):
    """Yield each distinct batch for ``target`` in order, with its parsed records (None if malformed)."""
    for batch in sorted(
        {row for row in shop.rows("insert_batches") if row.target == target}
    ):
        records = parse_strict_json(batch.payload)
        is_valid = isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        )
        yield batch, records if is_valid else None


def load_batches(shop, target):
    """Return the inserted rows as dicts and the ids of the rejected batches."""
    existing_rows = shop.rows(target)
    unique_key = UNIQUE_KEYS.get(target)
    seen_keys = (
        {getattr(row, unique_key) for row in existing_rows} - {None}
        if unique_key
        else set()
    )
    next_id = max((row.id for row in existing_rows), default=0) + 1
    node_ids = {None, *(node.id for node in shop.rows("street_nodes"))}

    def parse_record(record):
        row = {}
        for key, (convert, default) in KEYS[target].items():
            require(default is not REQUIRED or record.get(key) is not None)
            value = record.get(key, default)
            row[key] = None if value is None else convert(value)
        require({row.get("src"), row.get("dst")} <= node_ids)
        return row

    inserted_rows, rejected_ids = [], []
    for batch, records in parse_batches(shop, target):
        try:
            require(records is not None)
            rows = [parse_record(record) for record in records]
        except InvalidValueError:
            rejected_ids.append(batch.batch_id)
            continue
        for position, row in enumerate(rows, 1):
            if row.get(unique_key) not in seen_keys:
                seen_keys |= {row.get(unique_key)} - {None}
                timestamps = dict.fromkeys(
                    ["created_at", "updated_at", "registered_at"], batch.received_at
                )
                identifiers = {
                    "batch_id": batch.batch_id,
                    "position": position,
                    "id": next_id + len(inserted_rows),
                }
                inserted_rows.append(identifiers | timestamps | row)
    return inserted_rows, rejected_ids


def parse_sale_insert(insert):
    """Return the typed values and error codes of a sale insert, both keyed by column."""

    def parse_quantity(raw):
        require(re.fullmatch(r" *[+-]?[0-9]+ *", raw))
        return integer(32)(int(raw))

    def parse_amount(raw):
        require(re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", raw))
        return money(Decimal(raw))

    def parse_timestamp(raw):
        if raw.strip(" ") == "DEFAULT":
            return insert.received_at
        require(re.fullmatch(r" *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *", raw, re.ASCII))
        try:
            return datetime(*map(int, re.findall(r"\d+", raw)))
        except ValueError:
            raise InvalidValueError("bad_cast") from None

    values, errors = {}, {}
    for name, convert in zip(
        insert._fields[3:],
        (
            parse_quantity,
            parse_amount,
            parse_amount,
            parse_timestamp,
            text(100),
            text(100),
        ),
    ):
        try:
            values[name] = (
                None
                if getattr(insert, name) is None
                else convert(getattr(insert, name))
            )
        except InvalidValueError as exc:
            errors[name] = str(exc)
    return values, errors


def load_sales(shop):
    """Return the inserted sales as dicts and the ids of the rejected inserts."""
    product_ids = {None, *(product.id for product in shop.rows("products"))}
    next_id = max((sale.id for sale in shop.rows("shop_sales")), default=0) + 1
    inserted_rows, rejected_ids = [], []
    for insert in sorted(set(shop.rows("sale_inserts"))):
        values, errors = parse_sale_insert(insert)
        if errors or insert.quantity is None or insert.product_id not in product_ids:
            rejected_ids.append(insert.insert_id)
        else:
            inserted_rows.append(
                insert._asdict() | values | {"id": next_id + len(inserted_rows)}
            )
    return inserted_rows, rejected_ids


def parse_request(body):
    """Parse a request body into ``(status, category, stock)``."""
    request = parse_strict_json(body)
    if not isinstance(request, dict):
        return "malformed", None, None
    if "categoria" not in request:
        return "missing_category" if request else "empty", None, None
    category = request["categoria"]
    stock = request.get("stock", 10)
    if not isinstance(stock, int | Decimal):
        return "bad_stock", None, None
    return "ok", category if isinstance(category, str) else None, float(stock)


def expected_response(body):
    """Return the expected status, base price, stock factor, price, confidence and version."""
    status, category, stock = parse_request(body)
    if status != "ok":
        return status, None, None, None, None, None
    base_price = {"Electrónicos": 200, "Gaming": 150, "Accesorios": 50}.get(
        category, 100
    )
    stock_factor = max(Decimal("0.5"), 1 - Decimal(str(stock)) / 100)
    cents = (base_price * (1 + stock_factor) * 100).to_integral_value(ROUND_HALF_EVEN)
    return status, base_price, float(stock_factor), float(cents / 100), 0.85, "1.0.0"


def trigrams(text):
    padded = [
        f"  {word} " for word in regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower())
    ]
    return {
        word[start : start + 3] for word in padded for start in range(len(word) - 2)
    }


def similar_texts(left, right, threshold):
    """Join two id-to-text mappings on trigram Jaccard similarity, yielding ``(left id, right id, similarity)``."""
    inverted_index, right_ids, sizes = (
        defaultdict(list),
        list(right),
        np.zeros(len(right)),
    )
    for i, id in enumerate(right_ids):
        grams = trigrams(right[id])
        sizes[i] = len(grams)
        for gram in grams:
            inverted_index[gram].append(i)
    inverted_index = {
        gram: np.array(postings) for gram, postings in inverted_index.items()
    }
    for id, text in left.items():
        grams = trigrams(text)
        overlap = np.zeros(len(right_ids))
        for gram in grams & inverted_index.keys():
            overlap[inverted_index[gram]] += 1
        similarity = overlap / np.maximum(len(grams) + sizes - overlap, 1)
        yield from (
            (id, right_ids[i], float(similarity[i]))
            for i in np.flatnonzero(similarity >= threshold)
        )


def reachable(start, neighbours):
    visited, stack = {start}, [start]
    while stack:
        unvisited = neighbours[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def components(nodes, edges, directed=False):
    """Return ``(node, minimum node in its component, component size)``, using strong connectivity if directed."""
    successors = defaultdict(set)
    predecessors = defaultdict(set) if directed else successors
    for src, dst in edges:
        successors[src].add(dst)
        predecessors[dst].add(src)
    assignments = {}
    for node in sorted(nodes):
        if node not in assignments:
            members = (
                reachable(node, successors) & reachable(node, predecessors)
                if successors[node] and predecessors[node]
                else {node}
            )
            assignments |= {member: (member, node, len(members)) for member in members}
    return list(assignments.values())


def build_adjacency_list(edges):
    """Group ``(src, dst, cost)`` edges into a mapping from each source node to its ``(dst, cost)`` pairs."""
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    return adjacency


def dijkstra(sources, adjacency, max_cost=math.inf):
    costs = {}
    queue = sorted((0.0, source) for source in sources)
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in costs and cost <= max_cost:
            costs[node] = cost
            for neighbour, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, neighbour))
    return costs


def nearest_point(location, points, radius_m):
    """Return the id and distance of the nearest point within ``radius_m``, or ``(None, None)``.

    ``points`` is an array of ``id, lat, lon`` rows sorted by id.
    """
    sin_half_dlat, sin_half_dlon = np.sin(np.radians(points[:, 1:] - location).T / 2)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(location[0]))
        * np.cos(np.radians(points[:, 1]))
        * sin_half_dlon**2
    )
    distances_m = 2 * 6371009 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
    if not len(points) or distances_m.min() > radius_m:
        return None, None
    return int(points[distances_m.argmin(), 0]), float(distances_m.min())


def normalize_embeddings(rows):
    """Return the sorted ids and unit vectors of the rows with a valid embedding."""
    valid_rows = sorted(
        (row[0], row.embedding)
        for row in rows
        if len(row.embedding or ()) == 32
        and all(value is not None and math.isfinite(value) for value in row.embedding)
        and any(row.embedding)
    )
    matrix = np.array([embedding for _, embedding in valid_rows]).reshape(-1, 32)
    return np.array([id for id, _ in valid_rows], dtype=int), matrix / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )


def nearest_vectors(query, ids, vectors, k):
    """Return ``(rank, id, cosine similarity)`` for the ``k`` nearest unit vectors."""
    similarities = (vectors * query).sum(axis=1)
    top_k = np.argsort(-similarities, kind="stable")[:k]
    return [
        (rank, int(ids[i]), float(similarities[i])) for rank, i in enumerate(top_k, 1)
    ]
