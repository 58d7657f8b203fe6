"""Brute-force reference implementations used to verify the library's results."""

import json
import math
import re
from decimal import Decimal

import numpy as np

from clickloom.functions.geohash import ALPHABET


def geohash(lat, lng):
    if lat is None or lng is None or not (abs(lat) <= 90 and abs(lng) <= 180):
        return None
    axes, bits = [[lng, -180.0, 180.0], [lat, -90.0, 90.0]], ""
    for bit_index in range(25):
        axis = axes[bit_index % 2]
        value, low, high = axis
        is_upper = value >= (low + high) / 2
        axis[1 if is_upper else 2] = (low + high) / 2
        bits += str(int(is_upper))
    return "".join(
        ALPHABET[int(bits[start : start + 5], 2)] for start in range(0, 25, 5)
    )


def haversine_metres(point1, point2):
    lat1, lng1, lat2, lng2 = map(math.radians, (*point1, *point2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    )
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine))) + 0.5)


def pagerank(nodes, edges, damping=0.85):
    """Compute PageRank from ``(source, target, weight)`` edges by solving the linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - damping * transitions / transitions.sum(
        axis=0
    )
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
            ),
        )
    )


def area_under_curve(predictions):
    """Compute ROC AUC, the probability that a positive outscores a negative, from ``(label, score)`` pairs."""
    positives = np.array([score for label, score in predictions if label])
    negatives = np.array([score for label, score in predictions if not label])
    return np.mean(
        [
            np.mean((score > negatives) + 0.5 * (score == negatives))
            for score in positives
        ]
    )


def decode(payload):
    """Parse a message payload with Python's JSON parser and return ``(reason, field, event)``."""
    if not (payload or "").strip(" \t\r\n"):
        return "empty", None, None
    try:
        parsed = json.loads(payload, parse_float=Decimal, parse_constant=int)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "not_object", None, None

    converted = []
    for name, convert in {
        "eventTime": _whole,
        "lat": _to_float,
        "lng": _to_float,
        "properties": _to_text_map,
    }.items():
        value = parsed.get(name)
        converted.append(None if value is None else convert(value))
        if value is not None and converted[-1] is None:
            return "bad_field", name, None
    string_fields = (
        "username",
        "session_id",
        "eventId",
        "release_channel",
        "device_type",
    )
    string_values = [_to_text(parsed.get(name)) for name in string_fields]
    return (
        None,
        None,
        (*string_values[:3], *converted[:3], *string_values[3:], converted[3]),
    )


def _is_number(value, string_pattern):
    if isinstance(value, str):
        return bool(re.fullmatch(string_pattern, value.strip(" "), re.ASCII))
    return isinstance(value, (int, Decimal)) and not isinstance(value, bool)


def _whole(value):
    fits_int64 = (
        _is_number(value, r"[+-]?\d+") and -(2**63) - 1 < Decimal(value) < 2**63
    )
    return int(Decimal(value)) if fits_int64 else None


def _to_float(value):
    return (
        float(Decimal(value))
        if _is_number(value, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
        else None
    )


def _to_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=float)


def _to_text_map(value):
    return (
        {name: _to_text(item) for name, item in value.items()}
        if isinstance(value, dict)
        else None
    )
