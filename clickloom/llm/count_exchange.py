"""Aggregate hashed key counts across senders and return to each sender the global totals for its keys.

A sender partitions its sorted keys by hash range and sends each compressed segment to the range's owner. The owner
sums the counts and responds with only the totals, in request order, so even a hot key arrives just once
per sender. With more owners than ``fanout``, segments would be too small to compress well. They are then routed
through relays, each of which pre-aggregates a subset of the senders for a range of owners and forwards the request.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import mix64, lengths_to_offsets
from clickloom.operators.skew import task_count
from clickloom.runtime import checkpointed, materialize_with_metrics

_ROUTING_COLUMNS = ["sender", "target", "wants_retained"]
REQUEST_SCHEMA = "sender long, target int, wants_retained boolean, gaps binary, training binary, retained binary"
_RESPONSE_SCHEMA = "sender long, target int, wants_retained boolean, training binary, retained binary, occurring long"


class KeyCounts(NamedTuple):
    """Sorted, distinct 64-bit keys with their counts in the training documents and in the retained subset."""

    keys: np.ndarray
    training: np.ndarray
    retained: np.ndarray


@dataclass(frozen=True)
class Exchange:
    """A routing topology that reaches ``owners`` with at most ``fanout`` targets per sender."""

    owners: int
    fanout: int

    @property
    def spans(self) -> list[int]:
        """The number of owners covered by one target at each hop. Always 1 at the last hop."""
        num_hops = next(hops for hops in count(1) if self.fanout**hops >= self.owners)
        return [
            math.ceil(self.owners ** (1 / num_hops)) ** remaining
            for remaining in reversed(range(num_hops))
        ]

    def questions(
        self, sender: int, counts: KeyCounts, wants_retained: bool, hop: int = 0
    ) -> pa.Table:
        """Build a sender's requests, one row per target. A range spanning several owners has one relay per owner."""
        span = self.spans[hop]
        range_ids = ((counts.keys >> 32) * np.uint64(self.owners) >> 32).view(
            np.int64
        ) // span
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        relay = int(mix64(np.array([sender], np.uint64))[0]) % span
        keys, training, retained = (np.split(column, starts[1:]) for column in counts)
        return pa.table(
            {
                "sender": pa.repeat(sender, len(starts)),
                "target": pa.array(range_ids[starts] * span + relay, pa.int32()),
                "wants_retained": pa.repeat(wants_retained, len(starts)),
                "gaps": [
                    pack_integers(np.diff(segment, prepend=np.uint64(0)))
                    for segment in keys
                ],
                "training": [pack_integers(segment) for segment in training],
                "retained": [pack_integers(segment) for segment in retained],
            }
        )


def resolve_count_requests(
    questions: DataFrame, exchange: Exchange, hop: int = 0
) -> tuple[DataFrame, int]:
    """Return the checkpointed response to each request and the number of distinct keys seen in training."""
    if hop + 1 == len(exchange.spans):
        # With few owners per task, round-robin assignment balances far better than hash partitioning.
        partitioned = questions.repartitionById(
            task_count(questions.sparkSession), "target"
        )
        responses = partitioned.groupBy("target").applyInArrow(
            _respond_as_owner, _RESPONSE_SCHEMA
        )
    else:
        relays = checkpointed(questions).groupBy("target")

        def forward_requests(requests: pa.Table) -> pa.Table:
            return exchange.questions(
                requests["target"][0].as_py(),
                _merge_request_counts(requests)[0],
                True,
                hop + 1,
            )

        upstream, _ = resolve_count_requests(
            relays.applyInArrow(forward_requests, REQUEST_SCHEMA), exchange, hop + 1
        )
        responses = relays.cogroup(upstream.groupBy("sender")).applyInArrow(
            _respond_as_relay, _RESPONSE_SCHEMA
        )
    result, metrics = materialize_with_metrics(
        responses, _checkpoint_and_clean_shuffle, occurring=F.sum("occurring")
    )
    return result, metrics["occurring"] or 0


def extract_totals(responses: pa.Table, count_column: str) -> np.ndarray:
    """Return the ``training`` or ``retained`` totals for a sender's sorted keys, given all responses to it."""
    return _unpack_and_concat(responses.sort_by("target")[count_column])


def pack_integers(values: np.ndarray) -> bytes:
    """Compress unsigned integers as byte planes, omitting high-order planes that are all zero."""
    width = max(1, math.ceil(int(values.max()).bit_length() / 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack_integers(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()


def _checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete the shuffle files immediately, since requests are much larger than responses."""
    checkpointed_rows = checkpointed(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_rows


def _unpack_and_concat(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [unpack_integers(segment) for segment in packed], dtype=np.float64
    )


def _merge_request_counts(questions: pa.Table) -> tuple[KeyCounts, list[np.ndarray]]:
    """Return a target's request counts summed by key, and each request's indices into the merged keys."""
    segments = [np.cumsum(unpack_integers(deltas)) for deltas in questions["gaps"]]
    keys, indices = np.unique(np.concatenate(segments), return_inverse=True)
    sums = (
        np.bincount(indices, _unpack_and_concat(questions[column]))
        for column in ("training", "retained")
    )
    return KeyCounts(keys, *sums), np.split(
        indices, lengths_to_offsets([len(segment) for segment in segments])[1:-1]
    )


def _respond_as_owner(questions: pa.Table) -> pa.Table:
    totals, indices = _merge_request_counts(questions)
    return _build_responses(
        questions, totals, indices, np.count_nonzero(totals.training)
    )


def _respond_as_relay(questions: pa.Table, onward: pa.Table) -> pa.Table:
    local_counts, indices = _merge_request_counts(questions)
    totals = KeyCounts(
        local_counts.keys,
        extract_totals(onward, "training"),
        extract_totals(onward, "retained"),
    )
    return _build_responses(
        questions, totals, indices, onward["occurring"].to_numpy().sum()
    )


def _build_responses(
    questions: pa.Table,
    totals: KeyCounts,
    indices: list[np.ndarray],
    num_seen_keys: int,
) -> pa.Table:
    """Build one response per request. Only the first carries ``num_seen_keys``, in its ``occurring`` column."""
    flags = questions["wants_retained"].to_pylist()
    return pa.table(
        {
            **{name: questions[name] for name in _ROUTING_COLUMNS},
            "training": [pack_integers(totals.training[idx]) for idx in indices],
            "retained": [
                pack_integers(totals.retained[idx]) if requested else b""
                for idx, requested in zip(indices, flags)
            ],
            "occurring": np.pad([num_seen_keys], (0, len(indices) - 1)),
        }
    )
