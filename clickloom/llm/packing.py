"""Pack document pieces into training sequences using vector best-fit decreasing (Panigrahy et al., 2011).

A piece's demand vector is its token count, one document, and an attention cost equal to its squared length.
Each piece is assigned to the best-fitting sequence that has enough remaining capacity in all three dimensions.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from clickloom.operators.ordered import CountBefore, prepare_ordered_scan
from clickloom.runtime import materialize_with_metrics, written


@dataclass(frozen=True)
class BestFit:
    """Sequence capacity limits and the bin-packing heuristic used to choose a sequence.

    ``max_documents`` and ``max_attention`` default to the limits implied by ``max_tokens``. The ``norm`` rule
    minimises the norm of the remaining capacity, and ``dot`` maximises the dot product of demand and remaining
    capacity. Both normalise by capacity and apply ``weights`` for tokens, documents and attention.
    """

    max_tokens: int = 2048
    max_documents: int | None = None
    max_attention: int | None = None
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack pieces in the given order and return the sequence index and offset of each.

        A piece that exceeds a capacity by itself gets its own sequence.
        """
        max_documents = self.max_documents or self.max_tokens
        max_attention = self.max_attention or self.max_tokens**2
        capacity = np.array([self.max_tokens, max_documents, max_attention], np.float64)
        scale = np.array(self.weights) / capacity**2
        remaining = np.empty((3, len(lengths)))
        num_sequences = 0
        sequences = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        for piece, length in enumerate(lengths.tolist()):
            demand = np.array([length, 1, length**2], np.float64)
            candidates = np.flatnonzero(remaining[0, :num_sequences] >= length)
            candidates = candidates[
                (remaining[1, candidates] >= 1)
                & (remaining[2, candidates] >= length**2)
            ]
            if not len(candidates):
                chosen = num_sequences
                num_sequences = num_sequences + 1
                remaining[:, chosen] = capacity
            elif self.rule == "norm":
                chosen = candidates[
                    (scale @ (remaining[:, candidates] - demand[:, None]) ** 2).argmin()
                ]
            else:
                chosen = candidates[
                    (scale * demand @ remaining[:, candidates]).argmax()
                ]
            sequences[piece], offsets[piece] = (
                chosen,
                self.max_tokens - remaining[0, chosen],
            )
            remaining[:, chosen] -= demand
        return sequences, offsets


def pack_pieces(
    pieces: DataFrame, best_fit: BestFit = BestFit(), group_pieces: int = 8192
) -> DataFrame:
    """Set ``sequence_id`` and ``offset`` on every row of ``pieces(doc_id, piece, length)``, keeping its columns.

    Pieces are ranked by descending length and assigned round-robin to groups of at most ``group_pieces``, so each
    group has the corpus's length distribution and packs about as tightly as the full corpus would. Ties are broken
    by id and piece. Duplicate rows are packed separately, and a null length counts as 0.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed, metrics = materialize_with_metrics(
        pieces.select(
            (-zeroifnull("length")).cast("long").alias("shortness"),
            "doc_id",
            "piece",
            monotonically_increasing_id().alias("row"),
            struct("*").alias("given"),
        ),
        written,
        count=count("*"),
    )
    num_groups = max(1, math.ceil(metrics["count"] / group_pieces))
    ranked = (
        prepare_ordered_scan(keyed, [], ["shortness", "doc_id", "piece", "row"])
        .scan(rank=CountBefore())
        .rows
    )

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        sequences, offsets = best_fit.place(-rows["shortness"].to_numpy())
        sequence_ids = sequences * num_groups + rows["group"][0].as_py()
        return pa.table(
            {"given": rows["given"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([keyed.schema["given"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    assigned = ranked.select(
        (col("rank") % num_groups).alias("group"), "rank", "shortness", "given"
    )
    return (
        assigned.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("given.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus ``doc_ids`` and ``lengths`` for attention masking."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
