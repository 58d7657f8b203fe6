"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is split into segments of a few megabytes of text, each with its own posting list per term.
Building it therefore needs no shuffle, and segment size bounds the posting lists of even the most frequent terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    zeroifnull,
)

from clickloom.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from clickloom.llm.texts import (
    NOT_PUNCTUATION,
    map_texts,
    split_words,
    text_digest,
    chunk_texts,
    to_utf8,
)
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.runtime import checkpointed, new_work_dir

# Each row is either a posting list, with a term's positions delta-encoded as 32-bit integers, or the
# segment's single metadata row, which has a null term and lists the documents.
_INDEX_SCHEMA = (
    "segment long, term long, count long, gaps binary,"
    " documents array<struct<doc_id: long, digest: binary, n_words: long>>"
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["document", "doc_id", "phrase_id", "start", "end"], pa.int64())
)

_NO_POSITION = 2**31
_CANDIDATE_BATCH_SIZE = 500_000


def extract_terms(text: Column | str) -> Column:
    """Tokenise text into hashed index terms, lower-casing A-Z and splitting at non-alphanumeric ASCII characters."""

    def hash_words(texts: list[bytes]) -> pa.Array:
        words = split_words(texts, NOT_PUNCTUATION)
        return to_list_array(words.values.view(np.int64), words.offsets)

    return map_texts(hash_words, "array<long>", text)


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index stored as a Parquet table."""

    stored: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        segment_bytes: int = 2 << 20,
    ) -> "PhraseIndex":
        """Index every word of ``documents(doc_id, text)`` into a new folder, by default in the shared work directory.

        Each row is a separate document, even if its id is null or duplicated. A null text has no words.
        """
        folder = folder or new_work_dir(documents.sparkSession, "phrase-index")
        rows = documents.select(
            monotonically_increasing_id().alias("document"),
            col("doc_id").cast("long").alias("doc_id"),
            text_digest("text").alias("digest"),
            to_utf8("text").alias("text"),
        )
        rows.mapInArrow(
            partial(_build_inverted_index, segment_bytes), _INDEX_SCHEMA
        ).write.parquet(folder, compression="zstd")
        return cls.open(documents.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(folder))

    def documents(self) -> DataFrame:
        """Return ``doc_id, digest, n_words`` for each indexed row, plus ``document``, its unique id in the index."""
        exploded = self.stored.where("term IS NULL").select(
            "segment", posexplode("documents")
        )
        return exploded.select((col("segment") + col("pos")).alias("document"), "col.*")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_phrases: int = 200_000
    ) -> DataFrame:
        """Find every occurrence of ``phrases(phrase_id, terms)``, where ``terms`` comes from ``extract_terms``.

        A phrase matches where its words appear in order with at most ``slop`` intervening words in total.
        Returns ``document, doc_id, phrase_id, start, end`` for the shortest match at each start, using word offsets
        with ``end`` exclusive. Empty phrases match nothing, and duplicate phrase rows count once.
        """
        distinct_phrases = sized(
            phrases.select(col("phrase_id").cast("long"), "terms")
            .where("size(terms) > 0")
            .distinct()
        )
        num_blocks = max(1, math.ceil(distinct_phrases.count / block_phrases))
        bucketed_phrases = distinct_phrases.rows.withColumn(
            "block", pmod(F.hash("phrase_id", "terms"), num_blocks)
        )
        phrase_terms = bucketed_phrases.withColumn("term", explode("terms"))

        postings = self.stored.drop("documents").join(
            sized(phrase_terms.select("block", "term").distinct()).for_join, "term"
        )
        segment_terms = checkpointed(postings.drop("gaps"))
        frequencies = sized(
            segment_terms.groupBy("block", "term").agg(
                F.sum("count").alias("frequency")
            )
        )
        # Route each phrase only to the segments that contain its rarest term.
        probes = (
            lookup(phrase_terms, frequencies, ["block", "term"], spread_by="phrase_id")
            .groupBy("block", "phrase_id", "terms")
            .agg(min_by("term", struct(zeroifnull("frequency"), "term")).alias("term"))
            .join(segment_terms, ["block", "term"])
            .select("segment", "block", "phrase_id", "terms")
        )
        all_blocks = explode(sequence(lit(0), lit(num_blocks - 1))).alias("block")
        segment_metadata = self.stored.where("term IS NULL").select(
            "segment", all_blocks, "documents"
        )
        segments = postings.unionByName(
            segment_metadata, allowMissingColumns=True
        ).groupBy("segment", "block")
        return segments.cogroup(probes.groupBy("segment", "block")).applyInArrow(
            partial(_search_segment, slop),
            ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names),
        )


def _build_inverted_index(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the index rows for each segment. A segment's id is the ``document`` value of its first row."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], segment_bytes):
            rows = batch[chunk]
            words = split_words(rows["text"].to_pylist(), NOT_PUNCTUATION)
            encoded = pc.dictionary_encode(pa.array(words.values.view(np.int64)))
            list_ids = encoded.indices.to_numpy().astype(np.int64)
            counts = np.bincount(list_ids)
            offsets = lengths_to_offsets(counts)
            positions = np.sort(list_ids << 32 | np.arange(len(list_ids))).astype("<i4")
            gaps = positions - np.roll(positions, 1)
            gaps[offsets[:-1]] = positions[offsets[:-1]]

            doc_metadata = {
                "doc_id": rows["doc_id"],
                "digest": rows["digest"],
                "n_words": words.lengths,
            }
            documents = pa.ListArray.from_arrays(
                [0, len(rows)], pa.record_batch(doc_metadata).to_struct_array()
            )
            postings = {
                "term": encoded.dictionary,
                "count": pa.array(counts),
                "gaps": to_binary_array(gaps, offsets),
            }
            yield pa.record_batch(
                {
                    "segment": pa.repeat(rows["document"][0], len(counts) + 1),
                    **{
                        name: pa.concat_arrays([column, pa.nulls(1, column.type)])
                        for name, column in postings.items()
                    },
                    "documents": pa.concat_arrays(
                        [pa.nulls(len(counts), documents.type), documents]
                    ),
                }
            )


class _Postings:
    """A subset of a segment's posting lists, indexed in term order, plus an empty list for missing terms."""

    def __init__(self, posting_lists: pa.Table):
        posting_lists = posting_lists.sort_by("term")
        self.terms = posting_lists["term"].combine_chunks()
        self.counts = np.append(posting_lists["count"].to_numpy(), 0)
        self.offsets = lengths_to_offsets(self.counts)
        prefix_sums = lengths_to_offsets(
            np.frombuffer(b"".join(posting_lists["gaps"].to_pylist()), "<i4")
        )
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.offsets[:-1]], self.counts
        )
        self._keys = np.append(
            lengths_to_parent_indices(self.counts) << 32 | self.positions,
            np.iinfo(np.int64).max,
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(pa.array(terms), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
            .astype(np.int64)
        )

    def seek(self, list_ids: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return the first position at or after ``min_positions`` in each posting list, or ``_NO_POSITION``."""
        next_keys = self._keys[
            np.searchsorted(self._keys, list_ids << 32 | min_positions)
        ]
        return np.minimum(next_keys - (list_ids << 32), _NO_POSITION)

    def intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's phrase row, first position and last position. Phrases are rows of posting list ids."""
        rarest_first = np.argsort(self.counts[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        rows = lengths_to_parent_indices(self.counts[rarest])
        starts = (
            self.positions[concat_ranges(self.offsets[rarest], self.counts[rarest])]
            - rarest_first[rows, 0]
        )
        rows = np.repeat(rows, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]

        for term_offsets in rarest_first.T:
            offset = term_offsets[rows]
            within_slop = self.seek(
                phrases[rows, offset], starts + offset
            ) <= starts + offset + slop * (offset > 0)
            rows = rows[within_slop]
            starts = starts[within_slop]

        # Every term is within slop of its expected position. With nonzero slop, term order must still be verified.
        rows, starts = np.divmod(np.unique(rows << 32 | starts), 1 << 32)
        ends = starts
        for list_ids in phrases.T[1:]:
            ends = self.seek(list_ids[rows], ends + 1)
        in_order = ends < starts + phrases.shape[1] + slop
        return rows[in_order], starts[in_order], ends[in_order]


def _search_segment(slop: int, stored: pa.Table, probes: pa.Table) -> pa.Table:
    matches = [_MATCH_SCHEMA.empty_table()]
    if not probes.num_rows:
        return matches[0]
    documents = stored["documents"].drop_null().combine_chunks().flatten()
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    postings = _Postings(stored.select(["term", "count", "gaps"]).drop_null())
    terms, lengths = flatten_list_array(probes["terms"])
    list_ids = postings.lists_of(terms)
    offsets = lengths_to_offsets(lengths)

    for length in np.unique(lengths):
        probe_indices = np.flatnonzero(lengths == length)
        phrases = list_ids[offsets[probe_indices, None] + np.arange(length)]
        for chunk in chunk_by_size(
            postings.counts[phrases].min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            rows, starts, ends = postings.intersect(phrases[chunk], slop)
            doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
            match_columns = [
                stored["segment"][0].as_py() + doc_indices,
                documents.field("doc_id").take(doc_indices),
                probes["phrase_id"].take(probe_indices[chunk][rows]),
                starts - doc_offsets[doc_indices],
                ends + 1 - doc_offsets[doc_indices],
            ]
            matches.append(
                pa.table(match_columns, schema=_MATCH_SCHEMA).filter(
                    ends < doc_offsets[doc_indices + 1]
                )
            )
    return pa.concat_tables(matches)
