"""Near-duplicate detection with SimHash (Charikar, 2002), using a similarity join on a segment-popcount embedding.

Each fingerprint maps to a grid point whose coordinates are the popcounts of its bit segments. Flipping a bit moves
the point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. Two points are at most ``d`` apart if and only if some grid cell is within half that distance of
both. Each point is therefore exploded into its neighbouring cells, an equi-join on the cell produces candidate
pairs, and the candidates are filtered by Hamming distance.

Each popcount is unary-encoded in its own segment as 00, 01 or 11. A cell is then a single 64-bit integer, adjacent
cells differ in one bit, and the Manhattan distance between two cells is the Hamming distance of their encodings.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.balance import join_totals_salted
from airtally.functions.numbers import array_literal
from airtally.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_on_doc_key,
    doc_key_columns,
    stored,
    unique_column_name,
    text_or_empty,
)
from airtally.operators.components import connected_components
from airtally.scratch import Scratch

SEED = 42

# Each fingerprint probes about 50 cells at a distance of 1 or 2, and about 1,200 at 3 or 4.
MAX_DISTANCE = 4

_LINKS_PER_TASK = 1_000_000
_SHINGLES_AT_ONCE = 1 << 16

# Mask selecting the low bit of each of the 32 two-bit segments.
_LOW_BITS = 0x5555555555555555


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Adds ``fingerprint``, a signed 64-bit integer, and ``component_id``, the minimum ``doc_id`` in the component,
    which is null only if all of the component's ids are null. Texts with no words have fingerprint 0 and get no
    special handling. Fingerprints are deduplicated before the join, so exact duplicates never generate pairs.
    See ``airtally.llm`` for the handling of null ids, duplicate rows, extra columns and empty tables.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return join_on_doc_key(
        docs,
        groups.select(
            *DOC_KEY,
            "fingerprint",
            F.nullif("first.id", F.lit(NULL_ID_SENTINEL)).alias("component_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unmodified row from the first document of each group found by ``group_near_duplicates``."""
    group_col = unique_column_name()
    row_number_col = unique_column_name()
    groups = _assign_groups(docs, shingle_words, max_distance)
    representatives = groups.filter(F.struct(*DOC_KEY) == F.col("first")).select(
        *DOC_KEY, F.struct(*DOC_KEY, "n_rows").alias(group_col)
    )
    single_row_docs = join_on_doc_key(
        docs, representatives.filter(F.col(group_col).n_rows == 1), "left_semi"
    )

    # Only documents with duplicate rows need the extra shuffle to select a single row.
    multi_row_keys = stored(representatives.filter(F.col(group_col).n_rows > 1))
    if multi_row_keys.isEmpty():
        return single_row_docs
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.to_json(F.struct("*")))
    )
    deduplicated_docs = (
        join_on_doc_key(docs, multi_row_keys, "inner")
        .withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
    )
    return single_row_docs.union(deduplicated_docs.drop(group_col, row_number_col))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the fingerprint of a non-null text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words
    joined by spaces, or all the words if the text is shorter. Duplicate shingles count once per occurrence.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``, once."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    probes_a = _explode_probe_cells(fingerprints, math.ceil(max_distance / 2)).toDF(
        "cell", "a"
    )
    probes_b = _explode_probe_cells(fingerprints, max_distance // 2).toDF("cell", "b")
    a, b, cell = F.col("a"), F.col("b"), F.col("cell")
    steps_a = _point(a).bitwiseXOR(cell)
    steps_b = _point(b).bitwiseXOR(cell)

    # A pair can match in several cells. To avoid duplicates, keep only the midpoint of the shortest path on which
    # ``a`` takes the steps in the lower segments.
    on_shortest_path = steps_a.bitwiseAND(steps_b) == 0
    is_midpoint = (F.bit_count(steps_a) - F.bit_count(steps_b)).between(0, 1)
    in_segment_order = (
        F.shiftrightunsigned(_segment_mask_through_highest(steps_a), 2).bitwiseAND(
            steps_b
        )
        == 0
    )
    # Force a sort-merge join: Spark would estimate the probes at their pre-explode size and broadcast them.
    candidate_pairs = probes_a.join(probes_b.hint("merge"), "cell").filter(
        (a < b) & on_shortest_path & is_midpoint & in_segment_order
    )
    return candidate_pairs.filter(F.bit_count(a.bitwiseXOR(b)) <= max_distance).select(
        "a", "b"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document's ``fingerprint``, its row count, and the key of the ``first`` document in its group."""
    row_fingerprints = docs.select(
        *doc_key_columns(), simhash(text_or_empty(), shingle_words).alias("fingerprint")
    )
    doc_fingerprints = stored(
        row_fingerprints.groupBy(*DOC_KEY, "fingerprint").agg(
            F.count("*").alias("n_rows")
        )
    )
    n_documents = F.count("*").alias("n_documents")
    n_fingerprints = F.count("*").alias("n_fingerprints")
    with Scratch(docs.sparkSession) as scratch:
        distinct_fingerprints = stored(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(F.struct(*DOC_KEY)).alias("first"), n_documents
            ),
            scratch,
        )
        edges = stored(
            find_near_duplicate_pairs(distinct_fingerprints, max_distance), scratch
        )
        components = connected_components(
            edges.repartition(edges.count() // _LINKS_PER_TASK + 1)
        )
        components = components.withColumnRenamed("node", "fingerprint")
        members = stored(
            distinct_fingerprints.join(components.hint("merge"), "fingerprint"), scratch
        )
        leaders = stored(
            members.groupBy("component").agg(
                F.min("first").alias("leader"), n_fingerprints
            ),
            scratch,
        )
        members_with_leader = join_totals_salted(
            members, leaders, "component", "n_fingerprints", ["fingerprint"]
        )
        representatives = distinct_fingerprints.join(
            members_with_leader.select("fingerprint", "leader").hint("merge"),
            "fingerprint",
            "left",
        )
        representatives = stored(
            representatives.select(
                "fingerprint",
                "n_documents",
                F.coalesce("leader", "first").alias("first"),
            )
        )
    return join_totals_salted(
        doc_fingerprints, representatives, "fingerprint", "n_documents", DOC_KEY
    )


def _point(fingerprint: Column) -> Column:
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _explode_probe_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return one row per ``cell`` within ``radius`` steps of each ``fingerprint``'s point.

    Cells containing the segment 10 are dropped, as it is not a valid unary count.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(64), n)
    ]
    steps = F.explode(
        array_literal(np.array(flip_masks, np.uint64).view(np.int64).tolist(), "bigint")
    )
    cell = _point(F.col("fingerprint")).bitwiseXOR(F.col("steps"))
    is_valid = (
        F.shiftrightunsigned(cell, 1)
        .bitwiseAND(F.bitwise_not(cell))
        .bitwiseAND(_LOW_BITS)
        == 0
    )
    return (
        fingerprints.withColumn("steps", steps)
        .filter(is_valid)
        .select(cell.alias("cell"), "fingerprint")
    )


def _segment_mask_through_highest(steps: Column) -> Column:
    """Return a bitmask covering all segments up to and including the highest non-zero segment of ``steps``."""
    n_segments = F.ceil(F.length(F.bin(steps)) / 2).cast("int")
    return F.call_function(
        "shiftrightunsigned", F.lit(-1).cast("bigint"), 64 - 2 * n_segments
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
