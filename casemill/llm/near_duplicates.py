"""Group near-duplicate documents using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets are collapsed to one representative. Representatives that share an LSH bucket
form a candidate group keyed by the bucket's smallest id, its leader. Near duplicates have the same leader in most
bands, so each text is shuffled only a few times. Candidate groups are verified in cells of bounded size, each of which
emits a spanning forest instead of all matching pairs:

1. A group that fits in one cell is verified in a single pass. An oversized group is hash-partitioned into cells twice,
   with different salts, which is enough to connect a large cluster of true near duplicates in linear time.
2. Members with too many unique shingles to match any other member are pruned, which eliminates oversized groups that
   share only boilerplate. Remaining members outside their group's largest component (outsiders) are compared with all
   other members, block by block. No edge is lost, and the extra cost is proportional to the number of outsiders times
   the group size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemill.llm import superminhash
from casemill.llm.batches import map_batches, map_groups, map_last_column
from casemill.llm.components import EDGE_SCHEMA, connected_components, union_find
from casemill.llm.expressions import sanitize_text
from casemill.llm.hashing import distinct, hash_shingles
from casemill.llm.tables import (
    broadcast_if_small,
    to_keyed_rows,
    row_key,
    stored,
    exclude_keys,
)
from casemill.operators.joins import lookup_join

_SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent. The band count
    is chosen so that a pair exactly at the threshold is missed with probability at most ``miss_chance``. The block
    sizes bound per-task memory and do not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_chance: float = 1e-6
    block_documents: int = 1024
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        return [
            distinct(shingles)
            for shingles in hash_shingles(texts, self.shingle_words).split()
        ]


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is kept.
    Text is split on ASCII whitespace, with ASCII letters lowercased. Text shorter than a shingle counts as a single
    shingle. Null text or text without words has no shingles and matches nothing. Rows with a null id also match
    nothing and have a null component. Duplicate rows get identical results, and different texts sharing an id all
    contribute edges to that id.
    """
    groups = _assign_groups(docs, config, id_column, text_column)
    return groups.select(
        F.col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicate_groups`, deduplicated by id and text."""
    key = row_key(id_column, text_column)
    key_counts = stored(
        _assign_groups(docs, config, id_column, text_column)
        .groupBy("key", "kept")
        .count()
    )
    unique_df = exclude_keys(docs, key, key_counts.filter("NOT kept OR count > 1"))
    duplicate_keys = key_counts.filter("kept AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_df
    duplicates_df = to_keyed_rows(docs, key).join(duplicate_keys, "key", "left_semi")
    return unique_df.union(
        duplicates_df.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def find_similar_pairs(
    sets: Sequence[np.ndarray], min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs of sets whose exact Jaccard similarity is at least ``min_percent`` percent."""
    sizes = np.array([len(shingle_set) for shingle_set in sets], np.int32)
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_repeat = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    shingle_ids = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    # Intersection sizes are the row dot products of a binary incidence matrix with one column per shared shingle.
    intersections = np.zeros((len(sets), len(sets)))
    n_shared = shingle_ids.max(initial=-1) + 1
    for start in range(0, n_shared, _SHINGLES_PER_MATMUL):
        chunk = slice(
            *np.searchsorted(shingle_ids, [start, start + _SHINGLES_PER_MATMUL])
        )
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_MATMUL, n_shared - start)), np.float32
        )
        incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return np.nonzero(
        np.tril(
            (100 + min_percent) * intersections
            >= float(min_percent) * np.add.outer(sizes, sizes),
            -1,
        )
    )


def _assign_groups(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    columns = [
        row_key(id_column, text_column),
        F.col(id_column).cast("long"),
        sanitize_text(text_column).cast("binary"),
    ]
    texts = docs.select(*columns).toDF("key", "id", "text")
    sketches = stored(_compute_sketches(texts, config))
    is_comparable = F.isnotnull("id") & (F.col("n_shingles") > 0)
    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "buckets")]
    by_fingerprint = sketches.filter(is_comparable).groupBy("fingerprint")
    representatives = stored(
        by_fingerprint.agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), *sketch_aggs
        )
    )

    members = _build_candidate_groups(representatives, config)
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("load")).cast("long").alias("blocks")
    )
    oversized_groups = broadcast_if_small(stored(block_counts.filter("blocks > 1")))
    member_texts = stored(_get_member_texts(members, texts))
    roots = connected_components(
        _verify_cells(
            _assign_random_cells(members, oversized_groups), member_texts, config
        )
    )
    if not oversized_groups.isEmpty():
        oversized_group_members = members.join(oversized_groups, "leader", "left_semi")
        cells = _build_outsider_cells(
            _filter_linkable_members(oversized_group_members, member_texts, config),
            roots,
        )
        roots = connected_components(
            roots.union(_verify_cells(cells, member_texts, config))
        )

    group_lookup = (
        _with_group(representatives, roots)
        .filter("copies > 1 OR group != id")
        .select("fingerprint", "group")
    )
    component_id = F.coalesce(F.when(is_comparable, F.col("group")), "id")
    joined_df = lookup_join(sketches.drop("buckets"), group_lookup, "fingerprint")
    return joined_df.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("id"))}
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its shingle count, shingle set ``fingerprint`` and LSH ``buckets`` (one per band)."""
    band_rows = config.band_rows
    n_bands = superminhash.required_band_count(
        config.percent / 100, band_rows, config.miss_chance
    )
    sketch_fields = StructType.fromDDL(
        "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    schema = StructType([*texts.drop("text").schema, *sketch_fields])

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sets = config.shingle_sets(batch["text"].to_pylist())
            band_keys = superminhash.compute_band_keys(
                superminhash.compute_signatures(sets, n_bands * band_rows), band_rows
            )
            sketch_columns = [
                list(map(len, sets)),
                list(map(xxhash.xxh3_128_digest, sets)),
                list(band_keys),
            ]
            yield pa.record_batch(
                [batch["key"], batch["id"], *map(pa.array, sketch_columns)],
                names=schema.names,
            )

    return map_batches(texts, sketch_batches, schema)


def _build_candidate_groups(
    representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per group member: its ``leader``, ``id`` and ``load`` (the fraction of a block it occupies)."""
    shingle_load = F.least(F.col("n_shingles") / config.block_shingles, F.lit(0.25))
    load = F.greatest(shingle_load, F.lit(1 / config.block_documents)).cast(
        "decimal(8,7)"
    )
    bucketed_df = representatives.select(
        "id", load.alias("load"), F.explode("buckets").alias("bucket")
    )
    id_ranges = bucketed_df.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets = broadcast_if_small(
        stored(id_ranges.filter("leader != last").drop("last"))
    )
    return stored(
        bucketed_df.join(shared_buckets, "bucket")
        .select("leader", "id", "load")
        .distinct()
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.select("id", "text").join(
        broadcast_if_small(members.select("id")), "id", "left_semi"
    )


def _assign_random_cells(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    with_block_counts = members.join(oversized_groups, "leader", "left").fillna(
        {"blocks": 1}
    )
    salted_df = with_block_counts.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    return salted_df.select(
        "id",
        "leader",
        "deal",
        F.pmod(F.xxhash64("id", "leader", "deal"), "blocks").alias("block"),
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that the group's smallest member contains all of the member's shared shingles.
    """

    def compute_shingles(text: bytes) -> tuple:
        (shingle_set,) = config.shingle_sets([text])
        return len(shingle_set), shingle_set.view(np.int64)

    sets_df = stored(
        map_last_column(
            _get_member_texts(members, texts),
            compute_shingles,
            "size int, shingles array<bigint>",
        )
    )
    by_shingle = sets_df.select("id", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("id").alias("id"), F.count("*").alias("holders")
    ).filter("holders = 1")
    counts = sets_df.select("id", "size").unionByName(
        unique_shingles.select("id", "holders"), allowMissingColumns=True
    )
    doc_stats = counts.groupBy("id").agg(
        F.max("size").cast("long").alias("size"), F.count("holders").alias("private")
    )
    member_stats = members.join(broadcast_if_small(stored(doc_stats)), "id")
    min_sizes = broadcast_if_small(
        stored(member_stats.groupBy("leader").agg(F.min("size").alias("smallest")))
    )
    max_intersection = F.col("size") - F.col("private")
    min_union = F.greatest("smallest", max_intersection) + F.col("private")
    linkable_df = member_stats.join(min_sizes, "leader").filter(
        100 * max_intersection >= config.percent * min_union
    )
    return linkable_df.select(*members.columns)


def _build_outsider_cells(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build a cell for each pair of blocks in a group where at least one block is outside the largest component."""
    labeled_df = stored(_with_group(members, roots))
    component_loads = labeled_df.groupBy("leader", "group").agg(
        F.sum("load").alias("load")
    )
    block_counts = component_loads.groupBy("leader").agg(
        F.max(F.struct("load", "group"))["group"].alias("largest"),
        F.ceil(F.max("load")).cast("long").alias("inner"),
        F.ceil(F.sum("load") - F.max("load")).cast("long").alias("outer"),
    )
    # Outsider blocks are numbered first, followed by the blocks of the largest component.
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    in_largest = F.col("group") == F.col("largest")
    block = F.when(in_largest, n_outer + F.pmod(F.xxhash64("id"), n_inner)).otherwise(
        F.pmod(F.xxhash64("id"), n_outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    joined_df = labeled_df.join(
        broadcast_if_small(stored(block_counts.filter(n_outer > 0))), "leader"
    )
    block_pairs = joined_df.select(
        "id", "leader", block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    pair_key = [
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    return block_pairs.filter("block != partner").select("id", "leader", *pair_key)


def _verify_cells(
    cells: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the edges of a spanning forest for each cell, keyed by all columns of ``cells`` except ``id``."""

    def build_spanning_forest(rows: Iterator[tuple]) -> Iterable[tuple]:
        *_, ids, cell_texts = zip(*rows)
        left, right = find_similar_pairs(
            config.shingle_sets([text.encode() for text in cell_texts]), config.percent
        )
        return zip(*union_find(np.array(ids)[left], np.array(ids)[right]))

    # Grouping by id deduplicates rows using the same shuffle that the join requires.
    texts_by_id = texts.groupBy("id").agg(
        F.collect_set(F.col("text").cast("string")).alias("versions")
    )
    cells_with_text = cells.join(texts_by_id, "id").select(
        *cells.columns, F.explode("versions").alias("text")
    )
    return map_groups(
        cells_with_text, cells.drop("id").columns, build_spanning_forest, EDGE_SCHEMA
    )


def _with_group(docs: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = docs.join(
        broadcast_if_small(roots.withColumnRenamed("node", "id")), "id", "left"
    )
    return joined_df.select(*docs.columns, F.coalesce("root", "id").alias("group"))
