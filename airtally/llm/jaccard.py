"""N-gram Jaccard self-join: LSH forest candidate generation, exact verification, and clustering of linked texts.

No stage produces a row per pair. Exact duplicates are removed first. Each distinct text is then shuffled once to each
leader (smallest member) of the forest nodes it shares, so a pair that collides in many trees is not sent once per tree.
Each leader's texts are split into bounded-size blocks, and each pair of blocks forms a tile that one task verifies with
a matrix product. A tile returns one row per linked text, with its link count and one edge of a spanning forest.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import lengths_to_segment_ids, run_start_mask
from airtally.llm.batches import with_text_metrics
from airtally.llm.corpus import NULL_RANK, id_rank, read_table, with_valid_text
from airtally.llm.forest import (
    SIGNATURE_COLUMNS,
    LSHForestConfig,
    lowercase_words,
    find_shared_nodes,
    build_shingles,
)
from airtally.llm.texts import binary_array, list_lengths
from airtally.operators.graph import with_component
from airtally.operators.lookup import lookup_join
from airtally.tables.scratch import materialize

TEXTS_PER_BLOCK = 512

_BLOCK_BYTES = 2 * 2**20
_SHINGLES_PER_PRODUCT = 4096
_TEXT_ID_TYPE = "struct<rank: bigint, key: bigint>"
_NEIGHBOUR_BLOCKS_SQL = """filter(
    array_distinct(array(block - 1, block, block + 1, (block - 1) div 2, 2 * block + 1, 2 * block + 2)),
    partner -> partner >= 0 AND partner < blocks)"""


def _fingerprint() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _candidate_pair_mask(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, trees: int
) -> np.ndarray:
    """Return a mask of the pairs this tile must verify: those whose first shared node has the tile's leader."""
    tree, leader = (field.to_numpy() for field in tile["nodes"].flatten().flatten())
    # In trees where a text shares no node, use a unique negative sentinel as its leader so it never matches.
    leaders = np.tile(-1 - np.arange(len(tile)), (trees, 1))
    leaders[tree, lengths_to_segment_ids(list_lengths(tile["nodes"]))] = leader
    owned, seen = np.zeros((2, len(left), len(right)), bool)
    for tree_leaders, is_tile_leader in zip(
        leaders, leaders == tile["leader"][0].as_py()
    ):
        same_node = tree_leaders[left, None] == tree_leaders[right]
        owned |= same_node & ~seen & is_tile_leader[right]
        seen |= same_node
    return owned & (left[:, None] < right)


def _intersection_union_sizes(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact shingle intersection and union sizes for each left/right pair, without hashing shingles."""
    words = lowercase_words(texts)
    token_ids, text_ids, starts = build_shingles(words.numbered()[0] + 1, words, width)
    ngrams = np.ascontiguousarray(sliding_window_view(token_ids, width)[starts])
    ngram_ids = (
        binary_array(ngrams, np.arange(len(ngrams) + 1) * ngrams[0].nbytes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    packed_keys = np.sort(ngram_ids.astype(np.int64) << 32 | text_ids)
    ngram_ids, text_ids = np.divmod(packed_keys[run_start_mask(packed_keys)], 2**32)
    set_sizes = np.bincount(text_ids, minlength=len(texts))

    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    columns = np.cumsum(run_start_mask(ngram_ids[is_shared])) - 1
    text_ids = text_ids[is_shared]
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start, stop in pairwise(
        [
            *np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_PRODUCT)),
            len(columns),
        ]
    ):
        incidence = np.zeros(
            (len(texts), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[text_ids[start:stop], columns[start:stop] - columns[start]] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection, set_sizes[left, None] + set_sizes[right] - intersection


def _component_roots(size: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(size)
    while (unmerged := roots[sources] != roots[targets]).any():
        endpoint_roots = roots[sources[unmerged]], roots[targets[unmerged]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _verify_candidates(rows: pa.Table, forest: LSHForestConfig) -> pa.Table:
    """Verify a tile's candidates and return each linked text's link count and component root within the tile."""
    (tile,) = rows.sort_by("block").combine_chunks().to_batches()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    linked = _candidate_pair_mask(tile, left, right, forest.trees)
    if linked.any():
        is_candidate = np.isin(
            np.arange(len(tile)),
            [*left[linked.any(axis=1)], *right[linked.any(axis=0)]],
        )
        intersection, union = _intersection_union_sizes(
            pc.if_else(is_candidate, tile["text"], ""), left, right, forest.width
        )
        threshold = Fraction(forest.threshold).limit_denominator(10**6)
        linked &= intersection * threshold.denominator >= union * threshold.numerator

    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += linked @ copies[right]
    link_counts[right] += copies[left] @ linked
    sort_order = np.lexsort(
        [tile["name"].field(field_name).to_numpy() for field_name in ("key", "rank")]
    )
    positions, (sources, targets) = np.argsort(sort_order), np.nonzero(linked)
    roots = sort_order[
        _component_roots(
            len(tile), positions[left[sources]], positions[right[targets]]
        )[positions]
    ]
    return pa.table(
        {
            "source": tile["name"],
            "target": tile["name"].take(roots),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _deduplicate_and_sign(
    documents: DataFrame, forest: LSHForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, and the distinct texts with signatures, ``copies``, ``key`` and ``name``.

    ``name`` starts with the text's smallest document id, so the minimum ``name`` in a component gives the cluster id.
    """
    rows = documents.select("doc_id", _fingerprint().alias("fingerprint"), "text")
    signatures = with_text_metrics(
        with_valid_text(rows), forest.sign, SIGNATURE_COLUMNS, ("doc_id", "fingerprint")
    )
    signatures = materialize(signatures, "signatures")
    texts = signatures.groupBy("fingerprint").agg(
        F.min(id_rank()).alias("rank"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("paths", "probe_depth")),
    )
    # The generated keys depend on row order, so materialize them before any downstream use.
    texts = materialize(
        texts.withColumn("key", F.monotonically_increasing_id()),
        "distinct-texts",
        sized_like=signatures,
    )
    return signatures.select("doc_id", "fingerprint"), texts.withColumn(
        "name", F.struct("rank", "key")
    )


def _node_members(
    documents: DataFrame, texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the texts that share a forest node, with their content, as one row per text and distinct ``leader``."""
    contents = documents.select(
        _fingerprint().alias("fingerprint"), "text"
    ).dropDuplicates(["fingerprint"])
    candidates = with_valid_text(
        find_shared_nodes(texts, forest)
        .join(texts, "key")
        .join(contents, "fingerprint")
    )
    candidates = candidates.select(
        "name", "copies", "nodes", "text", F.octet_length("text").alias("size")
    )
    candidates = materialize(candidates, "candidates", sized_like=documents)
    return candidates.withColumn("leader", F.explode(F.array_distinct("nodes.leader")))


def _assign_blocks(
    members: DataFrame, block_texts: int, settled: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each member a ``block``, and return the members along with the leaders that have multiple blocks.

    Each leader's first ``open_blocks`` blocks hold unsettled members. The rest of its ``blocks`` hold ``settled`` ones.
    """

    def count_blocks(condition: Column) -> Column:
        block_fraction = F.greatest(
            F.lit(1 / block_texts), F.least(F.col("size") / _BLOCK_BYTES, F.lit(1.0))
        )
        return F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0)))

    counts = (
        count_blocks(~settled).alias("open_blocks"),
        (count_blocks(~settled) + count_blocks(settled)).alias("blocks"),
    )
    large_groups = materialize(
        members.groupBy("leader")
        .agg(*counts)
        .filter("open_blocks != 1 OR blocks != 1"),
        "blocks",
    )
    with_counts = lookup_join(members, large_groups, "leader", "left").fillna(
        1, ["open_blocks", "blocks"]
    )
    text_hash = F.xxhash64("text")
    open_blocks = F.col("open_blocks")
    block = F.when(
        settled, open_blocks + F.pmod(text_hash, F.col("blocks") - open_blocks)
    )
    return (
        with_counts.withColumn(
            "block", block.otherwise(F.pmod(text_hash, open_blocks))
        ),
        large_groups,
    )


def _links(blocked: DataFrame, partners: Column, forest: LSHForestConfig) -> DataFrame:
    """Pair each member's block with the blocks in ``partners``, verify those tiles, and return the edges."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, forest)

    block_pair = {
        "left_block": F.least("block", "partner"),
        "right_block": F.greatest("block", "partner"),
    }
    # Distribute each leader's tiles round-robin. Hash partitioning would cause skew, with several full tiles per task.
    num_partitions = int(blocked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(
        F.expr("hash(leader) + right_block * (right_block + 1) div 2 + left_block"),
        F.lit(num_partitions),
    )
    return (
        blocked.withColumn("partner", F.explode(partners))
        .withColumns(block_pair)
        .select(
            partition_id.cast("int").alias("task"),
            "leader",
            *block_pair,
            "block",
            "name",
            "copies",
            "nodes",
            "text",
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "leader", *block_pair)
        .applyInArrow(
            verify, f"source {_TEXT_ID_TYPE}, target {_TEXT_ID_TYPE}, links bigint"
        )
    )


def _block_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))


def _verify_remaining_candidates(
    members: DataFrame,
    leaders: DataFrame,
    edges: DataFrame,
    forest: LSHForestConfig,
    block_texts: int,
) -> DataFrame:
    """Verify the candidate pairs of ``leaders``, skipping those within each leader's largest component in ``edges``."""
    labelled_members = with_component(
        lookup_join(members, leaders, "leader"), "name", edges
    )
    members = materialize(labelled_members, "large-groups", sized_like=members)
    component_sizes = members.groupBy("leader", "component").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    settled = F.col("component") == F.col("largest")
    blocked, _ = _assign_blocks(
        lookup_join(members, materialize(largest, "components"), "leader"),
        block_texts,
        settled,
    )
    return _links(
        blocked,
        _block_range(F.when(settled, F.col("open_blocks")).otherwise(F.col("blocks"))),
        forest,
    )


def cluster_near_duplicates(
    documents: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingles have a Jaccard similarity of at least ``forest.threshold``.

    Words are split on ASCII whitespace and lowercased. There are no false positives. Pairs exactly at the threshold
    are found with the forest's target recall, and more similar pairs with higher recall. Counting links within a group
    of near-duplicates is quadratic in its distinct texts; the work is split into tiles of ``block_texts`` squared.

    Returns ``doc_id``, ``class_id`` (the smallest id in the document's connected component) and ``n_links`` (the number
    of other rows it is linked to).

    A text shorter than the shingle width forms a single shingle. Null text is treated as empty, and a text without
    words links only to identical texts. Duplicate rows are linked like any other exact duplicates. Ids only label
    clusters, so they need not be unique; a cluster whose ids are all null has a null ``class_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints, texts = _deduplicate_and_sign(documents, forest)
    blocked, _ = _assign_blocks(
        _node_members(documents, texts, forest), block_texts, settled=F.lit(False)
    )
    edges = materialize(
        _links(blocked, _block_range(F.col("blocks")), forest),
        "links",
        sized_like=texts,
    )
    link_counts = edges.groupBy(F.col("source").alias("name")).agg(
        F.sum("links").alias("links")
    )
    clusters = with_component(
        texts.select("name", "fingerprint", "copies").join(link_counts, "name", "left"),
        "name",
        edges,
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    class_id = F.nullif(F.col("component.rank"), F.lit(NULL_RANK)).alias("class_id")
    return lookup_join(
        fingerprints, clusters.select("fingerprint", class_id, n_links), "fingerprint"
    ).drop("fingerprint")


def drop_near_duplicates(
    documents: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each ``cluster_near_duplicates`` cluster.

    Link counts are not needed here, so large groups of near-duplicates avoid an all-pairs comparison. Their blocks are
    first compared along a chain and a binary tree, in linear time. Only texts still outside the group's largest
    component are then compared with all others. Ties on id are broken arbitrarily.
    """
    _, texts = _deduplicate_and_sign(documents, forest)
    members = _node_members(documents, texts, forest)
    blocked, large_groups = _assign_blocks(members, block_texts, settled=F.lit(False))
    edges = materialize(
        _links(blocked, F.expr(_NEIGHBOUR_BLOCKS_SQL), forest),
        "links",
        sized_like=texts,
    )
    # The first pass already covers every block pair in groups of up to three blocks.
    pending_leaders = large_groups.filter("blocks > 3").select("leader")
    if not pending_leaders.isEmpty():
        extra_edges = _verify_remaining_candidates(
            members, pending_leaders, edges, forest, block_texts
        )
        edges = edges.union(materialize(extra_edges, "links", sized_like=edges))

    clusters = with_component(texts.select("name", "fingerprint"), "name", edges)
    representatives = clusters.filter(F.col("name") == F.col("component")).select(
        "fingerprint"
    )
    # Partial aggregation picks each text's first copy before the shuffle, so heavily duplicated texts shuffle few rows.
    deduplicated = documents.groupBy(_fingerprint().alias("fingerprint")).agg(
        F.min_by(F.struct(documents["*"]), id_rank()).alias("row")
    )
    return deduplicated.join(representatives, "fingerprint", "left_semi").select(
        "row.*"
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, sf_dir))
