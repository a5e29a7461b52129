"""A MinHash LSH forest over distinct texts (Bawa, Condie and Ganesan, 2005).

Every text has a path in each tree: the tree index, then one 16-bit MinHash digit per level. A trie is stored as
its sorted paths, so a node is a run of adjacent paths with a common prefix. Two texts are a candidate pair if they
share a node at the chosen depth in any tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    expand_ranges,
    duplicate_run_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    rolling_hashes,
    run_start_mask,
)
from airtally.llm.batches import Batches, BatchColumns, map_batches
from airtally.llm.texts import Texts, Words, binary_array
from airtally.operators.lookup import lookup_join
from airtally.tables.scratch import materialize

SIGNATURE_COLUMNS = "paths binary, probe_depth int"

_PATH_DIGIT_DTYPE = np.dtype(">u2")
# Prior strength: the theoretical recall is weighted as the number of probes that give this many misses at the target.
_PRIOR_MISSES = 10


def lowercase_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on ASCII whitespace."""
    return Texts.of(pc.utf8_lower(texts)).words()


def build_shingles(
    symbols: np.ndarray, words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts to one shingle, and return the padded symbols and each shingle's text id and start."""
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    padded = np.insert(symbols, np.repeat(words.offsets[1:], padding), 0)
    return (
        padded,
        lengths_to_segment_ids(counts),
        expand_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts),
    )


@dataclass(frozen=True)
class LSHForestConfig:
    """The similarity threshold, shingle width, target recall and dimensions of an LSH forest."""

    threshold: float = 0.8
    width: int = 5
    target_recall: float = 0.99999
    trees: int = 32
    levels: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError("threshold and target recall must lie between 0 and 1")

    def sign(self, texts: pa.Array) -> BatchColumns:
        """Compute each text's MinHash ``paths`` and ``probe_depth``. Both are null for a text without words.

        A text's probe is the least similar neighbour that must still be found: a copy with only a ``threshold``
        fraction of its shingles. The probe depth is the length of the longest prefix that the two share in any tree.
        """
        words = lowercase_words(texts)
        symbols, text_ids, starts = build_shingles(words.hashes(), words, self.width)
        keys = np.sort(
            text_ids.astype(np.uint64) << 32
            | mix64(rolling_hashes(symbols, self.width)[starts]) >> 32
        )
        keys = keys[run_start_mask(keys)]
        sizes = np.bincount((keys >> 32).astype(np.int64), minlength=len(texts))

        # Split each text's hashes into the probe's subset and the rest, so one pass computes both signatures.
        hashes = np.append(keys.astype(np.uint32), np.uint32(0))
        offsets = lengths_to_offsets(sizes)
        probe_sizes = np.ceil(self.threshold * sizes).astype(np.int64)
        split_points = np.append(
            np.column_stack([offsets[:-1], offsets[:-1] + probe_sizes]), offsets[-1]
        )
        multipliers = mix64(np.arange(self.trees * self.levels)).astype(np.uint32) | 1
        minima = np.column_stack(
            [
                np.minimum.reduceat(hashes * factor, split_points)
                for factor in multipliers
            ]
        )
        probe_minima = minima[:-1:2]
        rest_minima = minima[1::2]
        signature = np.where(
            (probe_sizes < sizes)[:, None],
            np.minimum(probe_minima, rest_minima),
            probe_minima,
        )

        shape = (len(texts), self.trees, self.levels)
        depths = (
            np.cumprod((signature == probe_minima).reshape(shape), axis=2)
            .sum(axis=2)
            .max(axis=1)
        )
        paths = np.empty((*shape[:2], 1 + self.levels), _PATH_DIGIT_DTYPE)
        paths[..., 0], paths[..., 1:] = np.arange(self.trees), signature.reshape(shape)
        packed = binary_array(
            paths.tobytes(), np.arange(len(texts) + 1) * paths[0].nbytes
        )
        return [pc.if_else(sizes > 0, packed, None), pa.array(depths, mask=sizes == 0)]

    def depth_for_recall(self, probes_by_depth: dict[int, int]) -> int:
        """Return the greatest prefix depth whose estimated recall meets the target.

        Recall is measured on the probes of all texts. A small corpus has too few probes to observe rare misses, so
        the estimate is smoothed with the theoretical MinHash miss rate as a prior.
        """
        num_probes = sum(probes_by_depth.values())
        prior_weight = _PRIOR_MISSES / (1 - self.target_recall)
        misses = num_probes
        for depth in range(self.levels, 0, -1):
            misses -= probes_by_depth.get(depth, 0)
            ideal_miss_rate = (1 - self.threshold**depth) ** self.trees
            if (
                1
                - (misses + prior_weight * ideal_miss_rate)
                / (num_probes + prior_weight)
                >= self.target_recall
            ):
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )


def _drop_singleton_paths(batches: Batches, depth: int) -> Iterator[BatchColumns]:
    """Drop sorted paths with a unique prefix. Keep each batch's first and last rows, as their nodes may span batches."""
    for batch in batches:
        prefixes = pc.binary_slice(
            batch["path"], 0, (1 + depth) * _PATH_DIGIT_DTYPE.itemsize
        )
        keep_mask = duplicate_run_mask(
            np.append(True, np.asarray(pc.not_equal(prefixes[1:], prefixes[:-1]), bool))
        )
        keep_mask[[0, -1]] = True
        prefixes = prefixes.filter(keep_mask)
        tree_ids = np.frombuffer(
            prefixes.buffers()[2], _PATH_DIGIT_DTYPE, len(prefixes) * (1 + depth)
        )[:: 1 + depth]
        yield [tree_ids.astype(np.int32), prefixes, batch["key"].filter(keep_mask)]


def find_shared_nodes(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return the shared ``nodes`` (tree index, smallest key in the node) of each text ``key`` that has any."""
    signatures = texts.filter(F.isnotnull("probe_depth"))
    depth = config.depth_for_recall(
        dict(signatures.groupBy("probe_depth").count().collect())
    )
    path_bytes = (1 + config.levels) * _PATH_DIGIT_DTYPE.itemsize
    paths = F.array(
        *(
            F.substring("paths", 1 + tree * path_bytes, path_bytes)
            for tree in range(config.trees)
        )
    )
    # Range partitioning on the full path splits a skewed node by its deeper levels, keeping the sort balanced.
    tries = signatures.select(F.explode(paths).alias("path"), "key").orderBy(
        "path", "key"
    )
    pruned = map_batches(
        tries,
        partial(_drop_singleton_paths, depth=depth),
        "tree int, prefix binary, key bigint",
    )
    entries = materialize(pruned, "trie-entries", sized_like=texts)
    nodes = entries.groupBy("prefix").agg(
        F.min("key").alias("leader"), F.count("*").alias("size")
    )
    memberships = lookup_join(
        entries, nodes.filter("size > 1").drop("size"), "prefix", sized_like=entries
    )
    return memberships.groupBy("key").agg(
        F.collect_list(F.struct("tree", "leader")).alias("nodes")
    )
