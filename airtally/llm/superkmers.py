"""Super-k-mer partitioning: co-locate equal windows of a corpus without shuffling one row per window.

A window's minimiser is the smallest hash among its short sub-windows. It depends only on the window's content, so
equal windows have equal minimisers, and adjacent windows usually share one. Each run of windows with the same
minimiser is shuffled as a single string to that minimiser's bucket, where the windows are compared exactly. This
shuffles about three times the text size, compressed, regardless of window width (Li et al., "Memory Efficient Minimum
Substring Partitioning", 2013). Hashes are only used to assign buckets, so collisions cannot affect the result.

Two techniques limit bucket skew:

- Identical runs are deduplicated map-side before the shuffle, and again while a bucket is read. Only one copy is
  retained, so a text with a billion copies contributes no more than any other.
- A minimiser inside boilerplate is shared by many distinct runs. These hot minimisers (``crowded``) are detected up
  front, and their windows fall back to longer minimisers, up to the whole window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    expand_ranges,
    find,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    rolling_hashes,
    run_start_mask,
    sliding_window_min,
)
from airtally.llm.batches import (
    Batches,
    BatchColumns,
    map_batches,
    estimate_num_partitions,
    total_text_bytes,
    iter_text_slices,
)
from airtally.llm.corpus import with_document_keys
from airtally.llm.texts import Texts, binary_array, flatten_strings
from airtally.tables.scratch import materialize

BUCKET_BYTES = 32 * 2**20

# Approximate ratio of the total size of a text's runs to the size of the text.
_RUN_EXPANSION_FACTOR = 3.3
# Bytes of input text whose runs are deduplicated and compressed together.
_SHUFFLE_BLOCK_TEXT_BYTES = 8 * 2**20
_HASH_CHUNK_SIZE = 2**15
_SHUFFLE_BLOCKS_PER_CHUNK = 16
# Above this many buckets, each task processes several sequentially, and Spark's sort spills the pending ones to disk.
MAX_TASKS = 100_000
# Each bucket is sub-partitioned by minimiser into up to this many slots, sorted separately to keep work arrays small.
_NUM_SLOTS = 64
# Sample one in this many documents to detect hot minimisers. They affect only the partitioning, never the result.
_SAMPLING_STRIDE = 64
_MAX_HOT_MINIMISERS_PER_LENGTH = 500_000

_LOCATION_DTYPE = np.dtype(
    [("rank", "i8"), ("tag", "i8"), ("start", "i4"), ("windows", "i4"), ("slot", "u1")]
)
_SPAN_SCHEMA = "rank bigint, tag bigint, start bigint, end bigint"


class Tokens(NamedTuple):
    """Tokenized texts: an integer per token, each text's token range, and a function that packs ranges as strings."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pack: Callable[[np.ndarray, np.ndarray], pa.Array]


@dataclass(frozen=True)
class WindowRule:
    """Defines how texts are split into windows and which occurrences of a duplicate window count as repeats.

    ``find_repeats`` takes the distinct packed runs in corpus order, the number of windows in each, and the width. It
    returns the indices of the repeats among all those windows, in ascending order.
    """

    width: int
    minimiser: int
    spare_first: bool
    tokenize: Callable[[Texts], Tokens]
    find_repeats: Callable[[pa.Array, np.ndarray, int], np.ndarray]

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser <= self.width:
            raise ValueError(
                "a window needs at least one token, and must hold its minimiser"
            )

    @property
    def longer_minimisers(self) -> list[int]:
        """The fallback minimiser lengths for windows with a hot minimiser, in ascending order."""
        length_diff = self.width - self.minimiser
        return sorted(
            {self.width - length_diff // 2, self.width - length_diff // 8, self.width}
            - {self.minimiser}
        )


class _Runs(NamedTuple):
    places: np.ndarray
    packed: pa.Array

    @classmethod
    def joining(cls, parts: list[Self]) -> Self:
        return cls(
            np.concatenate([part.places for part in parts]),
            pa.concat_arrays([part.packed for part in parts]),
        )

    def take(self, indices: np.ndarray) -> Self:
        return self._make([self.places[indices], self.packed.take(indices)])


def _compute_minimisers(
    symbols: np.ndarray, rule: WindowRule, crowded: np.ndarray
) -> np.ndarray:
    """Return each window's minimiser, falling back to longer lengths while it is in the hot set ``crowded``."""

    def compute_for_length(length: int) -> np.ndarray:
        return sliding_window_min(
            rolling_hashes(symbols, length), rule.width - length + 1
        )

    minimisers = compute_for_length(rule.minimiser)
    for length in rule.longer_minimisers if len(crowded) else ():
        run_starts = np.flatnonzero(run_start_mask(minimisers))
        is_hot = find(crowded, minimisers[run_starts]) >= 0
        if not is_hot.any():
            break
        minimisers = np.where(
            np.repeat(is_hot, np.diff(run_starts, append=len(minimisers))),
            compute_for_length(length),
            minimisers,
        )
    return minimisers


def _minimiser_changes(
    symbols: np.ndarray, rule: WindowRule, crowded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the minimiser changes, and its new value at each position."""
    positions = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(symbols) - rule.width + 1, _HASH_CHUNK_SIZE):
        minimisers = _compute_minimisers(
            symbols[chunk_start : chunk_start + _HASH_CHUNK_SIZE + rule.width - 1],
            rule,
            crowded,
        )
        change_indices = np.flatnonzero(run_start_mask(minimisers))
        positions.append(chunk_start + change_indices)
        values.append(minimisers[change_indices])
    positions = np.concatenate(positions)
    values = np.concatenate(values)
    is_change = run_start_mask(values)
    return positions[is_change], values[is_change]


def _split_into_runs(
    batch: pa.RecordBatch, rule: WindowRule, crowded: np.ndarray
) -> tuple[_Runs, np.ndarray]:
    """Split a batch's texts into runs and return them with their minimisers. Every window is in exactly one run."""
    tokens = rule.tokenize(Texts.of(batch["text"]))
    change_positions, minimisers = _minimiser_changes(tokens.symbols, rule, crowded)
    window_ends = np.maximum(tokens.ends - rule.width + 1, tokens.starts)
    boundaries = np.sort(np.concatenate([change_positions, tokens.starts, window_ends]))
    text_ids = np.searchsorted(tokens.starts, boundaries[:-1], "right") - 1
    window_counts = np.where(
        boundaries[:-1] < window_ends[text_ids], np.diff(boundaries), 0
    )

    # The minimiser of a periodic text may never change, so cap each run at ``rule.width`` windows.
    runs_per_segment = -(-window_counts // rule.width)
    segment_ids = lengths_to_segment_ids(runs_per_segment)
    run_starts = boundaries[segment_ids] + rule.width * expand_ranges(
        0, runs_per_segment
    )
    text_ids = text_ids[segment_ids]
    minimisers = minimisers[np.searchsorted(change_positions, run_starts, "right") - 1]

    locations = np.empty(len(segment_ids), _LOCATION_DTYPE)
    locations["rank"], locations["tag"] = (
        batch["rank"].to_numpy()[text_ids],
        batch["tag"].to_numpy()[text_ids],
    )
    locations["start"] = run_starts - tokens.starts[text_ids]
    locations["windows"] = np.minimum(
        boundaries[segment_ids + 1] - run_starts, rule.width
    )
    locations["slot"] = mix64(minimisers) % _NUM_SLOTS
    return (
        _Runs(
            locations,
            tokens.pack(run_starts, run_starts + locations["windows"] + rule.width - 1),
        ),
        minimisers,
    )


def _deduplicate_runs(runs: _Runs, rule: WindowRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct run, in corpus order, and the locations of whole-run repeats."""
    sort_keys = [runs.places[name] for name in ("start", "tag", "rank")]
    order = np.lexsort(sort_keys)
    order = order[run_start_mask(*(column[order] for column in sort_keys))]
    content_ids = runs.packed.dictionary_encode().indices.to_numpy()[order]
    _, first_indices, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    is_repeat = counts[content_ids] > 1
    if rule.spare_first:
        is_repeat[first_indices] = False
    return order[np.sort(first_indices)], runs.places[order[is_repeat]]


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices, in ascending order."""
    order = np.argsort(values, kind="stable")
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(values[order])), len(order)]
    ):
        yield int(values[order[start]]), order[start:stop]


def _partition_runs(
    batches: Batches, rule: WindowRule, crowded: np.ndarray, num_buckets: int
) -> Iterator[BatchColumns]:
    """Yield one compressed shuffle block of distinct runs per bucket and input slice.

    Runs already known to be repeats are emitted as locations only, without text, and are partitioned by document.
    """
    compress = zstandard.ZstdCompressor(level=4).compress
    for batch in iter_text_slices(batches, _SHUFFLE_BLOCK_TEXT_BYTES):
        parts, minimisers = zip(
            *(
                _split_into_runs(part, rule, crowded)
                for part in iter_text_slices([batch])
            )
        )
        runs = _Runs.joining(parts)
        minimisers = np.concatenate(minimisers)
        del parts
        distinct_indices, repeat_locations = _deduplicate_runs(runs, rule)
        blocks = []
        for bucket, indices in _group_indices_by_value(
            mix64(minimisers[distinct_indices]) // _NUM_SLOTS % num_buckets
        ):
            locations, packed = runs.take(distinct_indices[indices])
            data, offsets = flatten_strings(packed)
            sizes = np.diff(offsets).astype(np.int32)
            blocks.append(
                (
                    bucket,
                    compress(locations.tobytes()),
                    compress(sizes.tobytes()),
                    compress(data),
                )
            )
        for bucket, indices in _group_indices_by_value(
            repeat_locations["tag"] % num_buckets
        ):
            blocks.append(
                (bucket, compress(repeat_locations[indices].tobytes()), b"", b"")
            )
        if blocks:
            yield [list(column) for column in zip(*blocks)]


def _find_repeats_in_runs(runs: _Runs, rule: WindowRule) -> np.ndarray:
    """Return the location of each range of consecutive repeated windows in the given distinct runs."""
    repeat_indices = rule.find_repeats(runs.packed, runs.places["windows"], rule.width)
    window_offsets = lengths_to_offsets(runs.places["windows"])
    run_ids = np.searchsorted(window_offsets, repeat_indices, "right") - 1
    range_starts = np.flatnonzero(
        run_start_mask(run_ids, repeat_indices - np.arange(len(repeat_indices)))
    )
    locations = runs.places[run_ids[range_starts]]
    locations["start"] += (
        repeat_indices[range_starts] - window_offsets[run_ids[range_starts]]
    )
    locations["windows"] = np.diff(range_starts, append=len(repeat_indices))
    return locations


def _find_bucket_repeats(
    blocks: Iterator[dict], rule: WindowRule, bucket_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the locations of the repeats in one bucket.

    The buffer is deduplicated as it grows, so memory use scales with the bucket's distinct runs.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    buffered_runs = []
    buffered_bytes = 0
    dedup_threshold = 2 * bucket_bytes
    while chunk := list(islice(blocks, _SHUFFLE_BLOCKS_PER_CHUNK)):
        yield np.frombuffer(
            b"".join(
                decompress(block["places"]) for block in chunk if not block["sizes"]
            ),
            _LOCATION_DTYPE,
        )
        locations, sizes, data = (
            b"".join(decompress(block[field]) for block in chunk if block["sizes"])
            for field in ("places", "sizes", "packed")
        )
        packed = binary_array(data, lengths_to_offsets(np.frombuffer(sizes, np.int32)))
        buffered_runs.append(_Runs(np.frombuffer(locations, _LOCATION_DTYPE), packed))
        buffered_bytes += len(data)
        if buffered_bytes > dedup_threshold:
            runs = _Runs.joining(buffered_runs)
            distinct_indices, repeat_locations = _deduplicate_runs(runs, rule)
            yield repeat_locations
            buffered_runs = [runs.take(distinct_indices)]
            buffered_bytes = buffered_runs[0].packed.nbytes
            dedup_threshold = max(dedup_threshold, 2 * buffered_bytes)
    runs = _Runs.joining(buffered_runs)
    buffered_runs.clear()
    num_active_slots = min(_NUM_SLOTS, 1 + _NUM_SLOTS * buffered_bytes // BUCKET_BYTES)
    for _, indices in _group_indices_by_value(runs.places["slot"] % num_active_slots):
        slot_runs = runs.take(indices)
        distinct_indices, repeat_locations = _deduplicate_runs(slot_runs, rule)
        yield np.concatenate(
            [
                repeat_locations,
                _find_repeats_in_runs(slot_runs.take(distinct_indices), rule),
            ]
        )


def _reduce_buckets(
    batches: Batches, rule: WindowRule, bucket_bytes: int
) -> Iterator[BatchColumns]:
    """Yield the repeated spans for each bucket in a partition. Input rows must be grouped by bucket."""
    blocks = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, bucket_blocks in groupby(blocks, itemgetter("bucket")):
        for locations in filter(
            len, _find_bucket_repeats(bucket_blocks, rule, bucket_bytes)
        ):
            starts = locations["start"].astype(np.int64)
            yield [
                locations["rank"].copy(),
                locations["tag"].copy(),
                starts,
                starts + locations["windows"] + rule.width - 1,
            ]


def find_hot_minimisers(
    keyed_df: DataFrame, rule: WindowRule, threshold_bytes: int
) -> np.ndarray:
    """Return the sorted minimisers whose distinct runs are estimated to exceed ``threshold_bytes``.

    The result is capped at 12 MB.
    """

    def extract_runs(batches: Batches, crowded: np.ndarray) -> Iterator[BatchColumns]:
        for batch in iter_text_slices(batches):
            runs, minimisers = _split_into_runs(batch, rule, crowded)
            yield [minimisers.view(np.int64), runs.packed]

    sample_df = keyed_df.filter(F.pmod("tag", F.lit(_SAMPLING_STRIDE)) == 0)
    hot_minimisers = np.empty(0, np.uint64)
    for _ in rule.longer_minimisers:
        top_minimisers = (
            map_batches(
                sample_df,
                partial(extract_runs, crowded=hot_minimisers),
                "minimiser bigint, packed binary",
            )
            .select("minimiser", F.xxhash64("packed"), F.length("packed").alias("size"))
            .distinct()
            .groupBy("minimiser")
            .agg((F.sum("size") * _SAMPLING_STRIDE).alias("size"))
            .filter(F.col("size") > threshold_bytes)
            .orderBy(F.desc("size"))
            .limit(_MAX_HOT_MINIMISERS_PER_LENGTH)
            .toArrow()
        )
        if not len(top_minimisers):
            break
        hot_minimisers = np.union1d(
            hot_minimisers, top_minimisers["minimiser"].to_numpy().view(np.uint64)
        )
    return hot_minimisers


def with_repeated_spans(
    documents: DataFrame, rule: WindowRule, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``spans``, the token ranges of each document's repeated windows.

    Spans are unordered and unmerged, and null for a document with no repeats. The number of buckets scales with the
    corpus size, so that a task holds about ``bucket_bytes`` of runs in memory.
    """
    spark = documents.sparkSession
    keyed_df = with_document_keys(documents)
    num_buckets = estimate_num_partitions(
        spark, _RUN_EXPANSION_FACTOR * total_text_bytes(keyed_df), bucket_bytes
    )
    hot_minimisers_bc = spark.sparkContext.broadcast(
        find_hot_minimisers(keyed_df, rule, bucket_bytes // 16)
    )
    blocks_df = map_batches(
        keyed_df.drop("doc_id"),
        lambda batches: _partition_runs(
            batches, rule, hot_minimisers_bc.value, num_buckets
        ),
        "bucket int, places binary, sizes binary, packed binary",
    ).repartitionById(min(num_buckets, MAX_TASKS), "bucket")
    if num_buckets > MAX_TASKS:
        blocks_df = blocks_df.sortWithinPartitions("bucket")
    spans_df = map_batches(
        blocks_df,
        partial(_reduce_buckets, rule=rule, bucket_bytes=bucket_bytes),
        _SPAN_SCHEMA,
    )
    doc_spans_df = spans_df.groupBy("rank", "tag").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    doc_spans_df = materialize(doc_spans_df, "repeats", sized_like=keyed_df)
    return keyed_df.join(doc_spans_df, ["rank", "tag"], "left").select(
        "doc_id", "text", "spans"
    )
