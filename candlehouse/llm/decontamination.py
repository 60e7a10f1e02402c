"""Detect benchmark contamination in training documents with spaced-seed hashing, tolerating word substitutions.

Window positions are assigned round-robin to k + 2 classes. Each mask selects two classes and ignores the rest, so
for any k substituted words, at least one mask excludes them all. Every mask of every window produces a seed hash. A
Bloom filter of the benchmark's seeds selects candidate passages before the shuffle. Their seeds are joined with the
benchmark's, and the two windows of each match are compared word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.llm.batches import (
    Ragged,
    map_texts,
    ragged_ranges,
    broadcast_with_code,
    split_batches,
    sanitize_text,
)
from candlehouse.llm.documents import KEY_TYPE, document_key, exclude_by_keys
from candlehouse.llm.scratch import broadcast_if_small, materialize, staging
from candlehouse.llm.words import NormalizedWords, generate_odd_multipliers
from candlehouse.operators.lookup import join_dimension

_WORD_DTYPE = np.dtype("<u8")
_WINDOWS_PER_BATCH = 8192
# The Bloom filter sets four bits of one 64-bit cell per seed. Past its 64 MB cap, only the false positive rate grows.
_CELLS_PER_SEED = 4
_MAX_CELL_BITS = 23
_BIT_SHIFTS = (8, 14, 20, 26)


@dataclass(frozen=True)
class MatchConfig:
    """Overlap criteria: `window` consecutive words of a benchmark item, with at most `substitutions` changed.

    Words are case-folded runs of letters and digits. An item shorter than the window must appear in full, with the
    substitution limit scaled proportionally and rounded down. Items under `shortest_item` words are ignored because
    they would match by chance.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8

    def __post_init__(self):
        if (
            not 0 <= self.substitutions <= self.window - 2
            or not 2 <= self.shortest_item <= self.window
        ):
            raise ValueError(
                "A window must hold the shortest item, and two words beside its substitutions."
            )

    def seeds(self, words: np.ndarray, length: int) -> list[np.ndarray]:
        """Return one array per mask, holding the hash of the `length`-word window starting at each position."""
        class_hashes = np.zeros(
            (self.substitutions * length // self.window + 2, len(words)), np.uint64
        )
        for position, multiplier in enumerate(
            generate_odd_multipliers(length, seed=length)
        ):
            shifted = words[position:]
            class_hashes[position % len(class_hashes), : len(shifted)] += (
                shifted * multiplier
            )
        return [left + right for left, right in combinations(class_hashes, 2)]


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Return each document span that overlaps an item of `benchmark` (`item_id`, `text`).

    Each row has `doc_id`, `item_id`, the span's zero-based offsets in the document (`first_word`) and in the item
    (`item_first_word`), and its length in `words`. Duplicate documents are reported once, and items with the same words
    are deduplicated to the smallest id. Items with a null id are still searched; null and empty texts never match.
    """
    overlaps = _compute_overlaps(documents, benchmark, config, summarised=False)
    return overlaps.selectExpr(
        "key.doc_id",
        "item_id",
        "passage_start + place AS first_word",
        "item_first_word",
        "words",
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Return each input row's `doc_id`, a `contaminated` flag, and a summary of its `find_overlaps` results.

    The summary has the number of `overlaps`, the word count of the `longest_overlap`, and that overlap's `item_id`.
    Ties are broken by the smallest `item_id`.
    """
    overlap_stats = _summarise_overlaps(
        _compute_overlaps(documents, benchmark, config, summarised=True), "key"
    )
    summary = broadcast_if_small(
        materialize(overlap_stats.withColumnRenamed("words", "longest_overlap"))
    )
    report = (
        documents.select(document_key())
        .join(summary, "key", "left")
        .fillna(0, ["overlaps", "longest_overlap"])
    )
    contaminated = (F.col("overlaps") > 0).alias("contaminated")
    return report.select(
        "key.doc_id", contaminated, "overlaps", "longest_overlap", "item_id"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Drop the documents in which `find_overlaps` finds a match, preserving all columns."""
    return exclude_by_keys(
        documents, _compute_overlaps(documents, benchmark, config, summarised=True)
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig, summarised: bool
) -> DataFrame:
    """Materialize the overlapping spans of each candidate passage, with its document `key` and `passage_start`.

    Each distinct passage is verified once, however many documents contain it. If `summarised`, its spans are aggregated
    to one row, which also avoids a many-to-many join between the documents and items that share it.
    """
    with staging(documents.sparkSession) as stage:
        items = stage(_deduplicate_items(benchmark, config))
        lengths = [length for (length,) in items.select("length").distinct().collect()]
        item_seeds = stage(
            _explode_windows(items, config).toDF(
                "item_id", "item_place", "seed", "item_words"
            )
        )
        passages = stage(
            _find_candidate_passages(
                documents, _build_bloom_filter(item_seeds), lengths, config
            )
        )
        distinct_passages = passages.select("passage", "words").dropDuplicates(
            ["passage"]
        )
        passages_with_lengths = distinct_passages.withColumn(
            "length", F.explode(F.lit(lengths).cast("array<int>"))
        )
        passage_seeds = stage(
            _explode_windows(
                passages_with_lengths.withColumnRenamed("passage", "id"), config
            )
        )
        spans = _merge_matched_windows(
            _verify_matches(
                join_dimension(passage_seeds, item_seeds, ["seed"], "id"), config
            )
        )
        overlaps = stage(_summarise_overlaps(spans, "passage") if summarised else spans)
        return materialize(
            join_dimension(passages.drop("words"), overlaps, ["passage"], "key")
            .dropna(subset="words")
            .distinct()
        )


def _summarise_overlaps(spans: DataFrame, group_col: str) -> DataFrame:
    longest_first = F.struct(-F.col("words"), F.isnull("item_id"), "item_id")
    return spans.groupBy(group_col).agg(
        F.sum("overlaps").alias("overlaps"),
        F.max("words").alias("words"),
        F.min_by("item_id", longest_first).alias("item_id"),
    )


def _deduplicate_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    word_hashes = map_texts(
        lambda texts: NormalizedWords(texts).hashes().to_binary(), "text", "binary"
    )
    hashed_items = benchmark.select(
        F.col("item_id").cast("bigint"), word_hashes.alias("words")
    )
    items = hashed_items.groupBy("words").agg(F.min("item_id").alias("id"))
    length = F.least(
        (F.length("words") / _WORD_DTYPE.itemsize).cast("int"), F.lit(config.window)
    )
    return items.withColumn("length", length).filter(
        F.col("length") >= config.shortest_item
    )


def _explode_windows(df: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode rows (`id`, `words`, `length`) into one row per mask for each window of that length."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            words = Ragged.from_binary(batch["words"], _WORD_DTYPE)
            lengths = batch["length"].to_numpy()
            row_indices = words.rows()
            positions = words.places()
            for length in np.unique(lengths).tolist():
                seeds_by_mask = config.seeds(words.values, length)
                valid_starts = np.flatnonzero(
                    (lengths[row_indices] == length)
                    & (positions + length <= words.lengths[row_indices])
                )
                for starts in np.split(
                    valid_starts,
                    range(_WINDOWS_PER_BATCH, len(valid_starts), _WINDOWS_PER_BATCH),
                ):
                    ids = batch["id"].take(row_indices[starts])
                    windows = _extract_word_spans(words, starts, starts + length)
                    for seeds in seeds_by_mask:
                        columns = [
                            ids,
                            positions[starts],
                            seeds[starts].view(np.int64),
                            windows,
                        ]
                        yield pa.record_batch(
                            columns, names=["id", "place", "seed", "words"]
                        )

    return df.mapInArrow(
        explode_batches, "id bigint, place bigint, seed bigint, words binary"
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    cell_bits = min(
        (_CELLS_PER_SEED * item_seeds.count() + 1).bit_length(), _MAX_CELL_BITS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        item_seeds.groupBy(F.shiftrightunsigned("seed", 64 - cell_bits))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << cell_bits, np.int64)
    bloom_filter[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that may be in the Bloom filter."""
    cells = bloom_filter.take(
        (seeds >> 65 - len(bloom_filter).bit_length()).view(np.int64)
    )
    positions = np.flatnonzero(cells != 0)
    for shift in _BIT_SHIFTS:
        positions = positions[
            cells[positions] >> (seeds[positions] >> shift & 63) & 1 == 1
        ]
    return positions


def _find_candidate_passages(
    documents: DataFrame,
    bloom_filter: np.ndarray,
    lengths: list[int],
    config: MatchConfig,
) -> DataFrame:
    """Extract the passages of each document that are covered by windows with a seed in the Bloom filter."""
    filter_bc = broadcast_with_code(documents.sparkSession, bloom_filter)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = NormalizedWords(batch["text"]).hashes()
            row_indices = words.rows()
            # Entry i is true if a candidate window contains both word i - 1 and word i.
            continues_passage = np.zeros(len(row_indices) + 1, bool)
            for length in lengths:
                starts = np.concatenate(
                    [
                        _probe_bloom_filter(filter_bc.value, seeds)
                        for seeds in config.seeds(words.values, length)
                    ]
                )
                starts = starts[
                    starts + length <= words.offsets[row_indices[starts] + 1]
                ]
                for offset in range(1, length):
                    continues_passage[starts + offset] = True
            first_indices, last_indices = (
                np.flatnonzero(np.diff(continues_passage)).reshape(-1, 2).T
            )
            rows = row_indices[first_indices]
            columns = [
                batch["key"].take(rows),
                first_indices - words.offsets[rows],
                _extract_word_spans(words, first_indices, last_indices + 1),
            ]
            yield pa.record_batch(columns, names=["key", "passage_start", "words"])

    texts = documents.select(document_key(), sanitize_text().alias("text"))
    passages = texts.mapInArrow(
        scan_batches, f"key {KEY_TYPE}, passage_start bigint, words binary"
    )
    return passages.withColumn("passage", F.xxhash64("words"))


def _extract_word_spans(
    words: Ragged, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    indices = ragged_ranges(starts, ends - starts)
    return Ragged(words.values[indices.values], indices.offsets).to_binary()


def _verify_matches(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Keep the candidate pairs whose word-level Hamming distance is within the limit for their window length."""
    word_size = _WORD_DTYPE.itemsize
    starts = range(1, config.window * word_size, word_size)
    distance = sum(
        (
            F.substring("words", pos, word_size)
            != F.substring("item_words", pos, word_size)
        ).cast("int")
        for pos in starts
    )
    candidates_with_length = candidates.withColumn(
        "length", F.expr(f"length(words) div {word_size}")
    )
    return candidates_with_length.filter(
        distance * config.window <= config.substitutions * F.col("length")
    )


def _merge_matched_windows(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows that align a passage with an item at the same shift."""
    alignment_cols = ["id", "item_id", "shift"]
    windows = matches.selectExpr(
        "id", "item_id", "item_place - place AS shift", "place", "length"
    ).distinct()
    window_spec = Window.partitionBy(*alignment_cols).orderBy("place")
    is_new_span = F.col("place") > F.lag(F.col("place") + F.col("length")).over(
        window_spec
    )
    with_span_ids = windows.withColumn("opens", is_new_span).withColumn(
        "stretch", F.count_if("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy(*alignment_cols, "stretch").agg(
        F.min("place").alias("place"),
        F.expr("max(place + length) - min(place) AS words"),
    )
    return spans.selectExpr(
        "id AS passage",
        "item_id",
        "place",
        "place + shift AS item_first_word",
        "words",
        "1 AS overlaps",
    )
