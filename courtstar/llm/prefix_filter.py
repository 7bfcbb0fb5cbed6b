"""Candidate filters for the set-similarity join, applied to the lines and entries of one task.

With tokens in a global order, rarest first, two sets that meet a Jaccard threshold must share a
prefix token, be of similar size, and have enough tokens left after the first shared token
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The Hamming distance
between their parity bitmaps is also at most the size of their symmetric difference (Sandes et al.,
"Bitmap Filter", 2017). None of these filters produces false negatives. Tokens are represented as
53-bit keys, which is ample to distinguish tokens within a line; a collision between lines only
adds a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from courtstar.llm.arrays import (
    get_bytes_and_offsets,
    distinct_pairs,
    mix64,
    concat_ranges,
    is_run_start,
    iter_weighted_slices,
)

# Bitmap widths in 64-bit words. A pair is compared at the smallest width with one bit per token of
# its larger set, falling back to the largest width.
WIDTHS = (1, 2, 4, 8, 16, 32)

# A probe with more entries than this to compare first checks progressively larger 1-in-n samples.
# Lines in a large near-duplicate cluster thus find their candidates without scanning most of it.
_LARGE_GROUP_SIZE = 64
_PASS_STRIDES = (4_096, 256, 16, 1)
_PAIRS_PER_BATCH = 1 << 15
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# A token key holds the frequency in its high bits and the hash in its low bits. The remaining bits
# of the 64-bit word hold the line index within a sort batch.
_HASH_BITS, _KEY_BITS = 46, 53


def build_entry_dtype(width: int) -> np.dtype:
    """Build the dtype of an entry, which represents one prefix token of one line.

    ``rest`` is the number of tokens remaining in the line, including this one.
    """
    line_fields = [
        ("doc", "<i8"),
        ("place", "<i8"),
        ("size", "<i4"),
        ("bitmap", "<u8", (width,)),
    ]
    return np.dtype([*line_fields, ("rest", "<i4"), ("token", "<u4")])


def hashed_tokens(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes in order, and the offsets at which each line's tokens start."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.ascii_lower(lines), "", " ")
    )
    boundaries = np.flatnonzero(
        np.diff((data == 0x20) | (data - 0x09 < 5), prepend=True)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    # Use an overlapping strided view to read the eight bytes at any offset as one uint64.
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    hashes = mix64(windows[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
    over_8_idx = np.flatnonzero(lengths > 8)
    tails = windows[starts[over_8_idx] + 8] & _BYTE_PREFIX_MASKS.take(
        lengths[over_8_idx] - 8, mode="clip"
    )
    hashes[over_8_idx] = mix64(hashes[over_8_idx] + tails)
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    text = data.tobytes()
    spans = boundaries.reshape(-1, 2)[over_16_idx].tolist()
    hashes[over_16_idx] = [xxh3_64_intdigest(text[start:end]) for start, end in spans]
    return mix64(hashes + lengths.view(np.uint64)), np.searchsorted(starts, offsets)


def iter_prefix_entries(
    lines: pa.RecordBatch, frequencies: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each bitmap width in use, with its prefix entries and their rehashed token keys."""
    tokens, sizes = _sort_tokens_by_frequency(lines["line"], frequencies)
    starts = np.cumsum(sizes) - sizes
    # The smaller set of a pair must share more of its tokens, so a shorter prefix is enough.
    long_prefix_lengths = sizes - _multiply_ceil(sizes, threshold) + 1
    short_prefix_lengths = (
        sizes - _multiply_ceil(sizes, 2 * threshold / (1 + threshold)) + 1
    )

    for width in WIDTHS:
        min_size = 1 if width == WIDTHS[0] else 32 * width + 1
        fits_width = (sizes <= 64 * width) | (width == WIDTHS[-1])
        line_idx = np.flatnonzero(
            fits_width & (sizes >= _multiply_ceil(min_size, threshold))
        )
        if not len(line_idx):
            continue
        bits = (tokens[concat_ranges(starts[line_idx], sizes[line_idx])] >> 20).view(
            np.int64
        ) & 64 * width - 1
        bits += np.repeat(64 * width * np.arange(len(line_idx)), sizes[line_idx])
        parity = (
            np.bincount(bits, minlength=64 * width * len(line_idx)).astype(np.uint8) & 1
        )

        per_line = np.zeros(len(line_idx), build_entry_dtype(width))
        for name in ("doc", "place"):
            per_line[name] = lines[name].to_numpy()[line_idx]
        per_line["size"] = sizes[line_idx]
        per_line["bitmap"] = np.packbits(parity).view("<u8").reshape(-1, width)

        lengths = np.where(
            sizes >= min_size, long_prefix_lengths, short_prefix_lengths
        )[line_idx]
        entries = per_line.repeat(lengths)
        prefix = tokens[concat_ranges(starts[line_idx], lengths)]
        entries["rest"], entries["token"] = (
            entries["size"] - concat_ranges(0, lengths),
            prefix,
        )
        yield width, entries, mix64(prefix)


def find_earlier_candidates(
    probes: np.ndarray, entries: np.ndarray, threshold: Fraction, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe with earlier entries that share its token and pass all filters.

    Returns the probe and entry indices of at most ``limit`` pairs per probe, sorted by probe, and
    a mask of the probes that have more than ``limit`` candidates.
    """
    sizes, remaining = (probes[name].astype(np.int64) for name in ("size", "rest"))
    # Apply the length filter and the probe-side positional filter.
    max_sizes = np.minimum(
        _multiply_floor(sizes, 1 / threshold),
        _multiply_floor(remaining, 1 + 1 / threshold) - sizes,
    )
    min_keys, max_keys = (
        _keys(probes["token"], size)
        for size in (_multiply_ceil(sizes, threshold), max_sizes)
    )
    # The maximum Hamming distance allowed for any size in that range.
    max_distances = _multiply_floor(
        sizes + max_sizes, (1 - threshold) / (1 + threshold)
    )
    max_distances = np.minimum(max_distances, 64 * WIDTHS[-1]).astype(np.int16)
    keys = _keys(entries["token"], entries["size"])
    match_counts = np.zeros(len(probes), np.int64)
    pairs = [(np.zeros(0, np.int64),) * 2]

    def collect_pairs(
        probe_subset: np.ndarray,
        entry_subset: np.ndarray,
        max_group_size: float = np.inf,
    ) -> np.ndarray:
        """Collect candidate pairs and return probes skipped for exceeding ``max_group_size``."""
        starts = np.searchsorted(keys[entry_subset], min_keys[probe_subset])
        counts = (
            np.searchsorted(keys[entry_subset], max_keys[probe_subset], "right")
            - starts
        )
        bitmaps = entries["bitmap"].T.take(entry_subset, axis=1)
        eligible = np.flatnonzero((counts > 0) & (counts <= max_group_size))
        for batch in (
            eligible[span]
            for span in iter_weighted_slices(counts[eligible], _PAIRS_PER_BATCH)
        ):
            probe_idx = probe_subset[batch]
            repeats = counts[batch]
            entry_idx = concat_ranges(starts[batch], repeats)
            distances = np.zeros(len(entry_idx), np.int16)
            for probe_bits, entry_bits in zip(
                probes["bitmap"][probe_idx].T, bitmaps, strict=True
            ):
                distances += np.bitwise_count(
                    probe_bits.repeat(repeats) ^ entry_bits.take(entry_idx)
                )
            pair_idx = np.flatnonzero(
                distances <= max_distances[probe_idx].repeat(repeats)
            )
            probe_idx = probe_idx.repeat(repeats)
            # Rank each probe's pairs by distance, as the closest are likeliest to pass verification.
            pair_idx = pair_idx[
                np.argsort(
                    probe_idx[pair_idx] << 16 | distances[pair_idx], kind="stable"
                )
            ]
            probe_idx = probe_idx[pair_idx]
            entry_idx = entry_subset[entry_idx[pair_idx]]
            passed = _passes_candidate_filters(
                probes.take(probe_idx),
                entries.take(entry_idx),
                distances[pair_idx],
                threshold,
            )
            probe_idx = probe_idx[passed]
            entry_idx = entry_idx[passed]
            within_limit = (
                match_counts[probe_idx]
                + np.arange(len(probe_idx))
                - np.searchsorted(probe_idx, probe_idx)
                < limit
            )
            np.add.at(match_counts, probe_idx, 1)
            pairs.append((probe_idx[within_limit], entry_idx[within_limit]))
        return probe_subset[counts > max_group_size]

    entry_order = np.argsort(keys)
    deferred = collect_pairs(
        entry_order if probes is entries else np.argsort(min_keys),
        entry_order,
        _LARGE_GROUP_SIZE,
    )
    sample_hashes = mix64(
        mix64(entries["doc"].astype(np.uint64)) + entries["place"].astype(np.uint64)
    )
    for stride in _PASS_STRIDES if len(deferred) else ():
        is_sampled = sample_hashes[entry_order] & stride - 1 == 0
        collect_pairs(
            deferred[match_counts[deferred] <= limit], entry_order[is_sampled]
        )
        entry_order = entry_order[~is_sampled]
    return (
        *distinct_pairs(*map(np.concatenate, zip(*pairs, strict=True))),
        match_counts > limit,
    )


def _sort_tokens_by_frequency(
    lines: pa.Array, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct token keys, rarest first, and the distinct count per line."""
    hashes, offsets = hashed_tokens(lines)
    keys = frequencies.take(hashes.view(np.int64) & len(frequencies) - 1).astype(
        np.uint64
    )
    keys = keys << _HASH_BITS | hashes >> 64 - _HASH_BITS
    keys |= (np.arange(len(lines), dtype=np.uint64) << _KEY_BITS).repeat(
        np.diff(offsets)
    )
    for batch in np.split(keys, offsets[:: 1 << 64 - _KEY_BITS]):
        batch.sort()
    distinct = np.flatnonzero(is_run_start(keys))
    return keys[distinct] & (1 << _KEY_BITS) - 1, np.diff(
        np.searchsorted(distinct, offsets)
    )


def _passes_candidate_filters(
    later: np.ndarray, earlier: np.ndarray, distances: np.ndarray, threshold: Fraction
) -> np.ndarray:
    total_size = later["size"].astype(np.int64) + earlier["size"]
    min_overlap = _multiply_ceil(total_size, threshold / (1 + threshold))
    same_doc = earlier["doc"] == later["doc"]
    in_order = np.where(
        same_doc, earlier["place"] < later["place"], earlier["doc"] < later["doc"]
    )
    return (
        in_order
        & (earlier["rest"] >= min_overlap)
        & (distances <= total_size - 2 * min_overlap)
    )


def _keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return tokens.astype(np.uint64) << 32 | np.clip(sizes, 0, None).astype(np.uint64)


def _multiply_floor(values: np.ndarray | int, factor: Fraction) -> np.ndarray:
    return values * factor.numerator // factor.denominator


def _multiply_ceil(values: np.ndarray | int, factor: Fraction) -> np.ndarray:
    return -_multiply_floor(-values, factor)
