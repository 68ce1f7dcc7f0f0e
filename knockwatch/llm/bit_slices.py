"""Bit-sliced Hamming distance search: each machine word holds the same bit of 64 fingerprints."""

import numpy as np

from knockwatch.llm.arrays import run_bounds

LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(LANES + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8


def find_component_roots(
    fingerprints: np.ndarray, group_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    Edges connect fingerprints in the same group within Hamming distance ``radius``. Equal ``group_ids``
    must be contiguous. Components are merged incrementally, so the full edge list is never materialised.
    """
    planes = _bit_planes(fingerprints)
    bounds = run_bounds(group_ids)
    group_ends = np.repeat(bounds[1:], np.diff(bounds))
    roots = np.arange(len(fingerprints))
    query_indices = np.flatnonzero(roots + 1 < group_ends)
    blocks = (query_indices + 1) // LANES
    while query_indices.size:
        block_starts = blocks * LANES
        after_query_mask = ~_LOW_LANE_MASKS.take(
            query_indices + 1 - block_starts, mode="clip"
        )
        group_mask = _LOW_LANE_MASKS.take(
            group_ends[query_indices] - block_starts, mode="clip"
        )
        matches, lane_masks = _match_lanes_within_radius(
            planes,
            fingerprints[query_indices],
            blocks,
            after_query_mask & group_mask,
            radius,
        )
        match_indices, lane_indices = np.nonzero(_unpack_bits(lane_masks))
        _union_roots(
            roots,
            query_indices[matches[match_indices]],
            block_starts[matches[match_indices]] + lane_indices,
        )
        has_next_block = block_starts + LANES < group_ends[query_indices]
        query_indices = query_indices[has_next_block]
        blocks = blocks[has_next_block] + 1
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that ``planes[bit, block]`` holds that bit of the block's 64 fingerprints."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _match_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's ``active_lanes``; return the matching query indices and lane masks.

    Each lane has a bit-sliced distance counter, with each bit stored in a separate word. The counter is
    initialised to overflow as soon as the Hamming distance exceeds ``radius``, which deactivates the lane.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(
            len(queries),
            _ALL_LANES_MASK if initial_count >> digit & 1 else 0,
            np.uint64,
        )
        for digit in range(counter_bits)
    ]
    indices = np.arange(len(queries))
    for bit in range(0, 64, 2):
        a, b = (
            planes[plane].take(blocks) ^ ((queries >> plane) & 1) * _ALL_LANES_MASK
            for plane in (bit, bit + 1)
        )
        # A carry-save adder handles two planes with a single carry propagation through the higher bits.
        carry = (a & b) | ((a ^ b) & counters[0])
        counters[0] ^= a ^ b
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active_lanes = active_lanes & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active_lanes)
            indices, queries, blocks, active_lanes = (
                indices[remaining],
                queries[remaining],
                blocks[remaining],
                active_lanes[remaining],
            )
            counters = [counter[remaining] for counter in counters]
            if not remaining.size:
                break
    return indices, active_lanes


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
