"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

Plane p holds bit p of every fingerprint, packed 64 per word, so one XOR compares that bit across a whole
block. A carry-save adder accumulates the differences, two planes at a time, into counters that are
also bit-sliced. A block is pruned as soon as all its distances exceed the radius.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from touchline.llm.arrays import concat_ranges, split_by_weight

LANES = 64
BLOCKS_PER_STEP = 2**15

_ALL_LANES = ~np.uint64(0)


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, bits: Sequence[int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all index pairs `i < j < stops[i]` within Hamming distance `radius` on `bits`."""
    planes = {bit: _extract_bit_plane(fingerprints, bit) for bit in bits}
    probes = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_blocks = (probes + 1) // LANES
    stop_blocks = (stops[probes] - 1) // LANES + 1
    for batch in split_by_weight(stop_blocks - first_blocks, BLOCKS_PER_STEP):
        probe = np.repeat(probes[batch], stop_blocks[batch] - first_blocks[batch])
        block = concat_ranges(first_blocks[batch], stop_blocks[batch])
        masks = _low_lanes_mask(stops[probe] - block * LANES) & ~_low_lanes_mask(
            probe + 1 - block * LANES
        )
        probe, block, masks = _filter_within_radius(
            fingerprints, planes, radius, probe, block, masks
        )
        set_bits = np.flatnonzero(
            np.unpackbits(masks.astype("<u8").view(np.uint8), bitorder="little")
        )
        yield probe[set_bits // LANES], block[
            set_bits // LANES
        ] * LANES + set_bits % LANES


def _extract_bit_plane(fingerprints: np.ndarray, bit: int) -> np.ndarray:
    bit_values = np.pad(
        (fingerprints >> np.uint64(bit)).astype(np.uint8) & 1,
        (0, -len(fingerprints) % LANES),
    )
    return np.packbits(bit_values, bitorder="little").view("<u8")


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    return np.where(
        count >= LANES,
        _ALL_LANES,
        ~(_ALL_LANES << np.clip(count, 0, LANES - 1).astype(np.uint64)),
    )


def _filter_within_radius(
    fingerprints: np.ndarray,
    planes: dict[int, np.ndarray],
    radius: int,
    probe: np.ndarray,
    block: np.ndarray,
    masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe/block pairs with an active lane within `radius`, along with their updated lane masks."""

    def diff_mask(bit: int) -> np.ndarray:
        return (
            planes[bit][block] ^ (values >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES
        )

    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter = [
        np.full(len(masks), _ALL_LANES * np.uint64(bias >> digit & 1))
        for digit in range(counter_width)
    ]
    values, bits = fingerprints[probe], list(planes)
    while bits and len(masks):
        diff_a = diff_mask(bits.pop())
        diff_b = diff_mask(bits.pop()) if bits else np.uint64(0)
        partial_sum = counter[0] ^ diff_a
        counter[0], carry = (
            partial_sum ^ diff_b,
            counter[0] & diff_a | partial_sum & diff_b,
        )
        for digit in range(1, counter_width):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        masks = masks & ~carry
        if not masks.all():
            active = np.flatnonzero(masks)
            probe, block, masks, values, *counter = (
                array[active] for array in (probe, block, masks, values, *counter)
            )
    return probe, block, masks
