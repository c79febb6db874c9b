"""BagMinHash signatures of multisets, for the weighted Jaccard similarity.

Every element owns a Poisson process over (weight, time), the same in every multiset. An
element of weight w contributes the points below w; each point falls on one of ``size``
places of the signature, and each place keeps its earliest point. Two multisets share the
earliest point of a place with a chance equal to their weighted Jaccard similarity.

Weights are counts, so the process is built strip by strip: [0, 1), [1, 2), [2, 4),
[4, 8) and so on, the last one thinned to the points below w. The points of a strip come in
order of time, so an element stops as soon as its next point is later than all places.
"""

from __future__ import annotations

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
DRAWS = 1 << 15  # points drawn at a time, over all elements


def _turn(number: int) -> np.uint64:
    """``number`` steps of GOLDEN, modulo 2**64."""
    return np.uint64(int(GOLDEN) * number % 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, owners: int, size: int) -> np.ndarray:
    """Signatures of ``owners`` multisets: (owners, size) times of the earliest points.

    ``owner``, ``element`` (64-bit hashes) and ``weight`` (counts from 1) describe one
    distinct element of one multiset each. A place of an empty multiset is infinite.
    """
    lowest = np.full((owners, size), np.inf)
    flat = lowest.ravel()
    # Strip 0 is [0, 1), strip s is [2**(s - 1), 2**s).
    strips = [(owner, mix(element + GOLDEN), np.zeros(len(owner)), np.ones(len(owner)), weight)]
    strip = 1
    while (more := weight > 2 ** (strip - 1)).any():
        low = np.full(more.sum(), 2.0 ** (strip - 1))
        seed = mix(element[more] + _turn(strip + 1))
        strips.append((owner[more], seed, low, low, weight[more]))
        strip += 1
    owner, seed, low, width, weight = (np.concatenate(c) for c in zip(*strips, strict=True))
    time = np.zeros(len(owner))
    turn = 0
    while len(owner):
        # A few elements left have many points to go: they draw several at once.
        turns = min(64, max(1, DRAWS // len(owner)))
        draw = mix(seed[:, None] + GOLDEN * np.arange(turn + 1, turn + turns + 1, dtype=np.uint64))
        turn += turns
        waits = -np.log(((draw >> np.uint64(24)).astype(np.float64) + 0.5) / 2.0**40) / width[:, None]
        waits[:, 0] += time
        times = np.cumsum(waits, axis=1)
        time = times[:, -1]
        place = owner[:, None] * size + ((draw & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        if low.any():  # in strip 0 every point lies below the weight
            level = low[:, None] + width[:, None] * (mix(draw) >> np.uint64(11)).astype(np.float64) / 2.0**53
            kept = (low == 0)[:, None] | (level < weight[:, None])
            np.minimum.at(flat, place[kept], times[kept])
        else:
            np.minimum.at(flat, place.ravel(), times.ravel())
        going = time < lowest.max(1)[owner]
        if not going.all():
            owner, seed, low, width, weight, time = (
                x[going] for x in (owner, seed, low, width, weight, time)
            )
    return lowest
