"""BagMinHash signatures of word shingles (Ertl, KDD 2018), computed inside a task.

Every shingle has a Poisson process of rate 1 for each unit of weight, seeded only by the shingle
and the unit. A point falls into a random slot of the signature, which keeps its earliest. Two bags
then agree in a slot with a probability of exactly their weighted Jaccard similarity.

The units are the leaves of binary trees over the weights (0, 1], (1, 2], (2, 4], (4, 8] and so on.
An inner node is the merged process of its leaves, and is split only while its first point is early
enough to change the signature. The processes of many texts advance together as arrays.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import xxhash

from tidewatch.llm.text import normalize_words

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_SLOT_BITS = 24
_POINTS_PER_BATCH = 2**15


class ShingleBag(NamedTuple):
    """The sorted hashes of a text's different shingles, and how often each occurs."""

    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, text: str, shingle_words: int) -> Self:
        """A text with too few words is one shingle. One without any counts as a single word."""
        words = normalize_words(text).split() or [text.encode()]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = hashes
        for later in range(1, min(shingle_words, len(words))):
            shingles = shingles[:-1] * _STEP + hashes[later:]
        return cls(*np.unique(shingles, return_counts=True))

    def digest(self) -> bytes:
        """Sixteen bytes that only equal bags share."""
        return xxhash.xxh3_128_digest(self.shingles.tobytes() + self.weights.tobytes())

    def elements(self) -> np.ndarray:
        """One hash per occurrence, which makes a set with the same overlaps as the bag."""
        earlier = np.repeat(np.cumsum(self.weights) - self.weights, self.weights)
        occurrence = (np.arange(len(earlier)) - earlier).astype(np.uint64)
        return (np.repeat(self.shingles, self.weights) ^ _mix_bits(occurrence)).view(
            np.int64
        )

    def similarity(self, other: Self) -> float:
        """The sum of the smaller weights over the sum of the larger ones."""
        place = np.searchsorted(other.shingles, self.shingles) % len(other.shingles)
        is_shared = other.shingles[place] == self.shingles
        overlap = np.minimum(self.weights, other.weights[place])[is_shared].sum()
        return overlap / (self.weights.sum() + other.weights.sum() - overlap)


def compute_signatures(bags: Sequence[ShingleBag], slots: int) -> np.ndarray:
    """Per bag and slot, the time of the earliest point."""
    earliest = np.full((len(bags), slots), np.inf)
    owner = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    shingle, weight = (np.concatenate(column) for column in zip(*bags))
    low, width = 0, 1
    while len(owner):
        _run_leaf_processes(
            earliest, *_leaves(earliest.max(axis=1), owner, shingle, weight, low, width)
        )
        low = width = low + width
        owner, shingle, weight = _apply_mask(weight > low, owner, shingle, weight)
    return earliest


def hash_bands(signature_rows: np.ndarray, bands: int) -> np.ndarray:
    """Per signature, one hash for each of ``bands`` equal groups of slots."""
    grouped = signature_rows.view(np.uint64).reshape(len(signature_rows), bands, -1)
    hashes = np.arange(bands, dtype=np.uint64) * _STEP
    for slot in range(grouped.shape[2]):
        hashes = _mix_bits(hashes ^ grouped[:, :, slot])
    return hashes.view(np.int64)


def _leaves(
    deadline: np.ndarray,
    owner: np.ndarray,
    shingle: np.ndarray,
    weight: np.ndarray,
    low: int,
    width: int,
) -> tuple[np.ndarray, ...]:
    """Split the processes of the weights ``(low, low + width]`` down to single units.

    Returns the owner, random state and first point of each unit that its shingle's weight reaches
    and that comes before its bag's deadline.
    """
    state = _mix_bits(shingle + np.uint64(low))
    time = _to_exponential(state) / width
    units = weight - low
    while width > 1:
        owner, state, time, units = _apply_mask(
            time < deadline[owner], owner, state, time, units
        )
        width //= 2
        # The first point belongs to one half. The other has had none, and starts afresh.
        coin = _mix_bits(state + _STEP)
        is_low = (coin & 1) == 0
        afresh = time + _to_exponential(coin) / width
        lower = owner, _mix_bits(state ^ _FIRST), np.where(is_low, time, afresh), units
        upper = (
            owner,
            _mix_bits(state ^ _SECOND),
            np.where(is_low, afresh, time),
            units - width,
        )
        owner, state, time, units = map(
            np.concatenate, zip(lower, _apply_mask(units > width, *upper))
        )
    return _apply_mask(time < deadline[owner], owner, state, time)


def _run_leaf_processes(
    earliest: np.ndarray, owner: np.ndarray, state: np.ndarray, time: np.ndarray
) -> None:
    """Record the points of each process until they come too late for every slot of its bag."""
    slots = earliest.shape[1]
    draws = state[None]
    times = time[None]
    while len(owner):
        slot = (draws & (2**_SLOT_BITS - 1)).view(np.int64) * slots >> _SLOT_BITS
        np.minimum.at(earliest.ravel(), (owner * slots + slot).ravel(), times.ravel())
        in_time = times[-1] < earliest.max(axis=1)[owner]
        owner, state, time = _apply_mask(in_time, owner, state, times[-1])
        # A few processes that must fill a whole signature take many points at once.
        points = np.clip(_POINTS_PER_BATCH // (len(owner) + 1), 1, slots)
        states = state + np.arange(1, points + 1, dtype=np.uint64)[:, None] * _STEP
        state, draws = states[-1], _mix_bits(states)
        times = _to_exponential(draws)
        times[0] += time
        if points > 1:
            np.cumsum(times, axis=0, out=times)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Exponential waiting times from the bits that do not choose the slot."""
    return -np.log(
        ((draws >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def _apply_mask(mask: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    if mask.all():
        return columns
    chosen = np.flatnonzero(mask)
    return tuple(column.take(chosen) for column in columns)
