"""Shingling, MinHash signatures, and similarity search within a single task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from backtrail.llm.batches import sizes_to_offsets, segment_sums
from backtrail.llm.words import generate_hash_multipliers, split_words

# Prefixes are sized so that two similar signatures share at least this many prefix entries.
_PREFIX_COLLISIONS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 2048
_LISTS_PER_SKIP = 24


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate similarity settings and the candidate filters derived from them.

    Each signature entry encodes a (coordinate, value) pair. Two texts are compared exactly only if
    they share at least `matches` entries, which implies that they share `prefix_collisions` among
    the `prefix_length` rarest entries of each.
    """

    shingle_words: int
    percent: int
    matches: int
    salts: np.ndarray

    @classmethod
    def of(
        cls, shingle_words: int, percent: int, coordinates: int, miss_rate: float
    ) -> "MinHash":
        """Choose `matches` so that recall at `percent` similarity is at least 1 - `miss_rate`."""
        p, n = percent / 100, coordinates
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        matches = sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))
        if shingle_words < 1 or not 0 < percent <= 100 or not matches:
            raise ValueError(
                f"{n} coordinates cannot find {percent}% of {shingle_words}-word runs"
            )
        return cls(
            shingle_words,
            percent,
            matches,
            generate_hash_multipliers(coordinates, seed=3),
        )

    @property
    def coordinates(self) -> int:
        return len(self.salts)

    @property
    def prefix_collisions(self) -> int:
        return min(_PREFIX_COLLISIONS, self.matches)

    @property
    def prefix_length(self) -> int:
        return self.coordinates - self.matches + self.prefix_collisions

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        vocab, word_ids, offsets = split_words(pc.ascii_lower(texts))
        raw = vocab.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))[
            word_ids
        ]
        for start, end in zip(offsets, offsets[1:]):
            shingles = words = hashes[start:end]
            for shift in range(1, min(self.shingle_words, len(words))):
                mixed = shingles[:-1] * _HASH_MULTIPLIER
                shingles = (mixed ^ (mixed >> np.uint64(32))) + words[shift:]
            ordered = np.sort(shingles)
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the salted shingle with the minimum hash for each coordinate."""
        low32 = shingles.astype(np.uint32)
        factors = self.salts.astype(np.uint32)[:, None]
        batch_argmins = [
            start + (factors * low32[start : start + _SHINGLES_PER_STEP]).argmin(axis=1)
            for start in range(0, len(low32), _SHINGLES_PER_STEP)
        ]
        if not batch_argmins:
            return np.zeros(0, np.int64)
        candidates = np.column_stack(batch_argmins)
        argmins = candidates[
            np.arange(len(factors)), (factors * low32[candidates]).argmin(axis=1)
        ]
        return (shingles[argmins] ^ self.salts).view(np.int64)

    def rarest(
        self, sets: Sequence[np.ndarray], shared: np.ndarray, doc_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `shared` shingles in any set's prefix, and whether each is in a core prefix.

        A prefix holds a set's rarest shingles. Similar sets overlap in at least `percent` of the
        larger set and a higher fraction of the smaller, so their rarest common shingle is in the
        prefix of the larger and the shorter core prefix of the smaller. `doc_freqs` holds the
        document frequencies of the shared shingles; all other shingles are rarer.
        """
        order = np.argsort(shared)
        threshold = Fraction(self.percent, 100)
        shared, doc_freqs, masks = (
            shared[order],
            doc_freqs[order],
            np.zeros((2, len(shared)), bool),
        )
        for shingles in sets if len(shared) else ():
            indices = np.searchsorted(shared, shingles[_isin_sorted(shingles, shared)])
            indices = indices[np.argsort(doc_freqs[indices], kind="stable")]
            for mask, min_overlap in zip(
                masks, (threshold, 2 * threshold / (1 + threshold))
            ):
                prefix_size = len(indices) + 1 - math.ceil(min_overlap * len(shingles))
                mask[indices[: max(prefix_size, 0)]] = True
        return shared[masks[0]], masks[1, masks[0]]

    def are_similar(
        self, shingles: np.ndarray, others: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return whether each set in `others` meets the Jaccard threshold with `shingles`."""
        sizes = np.array([len(other) for other in others])
        flattened = np.concatenate(others)
        overlap = segment_sums(
            _isin_sorted(flattened, shingles), sizes_to_offsets(sizes)
        )
        return 100 * overlap >= self.percent * (len(shingles) + sizes - overlap)


class PostingLists:
    """An inverted index over signatures, stored as one sorted array of (entry, signature)."""

    def __init__(self, signatures: np.ndarray):
        self._size = len(signatures)
        self._lists = np.unique(signatures, return_inverse=True)[1].reshape(
            signatures.shape
        )
        self._postings = np.sort(
            self._lists * self._size + np.arange(self._size)[:, None], None
        )
        self._bounds = sizes_to_offsets(np.bincount(self._lists.ravel()))

    def colliding(
        self, probe: int, eligible: np.ndarray, minhash: MinHash
    ) -> np.ndarray:
        """Return eligible signatures that share enough entries with `probe`, most collisions first.

        Only the probe's shortest posting lists (its prefix) are merged. The longer lists are
        binary-searched for the candidates, pruning each as soon as it cannot reach the threshold.
        """
        list_ids = self._lists[probe]
        list_ids = list_ids[
            np.argsort(self._bounds[list_ids + 1] - self._bounds[list_ids])
        ]
        prefix, remaining = np.split(list_ids, [minhash.prefix_length])
        merged = np.concatenate(
            [self._postings[start:end] for start, end in self._ranges(prefix)]
        )
        counts = np.bincount(merged % self._size, minlength=self._size)
        candidates = np.flatnonzero(eligible & (counts >= minhash.prefix_collisions))
        while len(remaining) and len(candidates):
            batch, remaining = np.split(remaining, [_LISTS_PER_SKIP])
            lookup_keys = batch[:, None] * self._size + candidates
            counts[candidates] += _isin_sorted(lookup_keys, self._postings).sum(axis=0)
            candidates = candidates[
                counts[candidates] + len(remaining) >= minhash.matches
            ]
        return candidates[np.argsort(-counts[candidates], kind="stable")]

    def _ranges(self, list_ids: np.ndarray) -> Iterator[tuple[int, int]]:
        return zip(self._bounds[list_ids].tolist(), self._bounds[list_ids + 1].tolist())


def merge_similar_sets(
    sets: Sequence[np.ndarray], roots: np.ndarray, sides: np.ndarray, minhash: MinHash
) -> np.ndarray:
    """Return the minimum root reachable from each set through similar sets or shared roots.

    Only sets on different `sides` are compared, and already connected pairs are skipped.
    """
    index = PostingLists(np.stack([minhash.signature(s) for s in sets]))
    roots = roots.copy()
    for probe in np.argsort(sides, kind="stable"):
        eligible = (sides < sides[probe]) & (roots != roots[probe])
        candidates = index.colliding(probe, eligible, minhash) if eligible.any() else ()
        batch_size = 1
        while len(candidates):
            batch, candidates = np.split(candidates, [batch_size])
            similar = batch[minhash.are_similar(sets[probe], [sets[i] for i in batch])]
            if len(similar):
                merged_roots = roots[[probe, *similar]]
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
                candidates = candidates[roots[candidates] != roots[probe]]
            batch_size *= 8
    return roots


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
