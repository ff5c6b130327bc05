"""Shingle sets, MinHash signatures, and an inverted-index similarity join within a size-bounded tile of texts."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from cytoweave.arrow import to_list_array
from cytoweave.llm.words import (
    WHITESPACE_LOWER_TABLE,
    Words,
    distinct,
    gram_hashes,
    gram_numbers,
    split_words,
)

_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHashSettings:
    """Configuration for MinHash near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.
    Only pairs whose signatures collide on enough of their `n_coordinates` coordinates are compared. The false negative
    rate is at most `miss_rate` for a pair exactly at the threshold and drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Shingles need a word, and threshold and miss_rate must lie between 0 and 1."
            )
        if self.min_collisions < 1:
            raise ValueError("This threshold and miss_rate need more coordinates.")

    @cached_property
    def min_collisions(self) -> int:
        """Minimum signature collisions for a candidate pair: the `miss_rate` quantile of the binomial distribution."""
        n, p = self.n_coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per coordinate, each defining a permutation of the 64-bit shingle hashes."""
        return (
            np.random.default_rng(self.seed).integers(
                1 << 63, size=self.n_coordinates, dtype=np.uint64
            )
            * 2
            + 1
        )

    def shingle_hashes(self, words: Words) -> list[np.ndarray]:
        """Return each text's shingle hashes in order. Hashes are used only to generate or prune candidate pairs."""
        return self._shingles(words, words.hashes(), gram_hashes)

    def shingle_numbers(self, words: Words) -> list[np.ndarray]:
        """Return each text's shingles in order, as integer IDs that are collision-free within this batch of texts."""
        return self._shingles(words, words.numbers(), gram_numbers)

    def _shingles(
        self, words: Words, word_values: np.ndarray, ngram_fn: Callable
    ) -> list[np.ndarray]:
        """Build each text's shingles, padding short texts to one full shingle. Texts without words yield none."""
        width, counts = self.shingle_words, words.counts
        pad_lengths = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        shingles = ngram_fn(
            np.insert(word_values, np.repeat(words.bounds[1:], pad_lengths), 0), width
        )
        bounds = pairwise([0, *np.cumsum(counts + pad_lengths).tolist()])
        return [shingles[start : max(start, end - width + 1)] for start, end in bounds]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the low 32 bits of the minimum permuted hash for each coordinate."""
        min_hashes = np.full(self.n_coordinates, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = np.multiply.outer(
                self.multipliers, shingles[start : start + _SHINGLES_PER_STEP]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(np.int32)

    def sketch(self, batch: pa.RecordBatch) -> dict:
        """Compute each text's distinct shingle count, signature, and case- and whitespace-normalized SHA-256 digest."""
        words = split_words(batch["text"], WHITESPACE_LOWER_TABLE)
        texts = (
            words.data[start:end] for start, end in pairwise(words.origins.tolist())
        )
        return {
            "n_shingles": [
                len(distinct(shingles)) for shingles in self.shingle_numbers(words)
            ],
            "set_digest": pa.array([hashlib.sha256(text).digest() for text in texts]),
            "signature": np.stack(
                [self.signature(shingles) for shingles in self.shingle_hashes(words)]
            ),
        }

    def holds(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * self.ratio.denominator
            >= union_sizes * self.ratio.numerator
        )


def link_tile(
    tile: pa.Table, shingle_sets: EncodedShingleSets, similarity: MinHashSettings
) -> np.ndarray:
    """Cluster a tile by verified matches and return the lowest row index in each row's connected component.

    Each row has a ``side``, ``prefix`` and ``signature``, plus a corresponding set in `shingle_sets`. Candidates are
    earlier rows from other sides, found by merging the short posting lists of the row's prefix tokens. Long posting
    lists are skipped; their collisions are counted from the candidates' signatures instead. Candidates with enough
    collisions are verified against their full shingle sets, in descending order of collisions, until all remaining
    candidates are already in the row's component.
    """
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    sides = tile["side"].to_numpy()
    roots = np.arange(len(tile))
    postings: dict[int, int] = defaultdict(int)

    for row, prefix in enumerate(tile["prefix"].to_numpy()):
        candidate_bitmap = 0
        for token in prefix.tolist():
            candidate_bitmap |= postings[token]
            postings[token] |= 1 << row
        if not candidate_bitmap:
            continue
        candidates = _set_bit_indices(candidate_bitmap)
        candidates = candidates[sides[candidates] != sides[row]]
        collisions = (signatures[candidates] == signatures[row]).sum(axis=1)
        candidates = candidates[
            np.argsort(-collisions)[
                : np.count_nonzero(collisions >= similarity.min_collisions)
            ]
        ]
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            matches = batch[similarity.holds(*shingle_sets.overlaps(row, batch))]
            if len(matches):
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
                candidates = candidates[roots[candidates] != roots[row]]
    return roots


def _set_bit_indices(bitmap: int) -> np.ndarray:
    packed = np.frombuffer(
        bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


class EncodedShingleSets:
    """Dictionary-encoded shingle sets, so intersections can be counted by array lookup. Every text must have words."""

    def __init__(self, texts: pa.ChunkedArray, similarity: MinHashSettings) -> None:
        words = split_words(texts, WHITESPACE_LOWER_TABLE)
        shingles = similarity.shingle_numbers(words)
        codes, vocabulary = pd.factorize(np.concatenate(shingles))
        self._vocabulary = np.zeros(len(vocabulary), np.uint64)
        self._vocabulary[codes] = np.concatenate(similarity.shingle_hashes(words))
        sets = [
            distinct(text_codes)
            for text_codes in np.split(
                codes, np.cumsum([len(ids) for ids in shingles[:-1]], dtype=int)
            )
        ]
        self._numbers = np.concatenate(sets)
        self.sizes = np.array([len(members) for members in sets])
        self._sets = np.split(self._numbers, np.cumsum(self.sizes[:-1]))
        self._marks = np.zeros(len(self._vocabulary), np.int32)

    def beyond(self, index: int) -> pa.Array:
        """Return the difference between each set and the set at `index`, as shingle hashes."""
        is_novel = np.isin(self._numbers, self._sets[index], invert=True)
        lengths = np.add.reduceat(
            is_novel, np.cumsum(self.sizes) - self.sizes, dtype=int
        )
        return to_list_array(
            self._vocabulary[self._numbers[is_novel]].view(np.int64), lengths
        )

    def overlaps(
        self, index: int, other_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the set at `index` with each set at `other_indices`."""
        sizes = self.sizes[other_indices]
        members = np.concatenate([self._sets[i] for i in other_indices.tolist()])
        self._marks[self._sets[index]] = 1
        intersection_sizes = np.add.reduceat(
            self._marks[members], np.cumsum(sizes) - sizes
        )
        self._marks[self._sets[index]] = 0
        return intersection_sizes, sizes + self.sizes[index] - intersection_sizes
