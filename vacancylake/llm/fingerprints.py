"""Compact fingerprints for estimating the similarity of two texts.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once, the hash's leading
bits select a bin, and each bin keeps its minimum hash. An empty bin is filled from a non-empty one, chosen
by its own sequence of random probes (optimal densification; Shrivastava, 2017). Only a few low bits of each
bin are stored, and the estimate corrects for random collisions (b-bit MinHash; Li and König, 2010).
Uses only built-in Spark expressions and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.once import evaluate_once
from vacancylake.llm.texts import lower_ascii, extract_words

# Maximum probes per empty bin. If all miss, few bins are non-empty, so those are ranked directly instead.
_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins`` values of ``bits`` bits each, over shingles of ``shingle_words`` words.

    Text is split on whitespace, with ASCII letters lowercased. A text shorter than a shingle counts as one
    shingle, so null, empty and blank texts share a fingerprint. With the defaults, a fingerprint takes 128 bytes
    and has a standard error below 0.04.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64 bits, with 16 bits at most"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as an array of longs."""
        hashes = evaluate_once(extract_words(lower_ascii(text)), self._sorted_hashes)
        return evaluate_once(evaluate_once(hashes, self._minima), self._packed)

    def add_to(self, documents: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column computed from the full ``text``, replacing any column of that name.

        The fingerprint depends only on the text, so equal texts have equal fingerprints. Empty input produces
        empty output.
        """
        return documents.withColumn("fingerprint", self.fingerprint("text"))

    def likeness(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles, from 0 to 1; null if either fingerprint is null."""
        lsb_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(lsb_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(fingerprint, other, count_mismatches),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        random_mismatches = self.bins * (1 - 2.0**-self.bits)
        return evaluate_once(
            1 - mismatches / random_mismatches,
            lambda score: F.when(score < 0, 0.0).otherwise(score),
        )

    def _bin(self, shingle_hash: Column) -> Column:
        """Map a hash to its bin index, preserving sort order."""
        return (
            F.shiftright(shingle_hash, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _sorted_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.sort_array(
            F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
            )
        )

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each non-empty bin, in bin order."""
        return F.filter(
            hashes,
            lambda value, idx: ~self._bin(value).eqNullSafe(
                self._bin(F.get(hashes, idx - 1))
            ),
        )

    def _packed(self, minima: Column) -> Column:
        def pad_empty_bins(value: Column, idx: Column) -> Column:
            gap = self._bin(value) - F.coalesce(
                self._bin(F.get(minima, idx - 1)) + 1, F.lit(0)
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), gap), F.array(value)
            )

        def pack(bin_values: Column) -> Column:
            def append_bin(packed: Column, bin_idx: Column) -> Column:
                value = F.coalesce(
                    F.get(bin_values, bin_idx),
                    self._borrowed(bin_idx, bin_values, minima),
                )
                return F.shiftleft(packed, self.bits).bitwiseOR(
                    value.bitwiseAND(2**self.bits - 1)
                )

            bins_per_long = 64 // self.bits
            return F.transform(
                F.lit(list(range(0, self.bins, bins_per_long))),
                lambda start: F.aggregate(
                    F.sequence(start, start + bins_per_long - 1),
                    F.lit(0).cast("long"),
                    append_bin,
                ),
            )

        return evaluate_once(F.flatten(F.transform(minima, pad_empty_bins)), pack)

    def _borrowed(self, bin_idx: Column, bin_values: Column, minima: Column) -> Column:
        """Return an empty bin's densified value, rehashed with the bin index to keep random collisions independent."""
        probes = (
            F.get(bin_values, self._bin(F.xxhash64(F.lit(attempt), bin_idx)))
            for attempt in range(_PROBES)
        )
        ranked = F.transform(
            minima,
            lambda value: F.array(
                F.xxhash64(F.lit(-1), bin_idx, self._bin(value)), value
            ),
        )
        return F.xxhash64(F.coalesce(*probes, F.array_min(ranked)[1]), bin_idx)


def to_hex(fingerprint: Column | str) -> Column:
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )
