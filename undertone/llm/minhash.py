"""Compact document fingerprints by one-permutation MinHash, in built-in functions only.

Each shingle is hashed once, and the top bits of the hash choose a bin, which keeps its least hash (Li, Owen and Zhang,
"One Permutation Hashing", 2012). An empty bin borrows from the first filled one along a probe sequence of its own
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only a few low bits of each bin
are stored, and their chance agreement is taken out of the estimate (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lower

from undertone.functions.sql import let
from undertone.llm.documents import quote_identifier, split_words

_RANDOM_PROBES = 8


@dataclass(frozen=True)
class MinHasher:
    """Fingerprints of ``n_bins`` times ``bits`` bits, over the set of a text's lower-cased word shingles."""

    n_bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.n_bins.bit_count() != 1
            or self.n_bins * self.bits < 64
        ):
            raise ValueError(
                "n_bins and bits must be powers of two, with at most 32 bits and at least 64 in all"
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")

    def fingerprint(
        self, docs: DataFrame, *, text: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add each row's fingerprint, an array of longs, without a shuffle. It depends on the whole text and no more.

        A text with too few words is one shingle. So all texts without a word, and null ones, have one fingerprint.
        """
        shingle = ", ".join(
            f"get(words, i + {place})" for place in range(self.shingle_words)
        )
        starts = f"sequence(0, greatest(size(words) - {self.shingle_words}, 0))"
        steps = {
            "words": f"transform({split_words(f'lower({quote_identifier(text)})')}, w -> xxhash64(w))",
            "hashes": f"sort_array(transform({starts}, i -> xxhash64({shingle})))",
            "minima": f"filter(hashes, (h, i) -> i = 0 OR {self._bin('h')} != {self._bin('hashes[i - 1]')})",
            "filled": f"transform(minima, h -> {self._bin('h')})",
            "bins": f"transform(sequence(0, {self.n_bins - 1}), b -> get(minima, int(array_position(filled, b)) - 1))",
            "dense": f"transform(bins, (h, b) -> coalesce(h, {self._borrowed('b')}))",
        }
        expression = self._packed("dense")
        for step, value in reversed(steps.items()):
            expression = let(step, value, expression)
        return docs.withColumn(name, expr(expression))

    def likeness(self, left: str, right: str) -> Column:
        """The Jaccard similarity that two columns of fingerprints suggest, from 0 to 1. Null if either is null."""
        any_bit = " | ".join(
            f"shiftrightunsigned(d, {shift})" for shift in range(self.bits)
        )
        lowest_bits = (
            -1
            if self.bits == 1
            else sum(1 << shift for shift in range(0, 64, self.bits))
        )
        differences = f"zip_with({quote_identifier(left)}, {quote_identifier(right)}, (a, b) -> a ^ b)"
        n_different = f"aggregate({differences}, 0, (n, d) -> n + bit_count(({any_bit}) & {lowest_bits}L))"
        if_unrelated = self.n_bins * (1 - 2**-self.bits)
        return expr(
            let(
                "n",
                n_different,
                f"if(n > {if_unrelated}D, 0D, 1 - n / {if_unrelated}D)",
            )
        )

    def _bin(self, value: str) -> str:
        """Bins follow the order of the signed hashes, so that sorting those groups them."""
        return f"(int(shiftright({value}, {65 - self.n_bins.bit_length()})) + {self.n_bins // 2})"

    def _borrowed(self, empty_bin: str) -> str:
        """After a few random probes the sequence goes on through all bins in a hashed order, so it always ends.

        The value is hashed with the borrowing bin. Otherwise all copies of it would agree by chance at the same time.
        """
        probes = [
            f"bins[int(pmod(xxhash64({empty_bin}, -{n + 1}), {self.n_bins}))]"
            for n in range(_RANDOM_PROBES)
        ]
        rest = f"array_min(transform(minima, m -> (xxhash64({empty_bin}, {self._bin('m')}) AS turn, m AS value))).value"
        return f"xxhash64({empty_bin}, coalesce({', '.join(probes)}, {rest}))"

    def _packed(self, values: str) -> str:
        per_long = 64 // self.bits
        low_bits = 2**self.bits - 1
        fields = (
            f"shiftleft({values}[i + {place}] & {low_bits}L, {place * self.bits})"
            for place in range(per_long)
        )
        return f"transform(sequence(0, {self.n_bins - 1}, {per_long}), i -> {' | '.join(fields)})"


def to_hex(fingerprint: str) -> Column:
    """A column of fingerprints as lower-case hexadecimal text."""
    digits = f"array_join(transform({quote_identifier(fingerprint)}, part -> lpad(hex(part), 16, '0')), '')"
    return lower(expr(digits))
