"""Lossless feature bundling, which packs the bins of several tree inputs into one byte.

The two inputs of a numeric feature are correlated, and many inputs have low cardinality, so few bin combinations occur.
Dictionary-encoding those combinations roughly halves the data that each pass reads and aggregates.
"""

from typing import NamedTuple

import numpy as np

MAX_BINS = 256


class Bundles:
    """Binned inputs encoded as `codes`, shaped (bundles, rows). Indexing by input position decodes that input's bins.

    Each input's row in `layout` holds its code-to-bin lookup table, followed by its bundle's index and maximum code.
    """

    def __init__(self, codes: np.ndarray, layout: np.ndarray):
        self.codes = codes
        self.layout = layout.reshape(-1, MAX_BINS + 2)
        self._decoded = {}
        self.shape = len(self.layout), codes.shape[1]

    @classmethod
    def of(cls, bins: np.ndarray, share: bool = True) -> "Bundles":
        """Encode an (inputs, rows) bin matrix. With `share`, merge adjacent inputs, then lowest-cardinality bundles."""
        bundles = [
            _Bundle(values, {input_idx: np.arange(int(values.max()) + 1)})
            for input_idx, values in enumerate(bins)
        ]
        if share:
            bundles = _merge_bundles(
                sorted(_merge_bundles(bundles), key=lambda bundle: bundle.n_codes)
            )
        layout = np.zeros((len(bins), MAX_BINS + 2), np.uint16)
        for bundle_idx, bundle in enumerate(bundles):
            for input_idx, lookup in bundle.bins.items():
                layout[input_idx, : len(lookup)], layout[input_idx, MAX_BINS:] = (
                    lookup,
                    (bundle_idx, len(lookup) - 1),
                )
        return cls(np.stack([bundle.codes for bundle in bundles]), layout)

    def __getitem__(self, place: int) -> np.ndarray:
        if place not in self._decoded:
            bundle_idx = self.layout[place, MAX_BINS]
            lookup = self.layout[place, :MAX_BINS].astype(np.uint8)
            self._decoded[place] = np.frombuffer(
                self.codes[bundle_idx].tobytes().translate(lookup), np.uint8
            )
        return self._decoded[place]

    def first_codes(self) -> np.ndarray:
        """Return each bundle's start offset in the concatenated code space, followed by the total code count."""
        sizes = np.zeros(len(self.codes) + 1, np.intp)
        sizes[self.layout[:, -2] + 1] = self.layout[:, -1] + 1
        return sizes.cumsum()

    def by_bin(self, code_histograms: np.ndarray, n_bins: int) -> np.ndarray:
        """Convert histograms over the concatenated code space into histograms over (input, bin) pairs."""
        input_indices, codes = np.nonzero(np.arange(MAX_BINS) <= self.layout[:, -1:])
        source_indices = self.first_codes()[self.layout[input_indices, -2]] + codes
        target_indices = input_indices * n_bins + self.layout[input_indices, codes]
        bin_histograms = np.zeros(
            (len(code_histograms), len(self.layout) * n_bins), np.int64
        )
        for bin_histogram, code_histogram in zip(bin_histograms, code_histograms):
            np.add.at(
                bin_histogram, target_indices, code_histogram.take(source_indices)
            )
        return bin_histograms


class _Bundle(NamedTuple):
    """One bundle's per-row codes and its code-to-bin lookup tables, keyed by input index."""

    codes: np.ndarray
    bins: dict[int, np.ndarray]

    @property
    def n_codes(self) -> int:
        return len(next(iter(self.bins.values())))


def _merge_bundles(bundles: list[_Bundle]) -> list[_Bundle]:
    """Greedily merge each bundle into the previous one if their distinct code pairs can be encoded in one byte."""
    merged = bundles[:1]
    for bundle in bundles[1:]:
        pair_codes = merged[-1].codes.astype(np.uint16) * MAX_BINS + bundle.codes
        is_observed = np.bincount(pair_codes) > 0
        if is_observed.sum() > MAX_BINS:
            merged.append(bundle)
        else:
            sources = zip(
                (merged[-1], bundle), divmod(np.flatnonzero(is_observed), MAX_BINS)
            )
            bins = {
                input_idx: lookup[codes]
                for source, codes in sources
                for input_idx, lookup in source.bins.items()
            }
            merged[-1] = _Bundle(
                (is_observed.cumsum() - 1).astype(np.uint8).take(pair_codes), bins
            )
    return merged
