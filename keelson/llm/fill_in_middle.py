"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), implemented with Arrow kernels.

Each text is split into units, and two random split points divide them into prefix, middle and suffix. The segments are
marked with sentinels and the middle is moved to the end, so that a left-to-right model learns infilling. Random draws
are derived from a hash of the document id, so task retries are deterministic. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.text import column_named, null_to_empty

PREFIX, MIDDLE, SUFFIX = range(3)

# Output formats: plain text, or a FIM format with its segment order.
PLAIN = "plain"
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

# Unit delimiters. An empty delimiter makes each code point a unit.
LINES = "\n"
PARAGRAPHS = "\n\n"
WORDS = " "
CHARACTERS = ""

_OUTPUT_COLUMNS = {
    "n_units": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "string",
}
_DRAWS = ("first_cut", "second_cut", "whether", "which_form")
_HEX_DIGITS_PER_DRAW = 8


@dataclass(frozen=True)
class Infilling:
    """FIM settings: `rate_percent` of texts are transformed, and `spm_percent` of those put the suffix first.

    `sentinels` precede the prefix, middle and suffix respectively. They must not overlap, or one could appear by
    accident at a segment boundary.
    """

    unit_end: str = LINES
    rate_percent: int = 50
    spm_percent: int = 50
    seed: int = 0
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if not (0 <= self.rate_percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percentages must lie between 0 and 100")
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if nested or any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        ):
            raise ValueError("no sentinel may contain another, or end as one begins")


def fill_in_middle(
    docs: DataFrame,
    config: Infilling = Infilling(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply the FIM transformation, adding `output`, `form`, `n_units`, `prefix_chars` and `middle_chars`.

    A text stays `plain`, with null segment lengths, if it is not sampled, is empty or contains a sentinel. Null text is
    treated as empty, and texts are never truncated. Equal split points give an empty middle. Rows with the same id,
    including null, get the same random draws, so duplicate rows get the same result. Empty input produces an empty
    result. Existing columns with the output names are overwritten, and all others pass through.
    """

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_COLUMNS.items())
    )
    def transform_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, draws in batches:
            for batch_slice in arrays.text_slices(texts, arrays.BATCH_BYTES):
                yield _rearrange(
                    texts[batch_slice].cast(pa.string()), draws[batch_slice], config
                )

    result = transform_batches(
        null_to_empty(column_named(text)),
        _seeded_draws(column_named(doc_id), config.seed),
    )
    return docs.withColumns({name: result[name] for name in _OUTPUT_COLUMNS})


def restore_original_text(
    output: Column, form: Column, config: Infilling = Infilling()
) -> Column:
    """Reconstruct the original text from the output of `fill_in_middle`."""
    restored = F.when(form == PLAIN, output)
    for name, order in FORMS.items():
        segments = {
            role: F.substring_index(output, config.sentinels[role], -1)
            for role in order
        }
        for role, next_role in zip(order, order[1:]):
            segments[role] = F.substring_index(
                segments[role], config.sentinels[next_role], 1
            )
        restored = restored.when(
            form == name, F.concat(segments[PREFIX], segments[MIDDLE], segments[SUFFIX])
        )
    return restored


def _seeded_draws(doc_id: Column, seed: int) -> Column:
    """Derive pseudorandom unsigned 32-bit integers from the SHA-256 of `<seed>:<id>`."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), null_to_empty(doc_id.cast("string"))), 256
    )
    groups = (
        F.substring(digest, 1 + _HEX_DIGITS_PER_DRAW * i, _HEX_DIGITS_PER_DRAW)
        for i in range(len(_DRAWS))
    )
    return F.struct(
        *[
            F.conv(group, 16, 10).cast("long").alias(name)
            for name, group in zip(_DRAWS, groups)
        ]
    )


def _rearrange(texts: pa.Array, draws: pa.Array, config: Infilling) -> pa.Array:
    first_split, second_split, sample_draw, form_draw = (
        draws.field(name).to_numpy() for name in _DRAWS
    )
    units = _split(texts, config.unit_end)
    n_units = pc.list_value_length(units).to_numpy().astype(np.int64)
    segments = _pieces(
        units,
        *np.sort([first_split % (n_units + 1), second_split % (n_units + 1)], axis=0),
    )

    has_sentinel = reduce(
        pc.or_, (pc.match_substring(texts, sentinel) for sentinel in config.sentinels)
    )
    is_plain = pc.or_(
        has_sentinel, (n_units == 0) | (sample_draw % 100 >= config.rate_percent)
    )
    form = pc.if_else(
        is_plain, PLAIN, pc.if_else(form_draw % 100 < config.spm_percent, "spm", "psm")
    )
    output = texts
    for name, order in FORMS.items():
        with_sentinels = [
            part for role in order for part in (config.sentinels[role], segments[role])
        ]
        output = pc.if_else(
            pc.equal(form, name),
            pc.binary_join_element_wise(*with_sentinels, ""),
            output,
        )
    sizes = [
        pc.if_else(is_plain, None, pc.utf8_length(segments[role]).cast(pa.int64()))
        for role in (PREFIX, MIDDLE)
    ]
    return pa.StructArray.from_arrays(
        [n_units, form, *sizes, output], list(_OUTPUT_COLUMNS)
    )


def _split(texts: pa.Array, delimiter: str) -> pa.Array:
    """Split each text into a list of non-empty units, keeping their trailing delimiters."""
    if delimiter == CHARACTERS:
        data, offsets = arrays.flat_bytes(texts)
        starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return arrays.to_list_array(
            arrays.to_binary_array(data, starts).cast(pa.string()),
            np.searchsorted(starts, offsets),
        )
    lists = pc.split_pattern(texts, delimiter)
    parts, parents, ordinals = _flatten(lists)
    is_last = pc.equal(pc.add(ordinals, 1), pc.list_value_length(lists).take(parents))
    units = pc.binary_join_element_wise(parts, pc.if_else(is_last, "", delimiter), "")
    return _rebuild_lists(units, parents, pc.not_equal(units, ""), len(texts))


def _pieces(
    lists: pa.Array, prefix_ends: np.ndarray, middle_ends: np.ndarray
) -> list[pa.Array]:
    """Return each text's prefix, middle and suffix. A unit's role is the number of split points before it."""
    units, parents, ordinals = _flatten(lists)
    after_split = (
        pc.greater_equal(ordinals, pc.take(ends, parents)).cast(pa.int8())
        for ends in (prefix_ends, middle_ends)
    )
    roles = pc.add(*after_split)
    by_role = (
        _rebuild_lists(units, parents, pc.equal(roles, role), len(lists))
        for role in (PREFIX, MIDDLE, SUFFIX)
    )
    return [pc.binary_join(segment_units, "") for segment_units in by_role]


def _flatten(lists: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the flattened items, their parent list indices and their positions within those lists."""
    items = pc.list_flatten(lists)
    parents = pc.list_parent_indices(lists)
    return (
        items,
        parents,
        pc.subtract(np.arange(len(items)), lists.offsets.take(parents)),
    )


def _rebuild_lists(
    items: pa.Array, parents: pa.Array, mask: pa.Array, n_lists: int
) -> pa.Array:
    """Rebuild the list array from the items selected by `mask`."""
    offsets = np.searchsorted(parents.filter(mask).to_numpy(), np.arange(n_lists + 1))
    return arrays.to_list_array(items.filter(mask), offsets)
