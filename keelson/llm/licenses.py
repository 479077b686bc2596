"""Detect licence notices in texts, using fuzzy matching to tolerate typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, so at least one seed must match exactly. A single Aho-Corasick
pass finds the seeds of all phrases, and only a small window around each hit is verified with the regex library's
fuzzy matching. No shuffle is needed.

Texts are normalised before matching: A-Z are lower-cased, and non-alphanumeric ASCII characters are word separators.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from keelson.llm import arrays


class Notice(NamedTuple):
    """A lower-case phrase to match, its licence label, and the maximum edit distance allowed."""

    phrase: str
    label: str
    max_edits: int = 0


# Phrases from common licences. Short codes must match exactly, since they can differ by a single letter.
NOTICES = (
    Notice("all rights reserved", "reserved", 2),
    Notice("general public license", "gpl", 2),
    Notice("lesser general public license", "lgpl", 2),
    Notice("affero general public license", "agpl", 2),
    Notice("gnu free documentation license", "gfdl", 3),
    Notice("apache license", "apache", 1),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("mit license", "mit"),
    Notice("under the mit license", "mit", 1),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("bsd license", "bsd"),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("cc by", "cc-by"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("cc by sa", "cc-by-sa"),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("cc0 1 0", "cc0"),
    Notice("released into the public domain", "public-domain", 3),
)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        **dict.fromkeys(["edits", "word", "start", "end"], pa.int64()),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text"
) -> DataFrame:
    """Add `n_words`, `notices`, `labels` (distinct, sorted and comma-separated) and a `score` from 0 to 1.

    Each notice has a `label`, `phrase` and `edits`, the index of its first `word`, and a half-open span from `start` to
    `end` in code points of the original text. Indices are 0-based. Every exact match is reported. The score is
    1 - edits / phrase length for the best match, or 0 if nothing matches.

    Null texts are treated as empty and have no notices. Texts are never truncated, duplicate rows are scanned
    independently, and empty input gives an empty result. Existing columns with the output names are overwritten.
    """
    result = arrays.apply_text_udf(
        NoticeMatcher(notices).scan,
        text,
        from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
    )
    scores = F.transform(
        result["notices"],
        lambda notice: 1 - notice["edits"] / F.length(notice["phrase"]),
    )
    summary = {
        "labels": join_labels(result["notices"]),
        "score": F.coalesce(F.array_max(scores), F.lit(0.0)),
    }
    return docs.withColumns(
        {"n_words": result["n_words"], "notices": result["notices"], **summary}
    )


def join_labels(notices: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")


class NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]):
        if not notices or any(
            len(notice.phrase) <= notice.max_edits for notice in notices
        ):
            raise ValueError(
                "there must be notices, each with more characters than allowed edits"
            )
        self._seeds = ahocorasick.Automaton()
        for notice in notices:
            padded = f" {notice.phrase} "
            seed_offsets = (
                np.linspace(0, len(padded), notice.max_edits + 2).astype(int).tolist()
            )
            for start, end in zip(seed_offsets, seed_offsets[1:]):
                self._seeds.add_word(
                    padded[start:end],
                    [*self._seeds.get(padded[start:end], []), (notice, end)],
                )
        self._seeds.make_automaton()
        self._patterns = {
            notice: regex.compile(
                rf"(?b)(?<= )(?! )(?:{regex.escape(notice.phrase)}){{e<={notice.max_edits}}}(?<! ) "
            )
            for notice in notices
        }
        self._in_word = np.array(
            [byte > 0x7F or chr(byte).isalnum() for byte in range(256)]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        data, offsets = arrays.flat_bytes(pc.ascii_lower(padded))
        in_word = self._in_word[data]
        ends_word = ~in_word & np.roll(in_word, 1)
        # Keep each text's words, with a single space before, between and after them.
        keep_mask = in_word | ends_word
        keep_mask[offsets[:-1]] = True
        spaced = np.where(in_word, data, ord(" "))
        results = []
        for span in map(slice, offsets, offsets[1:]):
            normalised = spaced[span][keep_mask[span]].tobytes().decode()
            matches = sorted(self._search(normalised))
            offset_map = (
                np.flatnonzero(keep_mask[span][data[span] & 0xC0 != 0x80]) - 1
                if matches
                else None
            )
            results.append(
                (
                    np.count_nonzero(ends_word[span]),
                    list(_locate_matches(matches, normalised, offset_map)),
                )
            )
        return pa.array(results, _SCAN_RESULT_TYPE)

    def _search(self, text: str) -> Iterator[tuple[int, int, int, Notice]]:
        """Yield (start, end, edits, notice), skipping fuzzy matches that overlap a better match of the same notice."""
        candidate_starts: dict[Notice, set[int]] = {}
        for last_index, seed_entries in self._seeds.iter(text):
            for notice, seed_end in seed_entries:
                candidate_starts.setdefault(notice, set()).add(
                    last_index + 2 - seed_end
                )
        for notice, starts in candidate_starts.items():
            covered: set[int] = set()
            matches = {self._verify(text, notice, start) for start in starts} - {None}
            for edits, start, end in sorted(matches):
                if not edits or covered.isdisjoint(range(start, end)):
                    covered.update(range(start, end))
                    yield start, end, edits, notice

    def _verify(
        self, text: str, notice: Notice, start: int
    ) -> tuple[int, int, int] | None:
        end = start + len(notice.phrase)
        max_edits = notice.max_edits
        if start > 0 and text.startswith(f" {notice.phrase} ", start - 1):
            return 0, start, end
        window_start = max(start - max_edits - 1, 0)
        match = self._patterns[notice].search(text[window_start : end + max_edits + 1])
        return match and (
            sum(match.fuzzy_counts),
            window_start + match.start(),
            window_start + match.end() - 1,
        )


def _locate_matches(
    matches: Sequence[tuple[int, int, int, Notice]],
    text: str,
    offset_map: np.ndarray | None,
) -> Iterator[tuple]:
    """Yield sorted matches with their word indices and spans. `offset_map` maps normalised offsets to original ones."""
    word_index, prev_start = -1, 0
    for start, end, edits, notice in matches:
        word_index = word_index + text.count(" ", prev_start, start)
        prev_start = start
        yield notice.label, notice.phrase, edits, word_index, offset_map[
            start
        ], offset_map[end - 1] + 1
