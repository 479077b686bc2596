"""Synthetic test documents, including the edge cases that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "n_words kept rejected_by digest document identity repeat position row size node component signature block tokens "
    "words counts token_ids n_tokens fingerprint labels score host paths page header body span _salt _block"
).split() + ["dotted.name", "Queue"]

_SYLLABLES = "ka lo mi ne su ta ri po ven dor".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate deterministic text from random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def reference_split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null and duplicate IDs, texts and sources, plus empty, blank, short, long and Unicode texts."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \n\t\r\x0b\x0c ", "a"),
        (4, "One", "b"),
        (5, "Über\u00a0naïve 東京 😀\x00\x1c\x85 x\u2028y \ufeffZ", "b"),
        (6, generate_text(6, 60_000), "c"),
        (7, "ab" * 20_000, "c"),
        (8, generate_text(8), None),
        (8, generate_text(8), None),
        (9, generate_text(8), "a"),
        (None, generate_text(10), "b"),
        (None, None, None),
        (-(2**63), generate_text(11), ""),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a multi-partition documents DataFrame, by default with extra columns to test for name collisions."""
    extra_columns = [
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicting_columns
    ]
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3).select("*", *extra_columns)
    )


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search(
        "EvalPython|InArrow|InPandas|WindowPython|AggregatePython",
        get_executed_plan(df),
    )
