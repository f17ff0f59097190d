"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "en": "th er on an ing wh sh ly ed ou".split(),
    "de": "sch ung keit ein ver ü ä tz pf ge".split(),
    "fr": "eau aux é è oi ment que elle ç ier".split(),
    "es": "ción ñ ado rr os ue ez í ja mi".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key row others fingerprint component_id routes removed_spans kept_text ids decoded n_tokens"
    " score lang_pred draw rank copy group features kept distance words similarity contaminated"
    " digest size payload position state segment chunk n_words main_text variant count long_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "a",
    "  two  spaces  ",
    "12 + 3!",
    "\x00",
    "😀 漢字 ñ x",
]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate pseudo-words resembling ``lang``, with random sentence and line breaks."""
    rng = random.Random(seed)

    def generate_word() -> str:
        stem = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        return stem + rng.choices([" ", ". ", ".\n"], [88, 10, 2])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict mapping the first column to a tuple of the remaining columns."""
    return {row[0]: tuple(row[1:]) for row in df.collect()}
