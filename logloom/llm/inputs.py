"""Read corpus tables from a data directory and load tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logloom.llm.frames import configure_session
from logloom.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, pages, conversations or benchmark."""
    return configure_session(spark).read.parquet(table_path(data_dir, table_name))


def read_tokenizer(filename: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a file from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()
