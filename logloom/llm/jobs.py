"""Jobs that run each corpus operator on a full table and return one report row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import chat_format, html_extraction, language_id, piece_encoding, warc
from logloom.llm.decontamination import flag_contaminated
from logloom.llm.frames import sanitize_text
from logloom.llm.inputs import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    read_tokenizer,
)
from logloom.llm.near_dedup import find_near_duplicate_groups
from logloom.llm.quality import evaluate_quality
from logloom.llm.substring_dedup import remove_repeated_passages
from logloom.llm.token_counts import CountingVocabulary, count_tokens
from logloom.sources.scratch import new_output_folder

# DuckDB reference query for the expected output of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, stored_id, NULL) AS refers_to
FROM (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS stored_id,
           payload_bytes >= 1000 AND page_id < stored_id AS is_revisit
    FROM pages
)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with main-content markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    weights = html_extraction.fit_content_weights(
        html_extraction.label_by_markup(pages)
    )
    return html_extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text used for the loss."""
    template = chat_format.INSTRUCTION_TEMPLATE
    conversations = chat_format.format_conversations(turns, template)

    def apply_loss_mask(segment: Column) -> Column:
        return F.when(segment["loss"], template.unescape(segment["segment"]))

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = conversations.withColumns(
        {
            "turns": template.read_turns(F.col("formatted")),
            "learned": F.array_join(F.transform("segments", apply_loss_mask), ""),
        }
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = docs.withColumn("held_out", fold.eqNullSafe(1))
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    predictions = language_id.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents, and report removed and kept text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, min_bytes=50).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, max_distance=2).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents that exceed ``max_tokens``."""
    vocabulary = CountingVocabulary.prove(
        read_tokenizer(BYTE_BPE_FILE, tokenizer_dir).decode()
    )
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of their decoded text."""
    model = read_tokenizer(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    return piece_encoding.encode(docs, model, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read back and index them."""
    archive_dir = output_dir or new_output_folder(spark, "archives")
    manifest = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    return warc.index_records(warc.read_chunk_table(manifest, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is typical of its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number and closeness of matched items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flagged.drop("text")


def _text_bytes() -> Column:
    return F.octet_length(sanitize_text()).cast("long")
