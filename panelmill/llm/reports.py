"""Reports that run the operators on a data directory's tables, replacing large texts and token ids with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from panelmill.llm.chat import rotate_perspectives
from panelmill.llm.decontamination import find_contamination
from panelmill.llm.near_duplicates import near_duplicate_groups
from panelmill.llm.odd_sketch import Similarity
from panelmill.llm.packing import pack_by_powers_of_two
from panelmill.llm.sharding import assign_slots, shard_of
from panelmill.llm.substring_dedup import remove_repeated_words
from panelmill.llm.suffix_dedup import remove_repeated_bytes
from panelmill.llm.token_files import read_token_files, write_token_files
from panelmill.llm.tokens import Encoder
from panelmill.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from panelmill.sources.lake import load
from panelmill.sources.scratch import make_scratch_folder

END_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
STREAM_VOCABULARY = "byte_bpe_50k.json"


def load_encoder(vocabulary: str, tokenizer_dir: str | None = None) -> Encoder:
    """Load an encoder from a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary), END_ID
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the 25% held out for evaluation."""
    return load(spark, data_dir, "labels").where(~_is_held_out())


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched word count, spans and benchmark items."""
    matches = find_contamination(
        _documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    items = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    summary_cols = size("item_ids").cast("bigint").alias("n_items"), sha2(
        items, 256
    ).alias("items_sha256")
    return matches.select(
        "doc_id", "n_words", "n_hit", *summary_cols, "contaminated", "char_spans"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the packed sequences of up to 4,096 tokens. Each holds a single document chunk, so its offset is 0."""
    sequences = pack_by_powers_of_two(
        _documents(spark, data_dir), load_encoder(PACKING_VOCABULARY, tokenizer_dir)
    )
    digest = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("bigint").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        digest,
        "doc_tokens",
        "sequence_id",
        offset,
        "batch",
    )


def shard_index(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Report each document's shard and slot, and the shard it would be assigned with ``shards + 1`` shards."""
    text = coalesce("text", lit("")).cast("binary")
    summary_cols = (length(text).cast("bigint") + 1).alias("size"), crc32(text).alias(
        "text_crc32"
    )
    records = _documents(spark, data_dir).select(
        "doc_id", *summary_cols, lit("key").alias("law")
    )
    return assign_slots(records, shards).withColumn(
        "grown_shard", shard_of(col("doc_id"), shards + 1)
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation from each participant's perspective. The table identifies speakers only by role."""
    return rotate_perspectives(load(spark, data_dir, "conversations"), speaker="role")


def stored_token_stream(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, read them back, and report each document's offset and checksum."""
    output_dir = make_scratch_folder(spark, "tokens")
    write_token_files(
        _documents(spark, data_dir),
        output_dir,
        load_encoder(STREAM_VOCABULARY, tokenizer_dir),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, prediction and nearest examples, and whether its label was held out."""
    docs = _documents(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's group at 80% word-bigram Jaccard similarity, and whether its id is the group id."""
    groups = near_duplicate_groups(
        _documents(spark, data_dir), Similarity(shingle_words=2, percent=80)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in an earlier document, and report removed word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_words(_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings, and report removed byte counts and a digest of the remaining bytes."""
    summary_cols = size("spans").cast("bigint").alias("n_spans"), sha2(
        "kept_bytes", 256
    ).alias("kept_sha256")
    return remove_repeated_bytes(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", *summary_cols
    )
