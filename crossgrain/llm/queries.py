"""Corpus queries with production settings, run against a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrain.llm.columns import held_out
from crossgrain.llm.decontamination import find_contamination
from crossgrain.llm.fingerprints import with_fingerprint
from crossgrain.llm.jaccard import jaccard_classes
from crossgrain.llm.language import fit_language_model, identify_language
from crossgrain.llm.mixing import Mixture, Recipe
from crossgrain.llm.pii import pseudonymise
from crossgrain.llm.sharding import assign_shards
from crossgrain.llm.texts import encode_utf8
from crossgrain.llm.token_counts import count_tokens, load_verified_vocabulary
from crossgrain.llm.toxicity import fit_toxicity_model, score_toxicity
from crossgrain.llm.warc import read_warc, write_warc
from crossgrain.sources.scratch import new_scratch_path

SHARDS = 16
RECIPE = Recipe(weights=(5, 2, 1), share=1.0, max_epochs=3)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *more)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return jaccard_classes(_read_documents(spark, data_dir))


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Replace PII with surrogates and return each document's text and the inserted entities."""
    pseudonymised_df = pseudonymise(_read_documents(spark, data_dir), key)
    return pseudonymised_df.select("doc_id", "text", "n_entities", "entities")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read back and return the record metadata."""
    archive_dir = output_dir or new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the data from training."""
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", held_out(F.col("doc_id"))
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return with_fingerprint(_read_documents(spark, data_dir)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the data from training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = held_out(F.col("doc_id"))
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 size-balanced shards and checksum its text.

    Null text is treated as empty, so its checksum is 0. ``grown_shard`` is always null because
    adding a shard moves every shard boundary.
    """
    documents = _read_documents(spark, data_dir)
    checksummed_df = documents.withColumn(
        "text_crc32", F.crc32(encode_utf8(F.col("text")))
    )
    return assign_shards(checksummed_df, shards=SHARDS, keep_text=False).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    matches_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the 512-token context limit."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), load_verified_vocabulary(TOKENIZER_FILE)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mixture with source weights 5, 2, 1 in turn."""
    return Mixture(_read_documents(spark, data_dir, "source"), RECIPE).words_taken()
