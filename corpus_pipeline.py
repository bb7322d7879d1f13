"""Pipeline that turns raw documents into shards of training text.

Each stage consumes the full output of the previous one. The first stage drops documents whose text
is null, empty or has no letters, and the second drops duplicate rows. Other columns pass through
unchanged, including nulls, and empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrain.llm.columns import held_out
from crossgrain.llm.decontamination import decontaminate
from crossgrain.llm.jaccard import drop_near_duplicates
from crossgrain.llm.language import fit_language_model, filter_by_language_score
from crossgrain.llm.mixing import Mixture
from crossgrain.llm.queries import RECIPE, SHARDS, read_table
from crossgrain.llm.sharding import assign_shards
from crossgrain.session import session_builder
from crossgrain.sources.scratch import stage
from crossgrain.sources.storage import validate_paths


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in no known language."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source meets its mixture target."""
    return Mixture(docs, RECIPE).whole_documents()


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (its position within the shard)."""
    return assign_shards(docs, shards=SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the output partitioned by shard and sorted by slot."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of training text."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    spark = session_builder().getOrCreate()
    validate_paths(spark, reads=[args.data_dir], creates=[args.output])
    shards = run_pipeline(spark, args.data_dir).orderBy("shard", "slot")
    shards.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
