"""Training corpus pipeline that converts raw documents into token shards.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last only filter rows and leave columns unchanged, so extra columns pass through. Empty
input produces empty output.

    spark-submit corpus_pipeline.py --data hdfs:///corpus --output hdfs:///shards
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelytics.llm import decontamination, mixing, quality, queries, simhash
from quotelytics.session import build_session, materialize, new_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a weakly supervised quality classifier, dropping null or empty text."""
    return quality.drop_low_quality(docs, quality.train_quality_classifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates and duplicate rows, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, data_dir, "benchmark")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample a balanced mixture of sources, languages and topics. Null is its own category."""
    return mixing.sample_mixture(docs, queries.balanced_mixture())


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token shards to the shared work directory and read back one row per document.

    Null or empty text is encoded as only the end token. The ``folder`` column holds the shard path.
    """
    shard_dir = new_work_folder(spark, "token-shards")
    return queries.export_tokens(docs, shard_dir).withColumn("folder", F.lit(shard_dir))


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("token_shards", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet."""
    return _run_stages(STAGES, spark, data_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and write the shards to ``--output``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    filtered_docs = _run_stages(
        STAGES[:-1], build_session("corpus-pipeline"), args.data
    )
    exported_docs = queries.export_tokens(filtered_docs, args.output)
    exported_docs.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


def _run_stages(stages: list[tuple], spark: SparkSession, data_dir: str) -> DataFrame:
    docs = queries.read_documents(spark, data_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    main()
