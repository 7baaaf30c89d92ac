"""Queries that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelytics.llm import (
    decontamination,
    mixing,
    neighbours,
    quality,
    simhash,
    toxicity,
)
from quotelytics.llm.linear import SampleLimits
from quotelytics.llm.token_counts import TokenCounter, count_tokens
from quotelytics.llm.token_ids import TokenEncoder, get_tokenizer_path
from quotelytics.llm.token_shards import read_token_shards, write_token_shards
from quotelytics.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from quotelytics.session import new_work_folder
from quotelytics.sources.datasets import repartition_for_parsing

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
URL_VERDICTS_SQL = """
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), addresses AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END
               AS rest,
           split_part(split_part(rest, '#', 1), '?', 1) AS location,
           translate(split_part(location, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           location[length(host) + 1:] AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

FOLDS = 5
QUERY_STRIDE, NEIGHBOURS = 20, 20
SHARD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_for_parsing(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with one of five folds ``held_out`` from training.

    The labels provide only the confirmed toxic documents and their fraction, the class prior.
    """
    documents = read_documents(spark, data_dir)
    limits = SampleLimits()
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    labels = (
        read_table(spark, data_dir, "labels")
        .dropna(subset="doc_id")
        .where(~is_held_out)
    )
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("double"))).first()[0] or 0.0
    toxic_ids = labels.where(is_toxic).select("doc_id").distinct()
    sampled_ids = F.broadcast(
        toxic_ids.orderBy(F.xxhash64("doc_id")).limit(limits.texts)
    )
    positives = documents.join(sampled_ids, "doc_id", "left_semi")
    scorer = toxicity.train_toxicity_scorer(
        positives, documents.where(~is_held_out), prior, limits
    )
    scored = toxicity.score_toxicity(documents, scorer)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES``, and verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings, by inner product, for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(embeddings, queries, NEIGHBOURS)


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset and checksum after a round trip through token shards."""
    return export_tokens(
        read_documents(spark, data_dir), new_work_folder(spark, "token-shards")
    )


def export_tokens(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write token shards and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    write_token_shards(
        documents, output_dir, TokenEncoder(get_tokenizer_path(SHARD_TOKENIZER), END_ID)
    )
    return read_token_shards(documents.sparkSession, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    counter = TokenCounter(get_tokenizer_path(COUNT_TOKENIZER))
    return count_tokens(read_documents(spark, data_dir), counter).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def balanced_mixture() -> mixing.Mixture:
    """Build a mixture that keeps half of the tokens.

    Sources get equal shares, and rare languages and topics are slightly upweighted.
    """
    marginals = [
        mixing.Marginal(F.col("source"), exponent=0.0),
        mixing.Marginal(F.col("lang"), exponent=0.8),
        mixing.Marginal(mixing.classify_topic(F.col("text")), exponent=0.9),
    ]
    return mixing.Mixture(
        marginals, mixing.estimate_token_count(F.col("text")), keep=0.5
    )


def raked_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cell, tokens, probability and sampled flag in the balanced mixture."""
    mixture = balanced_mixture()
    topic = mixing.classify_topic(F.col("text")).alias("topic")
    return mixing.with_sampling_decisions(
        read_table(spark, data_dir, "documents"), mixture
    ).select(
        "doc_id",
        "source",
        "lang",
        topic,
        mixture.tokens.alias("tokens"),
        "probability",
        "sampled",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, the closest match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        read_documents(spark, data_dir), benchmark
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, learned from heuristic labels only."""
    documents = read_documents(spark, data_dir)
    return quality.score_quality(documents, quality.train_quality_classifier(documents))
