"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query processes a full table and reports the operator's result for every row. For operators
that rewrite text, the report contains a digest instead of the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import coalesce_empty, split_words
from tillhouse.llm.license_texts import BASE_PHRASES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.mixing import Mixture, cyclic_weights
from tillhouse.llm.pieces import decode, encode_sampled, load_vocabulary
from tillhouse.llm.quality import COUNT_COLUMNS, evaluate_quality, learn_quality_rules
from tillhouse.llm.simhash import SimHash
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.top_k import exact_top_k, quantize
from tillhouse.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tillhouse.storage.files import HadoopFileSystem

NEAR_DUPLICATES = SimHash(radius=2, shingle_words=3)
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

_BYTES_PER_CORE = 4 * 2**20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_repartitioned(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if too small for Spark to split."""
    df = read(spark, folder, table)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = HadoopFileSystem(spark, folder).bytes_under(
        f"{folder}/{table}.parquet"
    )
    return df.repartition(num_cores) if size_bytes < num_cores * _BYTES_PER_CORE else df


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus word count, with cyclic weights 3, 1, 2 and a 2-epoch cap."""
    return Mixture(cyclic_weights(docs, (3, 1, 2)), budget_share=1.5, max_epochs=2)


def _total_span_length(spans: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    components = NEAR_DUPLICATES.components(read_repartitioned(spark, folder))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one segmentation per document and report whether it decodes to the original text."""
    vocabulary = load_vocabulary()
    docs = read_repartitioned(spark, folder).select("doc_id", "text")
    decoded = decode(
        encode_sampled(docs, vocabulary), vocabulary, output_column="decoded"
    )
    return decoded.select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text after removing lines within one edit of an earlier line."""
    docs = read(spark, folder, "documents")
    length = F.length(coalesce_empty("text")).cast("long")
    deduplicated = remove_repeated_lines(
        docs.select("doc_id", "text", length.alias("n_chars"))
    )
    return deduplicated.withColumn("n_chars_removed", F.col("n_chars") - length)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 matches by inner product for every 50th vector, quantized to steps of 1/256."""
    embeddings = read(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return exact_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licences, with separate match statistics for the three audited phrases."""
    base_mentions = F.filter(
        "mentions", lambda mention: mention["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(read_repartitioned(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_mentions).cast("long").alias("n_base"),
        F.array_min(base_mentions["start"]).alias("first_word"),
        F.array_max(base_mentions["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_mentions["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed per document as duplicates of earlier 100-byte substrings."""
    return remove_repeated_bytes(
        read(spark, folder, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words removed per document as duplicates of 50-word passages in earlier documents."""
    return remove_repeated_passages(
        read(spark, folder, "documents"), window_words=50
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2(F.array_join(split_words("kept"), " "), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture."""
    docs = read(spark, folder, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = build_training_mixture(docs).plan(docs)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages as allowed or blocked by URL rules, falling back to models trained on them."""
    classified = classify_urls(
        read(spark, folder, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and whether it passes the base thresholds and learned rules."""
    docs = read_repartitioned(spark, folder)
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read(spark, folder, "labels"))
    )
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )
