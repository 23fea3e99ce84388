"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage reads the previous stage's output and writes its own to the cluster's shared storage,
so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import WORD
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.pieces import encode_sampled, load_vocabulary
from tillhouse.llm.quality import filter_by_quality, learn_quality_rules
from tillhouse.llm.queries import (
    NEAR_DUPLICATES,
    read,
    read_repartitioned,
    build_training_mixture,
)
from tillhouse.storage.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base thresholds or the rules learned from the labels table."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop documents that have no words left."""
    cleaned_df = remove_repeated_lines(docs).filter(F.col("text").rlike(WORD))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return NEAR_DUPLICATES.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return build_training_mixture(docs).sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with the piece IDs of a sampled segmentation. The encoding is lossless."""
    encoded_df = encode_sampled(docs, load_vocabulary()).drop("text")
    return encoded_df.withColumn("n_pieces", F.array_size("piece_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The first stage drops null, empty and short texts, and the third drops duplicate rows. Null IDs
    and sources are allowed, other columns pass through, and empty input produces empty output.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    input_table = (sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_repartitioned(spark, *input_table)
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        input_table = (scratch_dir, name)
    return read(spark, *input_table)
