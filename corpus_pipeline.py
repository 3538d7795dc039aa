"""Pipeline that turns raw documents into token ids packed into training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the last
preserve their input columns and keep `n_chars` up to date. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airprox.llm import language, near_duplicates, packing, pii, queries, repeats
from airprox.operators.staging import new_scratch_dir
from airprox.sources.files import Folder


def _apply_rewrite(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    rewritten_df = rewrite(docs.drop("n_chars")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return rewritten_df.select(*(f"`{name}`" for name in docs.columns))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop texts that are null, have no letters or have no dominant known language."""
    return language.filter_by_language_score(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical and near-identical texts, keeping the row with the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document, then drop texts left with only whitespace."""
    return _apply_rewrite(docs, repeats.remove_repeats).filter(
        F.col("text").rlike(r"\S")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type. No rows are dropped."""
    return _apply_rewrite(docs, lambda df: pii.redact(df, pii.PiiModel.default()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum, its sequence and its offset in that sequence."""
    return packing.place(
        queries.build_token_pieces(docs), packing.estimate_num_partitions(docs)
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written to a new directory under `spark.checkpoint.dir` and read back. Only the last is retained.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = Folder(spark, new_scratch_dir(spark, "corpus"))
    previous_stage_name = None
    for stage_name, stage in STAGES:
        output_df = stage(spark, docs, sf_dir)
        output_df.write.parquet(f"{scratch_dir.path}/{stage_name}")
        if previous_stage_name:
            scratch_dir.remove(previous_stage_name)
        docs = spark.read.schema(output_df.schema).parquet(
            f"{scratch_dir.path}/{stage_name}"
        )
        previous_stage_name = stage_name
    return docs
