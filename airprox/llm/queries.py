"""Predefined reports. Each runs one operator over a full table in an input folder and returns one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airprox.llm import (
    embeddings,
    language,
    near_duplicates,
    packing,
    pii,
    repeats,
    sentence_pieces,
    sharding,
    templates,
)
from airprox.llm.pii_spans import RULE_KINDS
from airprox.llm.token_ids import tokenizer_file
from airprox.operators.staging import materialize

SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 4 = 2, false)")
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    predictions_df = language.with_language(
        docs, language.train(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    model = sentence_pieces.PieceModel.load(tokenizer_file(SENTENCE_PIECE_MODEL))
    return sentence_pieces.round_trip(
        docs, model, sentence_pieces.build_chunk_table(docs, model)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a hash of the remaining bytes."""
    repeats_df = repeats.with_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return repeats_df.select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.expr("bigint(size(repeats)) AS n_spans"),
        F.sha2(repeats.bytes_outside_spans(F.col("text"), F.col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def assign_hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count and clustered by language, source and size."""
    metadata_df = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return sharding.assign_shards(
        materialize(metadata_df), ["lang", "source", "size"], SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = templates.with_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and duplicate class."""
    return embeddings.find_duplicate_classes(read_table(spark, folder, "embeddings"))


def detect_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a hash of rule-based PII findings, plus all rule and model `spans`."""
    findings_df = pii.with_findings(
        read_table(spark, folder, "documents"), pii.PiiModel.default()
    )
    rule_findings = F.filter("findings", lambda finding: finding.kind.isin(*RULE_KINDS))
    return findings_df.select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(findings.kind, kind -> kind = '{kind}'))) AS n_{kind}"
            )
            for kind in RULE_KINDS
        ),
        F.sha2(pii.format_findings(rule_findings), 256).alias("base_sha256"),
        pii.format_findings(F.col("findings")).alias("spans"),
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps the document."""
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents"))


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that fit in training sequences."""
    return packing.split_into_pieces(
        packing.tokenize(docs, tokenizer_file(BYTE_TOKENIZER), END_OF_DOCUMENT)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of its ids."""
    docs = read_table(spark, folder, "documents")
    pieces_df = build_token_pieces(docs).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.place(pieces_df, packing.estimate_num_partitions(docs))
