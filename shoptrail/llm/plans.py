"""Pipelines that run the operators with production settings on a data directory's corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from shoptrail.llm import (
    embedding_dedup,
    line_dedup,
    minhash,
    packing,
    quality,
    search,
    secret_scan,
    sentence_pieces,
)
from shoptrail.llm.tables import read_table
from shoptrail.llm.tokens import vocabulary_path
from shoptrail.llm.vectors import quantize

QUALITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def load_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents labelled as high quality, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~is_held_out()).select("doc_id")


def tokenize_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize documents and split them into pieces that each fit in a training sequence."""
    path = tokenizer_path or vocabulary_path(PACKING_VOCABULARY)
    return packing.tokenize_and_split(docs, path, END_OF_DOCUMENT, SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on positive and unlabelled examples."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, load_trusted_documents(spark, data_dir))
    return quality.score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        lit(model.prior).alias("class_prior"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.93."""
    return embedding_dedup.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.93
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.find_near_duplicates(docs, minhash.LSHConfig(shingle_words=2), 0.8)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a word-level Jaccard similarity of at least 0.8 to an earlier line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, 0.8).withColumn(
        "n_removed", size("removed_lines")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets found in each document.

    The per-detector counts and the digest cover plaintext secrets. Spans include encoded ones too.
    """

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    def count_plaintext(kind: str) -> Column:
        return size(F.filter(plaintext_secrets, lambda x: x.kind == kind)).cast("long")

    plaintext_secrets = F.filter("secrets", lambda x: x.route == "")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_scan.find_secrets(docs).select(
        "doc_id",
        *(count_plaintext(kind).alias(f"n_{kind}") for kind in secret_scan.DETECTORS),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext_secrets)).cast("long").alias("n_decoded"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches for every 50th ``vec_id``, with vectors quantized to 1/256 steps."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return search.find_top_k_matches(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check that its ids decode to the same text."""
    path = model_path or vocabulary_path(SENTENCEPIECE_MODEL)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode_and_check(docs, path).select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign document pieces to 1,024-token sequences, replacing token ids with a checksum."""
    pieces = tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
