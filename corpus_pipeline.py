"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages but
the last preserve the input columns. See each operator's docstring for how it handles nulls, empty
text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from shoptrail.llm import line_dedup, minhash, packing, plans, quality, secret_scan
from shoptrail.llm.tables import Workspace, read_table, materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model fit on trusted documents. If there are none, keep all rows."""
    model = quality.fit_quality_model(docs, plans.load_trusted_documents(spark, sf_dir))
    return quality.drop_low_quality(docs, model, plans.QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    Rows with null or blank text or a null id pass through; duplicate ids collapse to one row.
    """
    return _refresh_char_count(line_dedup.drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents sharing 80% of their five-word shingles.

    Rows with null or blank text or a null id are kept; duplicate ids collapse to one row.
    """
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials. No rows are dropped, and null text stays null."""
    return _refresh_char_count(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, sequence and offset in that sequence.

    Null or empty text yields a single chunk containing only the end-of-document token.
    """
    return packing.pack_pieces(plans.tokenize_documents(docs), plans.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", remove_repeated_lines),
    ("minhash near-dedup", remove_near_duplicates),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus-stages") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir), "packed-corpus")


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if that column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), col("n_chars")))
