"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized to shared storage, so an executor failure recomputes
at most part of one stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarcard.llm.corpus import materialize_to_parquet
from pillarcard.llm.decontamination import drop_contaminated
from pillarcard.llm.jaccard_join import drop_near_duplicates
from pillarcard.llm.packing import pack_documents
from pillarcard.llm.quality_rules import drop_low_quality
from pillarcard.llm.queries import table
from pillarcard.llm.secret_scan import mask_secrets


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and incompressible documents. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars`. No rows are dropped, and null texts remain null."""
    masked_df = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    n_chars = F.when(F.col("text").contains("[SECRET]"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    A null or empty text counts as one token.
    """
    return pack_documents(docs).placed_pieces()


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain the `benchmark` table."""
    docs = table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs
