"""Predefined corpus reports. Each takes a folder containing the `documents`, `labels` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarcard.llm.decontamination import build_contamination_report
from pillarcard.llm.jaccard_join import near_duplicates
from pillarcard.llm.packing import pack_documents
from pillarcard.llm.personal_data import RECOGNIZERS, find_personal_data
from pillarcard.llm.phrase_dedup import remove_repeated_phrases
from pillarcard.llm.quality_classifier import score_quality
from pillarcard.llm.quality_rules import evaluate_quality
from pillarcard.llm.secret_scan import scan_secrets
from pillarcard.llm.spans import format_spans
from pillarcard.llm.suffix_dedup import remove_repeated_bytes
from pillarcard.llm.toxicity import fit_toxicity_model, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    packing = pack_documents(table(spark, folder, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces_df = packing.pieces.select(
        "piece_id", "doc_id", "start", "length", checksum, "doc_tokens"
    )
    return pieces_df.join(packing.places, "piece_id").drop("piece_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity between sets of five-word shingles."""
    return near_duplicates(table(spark, folder, "documents")).documents.select(
        "doc_id", "n_shingles", "component_id"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality by training on those labeled good. A quarter of the ids are held out for evaluation."""
    held_out = _is_in_fold(2, 4)
    trusted_df = table(spark, folder, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    return _select_predictions(
        score_quality(table(spark, folder, "documents"), trusted_df), held_out, 0.7
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or edited, and which one."""
    return build_contamination_report(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number and positions of credentials in each document, without exposing their values."""
    return scan_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        F.coalesce(F.array_max("secrets.score"), F.lit(0.0)).alias("score"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences. A fifth of the ids are held out for evaluation."""
    docs = table(spark, folder, "documents")
    held_out = _is_in_fold(0, 5)
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, table(spark, folder, "labels").filter(~held_out))
    )
    sentence_spans = F.transform(
        "sentences",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    return _select_predictions(
        scored_df, held_out, 0.5, F.array_join(sentence_spans, ",").alias("sentences")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing all occurrences of every repeated 200-byte substring."""
    return remove_repeated_bytes(
        table(spark, folder, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing all but the first occurrence of every 20-word phrase."""
    return remove_repeated_phrases(
        table(spark, folder, "documents"), keep_spacing=False
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression ratio and quality filter result."""
    return evaluate_quality(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the kinds that are always reported."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.certain
        ),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["certain"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float, *extra_columns: Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )


def _total_span_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
