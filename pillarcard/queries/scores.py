"""Scorecard queries: score tables, report jobs and filter diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarcard.functions.text import strip_whitespace
from pillarcard.operators import corrections, scope, scoring
from pillarcard.operators.inventory import stripped_pair
from pillarcard.plans import diagnostics, history, revisions, score, workflow
from pillarcard.queries.tables import Tables
from pillarcard.runtime import materialize, run_concurrently, new_scratch_path
from pillarcard.schema import REQUIREMENT_KEY
from pillarcard.sinks.store import Store


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring job and return the pillar table that it wrote."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "report")
    return score.score(
        spark, tables["measurements"], tables["pillar_config"], output_path
    ).output.pillars


def full_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Repair ownership, suggest weights and score with those weights unchanged; return the pillar table."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "first-scorecard")
    run = workflow.build_initial_scorecard(
        spark, tables["measurements"], tables["acronym_owners"], output_path
    )
    return run.scoring.output.pillars


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write a report for each run request's filters and return the combined pillar tables."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "requested-reports")
    inputs = (
        tables[name] for name in ("measurements", "pillar_config", "run_requests")
    )
    pillars = score.score_requests(spark, *inputs, output_path).pillars
    return pillars.select("request_id", *pillars.drop("request_id").columns)


def directorate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write a report for each directorate from its source files and return the combined pillar tables."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "directorate-reports")
    report = score.score_directorates(
        spark, tables["measurements"], tables["pillar_config"], output_path
    )
    return report.pillars.drop("report").withColumnRenamed(
        "report_directorate", "directorate"
    )


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report as CSV with the spreadsheet headers and read back the filtered table."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "csv-report")
    run = score.score(
        spark,
        tables["measurements"],
        tables["pillar_config"],
        output_path,
        table_format="csv",
    )
    return run.output.filtered


def resent_files_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the measurements, merge the corrected files into them and return the stored table."""
    tables = Tables(spark, folder)
    store = Store(spark, new_scratch_path(spark, "measurements"))
    revisions.store_measurements(store, tables["measurements"])
    revisions.merge_resent_files(store, tables["resent_measurements"])
    return store.read("measurements")


def incremental_score_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the report, rescore the teams affected by corrected files and return the stored pillar table."""
    tables = Tables(spark, folder)
    store = Store(spark, new_scratch_path(spark, "stored-report"))
    revisions.store_report(store, tables["measurements"], tables.weights())
    revisions.refresh_report(store, tables["resent_measurements"])
    return store.read("pillars")


def resent_files_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries each corrected file added, removed or changed relative to its previous revision."""
    tables = Tables(spark, folder)
    return corrections.compare_revisions(
        tables["measurements"], tables["resent_measurements"]
    )


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each team's pillar scores, updated at each month end."""
    tables = Tables(spark, folder)
    store = Store(spark, new_scratch_path(spark, "score-history"))
    history.close_months(
        store, tables["measurements"], tables["resent_measurements"], tables.weights()
    )
    return history.read_score_history(store)


def source_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each input file's name, directorate, output file names and row counts."""
    return scope.summarize_file_provenance(Tables(spark, folder)["measurements"])


def scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows of the default community with source file and directorate columns added."""
    return scope.with_provenance(Tables(spark, folder).scoped())


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate passed counts, failed counts and reported percentages per team and requirement."""
    return Tables(spark, folder).summary()


def requirement_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's result and weighted score for each requirement that it measures."""
    tables = Tables(spark, folder)
    return scoring.compute_requirement_scores(tables.summary(), tables.weights())


def indicator_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up requirement scores into weighted scores per team and indicator."""
    return scoring.compute_indicator_scores(requirement_scores(spark, folder))


def community_top20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent community labels."""
    return scope.get_top_communities(
        scope.count_by_file_and_community(Tables(spark, folder)["measurements"])
    )


def directorate_top20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 directorates with the most rows."""
    return scope.get_top_directorates(
        scope.count_by_file_and_community(Tables(spark, folder)["measurements"])
    )


def empty_scope_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows remaining after each request's filters and write any warnings with the available values."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "diagnosis")
    diagnosis, _ = diagnostics.check_requests(
        tables["measurements"], tables["run_requests"], output_path
    )
    return diagnosis


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary metrics of the scoring and inventory jobs as a single row."""
    tables = Tables(spark, folder)
    in_scope = scope.DEFAULT_SCOPE.keeps().alias("kept")
    row_counts, summary = run_concurrently(
        spark,
        lambda: materialize(
            tables["measurements"]
            .groupBy("source_path", in_scope, *REQUIREMENT_KEY)
            .count()
        ),
        lambda: materialize(tables.summary()),
    )
    scoped_counts = row_counts.filter("kept")
    metrics = {
        "n_files": row_counts.agg(F.count_distinct("source_path")),
        "n_filtered": scoped_counts.agg(F.coalesce(F.sum("count"), F.lit(0))),
        "n_summary": summary.agg(F.count("*")),
        "n_pillar_rows": scoring.score_pillars_from_summary(
            summary, tables.weights()
        ).agg(F.count("*")),
        "n_indicators": scoped_counts.agg(
            F.count_distinct(strip_whitespace("indicator"))
        ),
        "n_pairs": scoped_counts.select(*stripped_pair()).distinct().agg(F.count("*")),
    }
    return spark.range(1, numPartitions=1).select(
        *(metric.scalar().alias(name) for name, metric in metrics.items())
    )
