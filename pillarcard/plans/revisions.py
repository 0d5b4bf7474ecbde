"""Incremental jobs that upsert corrected files into stored measurements and refresh a stored report.

A corrected file fully replaces its previous revision. Both jobs track the latest revision of each path, so they are
idempotent and accept out-of-order corrections.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.errors import InputError
from pillarcard.operators.joins import join_lookup
from pillarcard.operators.scope import (
    DEFAULT_SCOPE,
    Scope,
    filter_to_scope,
    with_provenance,
)
from pillarcard.operators.scoring import (
    build_report,
    merge_summaries,
    summarize_statuses,
)
from pillarcard.operators.sieve import deduplicate_rows
from pillarcard.runtime import limit_task_size, materialize, run_concurrently
from pillarcard.schema import SOURCE_ROW_KEY, TEAM_KEY
from pillarcard.sinks.store import Store

_FILE_KEYS = ["source_path"]
_TEAM_FILE_KEYS = [*TEAM_KEY, *_FILE_KEYS]
_SCORE_TABLES = ("requirements", "indicators", "pillars")


def store_measurements(store: Store, df: DataFrame) -> None:
    """Deduplicate the initial load and store it as the `measurements` table at revision 0."""
    _require_empty(store)
    with limit_task_size(store.spark), store.transaction() as txn:
        deduplicated = deduplicate_rows(df, SOURCE_ROW_KEY)
        txn.replace(
            "measurements",
            deduplicated.withColumn("revision", F.lit(0)),
            _FILE_KEYS,
            bulk=True,
        )


def merge_resent_files(store: Store, resent_df: DataFrame) -> None:
    """Upsert the latest revision of each file in `resent_df`, skipping stale or already stored revisions.

    Only the corrected files are written.
    """
    revisions = _find_newer_revisions(store, resent_df)
    if revisions.isEmpty():
        return
    with store.transaction() as txn:
        txn.upsert(
            "measurements", _select_revision_rows(resent_df, revisions), _FILE_KEYS
        )
        txn.upsert("revisions", revisions, _FILE_KEYS)


def store_report(
    store: Store, df: DataFrame, weights: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Deduplicate and score the rows, then store the five report tables and the state for incremental refreshes.

    The state consists of the scope, the summaries per team and file, and the file-to-team mapping.
    """
    _require_empty(store)
    with limit_task_size(store.spark), store.transaction() as txn:
        txn.properties["scope"] = asdict(scope)
        deduplicated = deduplicate_rows(filter_to_scope(df, scope), SOURCE_ROW_KEY)
        filtered = txn.replace(
            "filtered", with_provenance(deduplicated), _FILE_KEYS, bulk=True
        )
        summaries = summarize_statuses(filtered, _TEAM_FILE_KEYS)
        file_summaries = txn.upsert(
            "file_summaries", summaries, _TEAM_FILE_KEYS, bucket_by=TEAM_KEY, bulk=True
        )
        scores = _build_score_tables(file_summaries, weights, refreshed=False)
        run_concurrently(
            store.spark,
            partial(txn.replace, "weights", weights),
            partial(
                txn.replace,
                "file_teams",
                file_summaries.select(*_TEAM_FILE_KEYS).distinct(),
                _FILE_KEYS,
            ),
            *(
                partial(txn.replace, name, table, TEAM_KEY)
                for name, table in scores.items()
            ),
        )


def refresh_report(store: Store, resent_df: DataFrame) -> None:
    """Apply corrected files to a stored report, rescoring only the teams in their old or new rows.

    Previously stored source rows are not read. Affected teams are recomputed from their summaries, because applying
    deltas would leave floating-point error where a removed percentage should cancel out exactly.
    """
    revisions = _find_newer_revisions(store, resent_df)
    if revisions.isEmpty():
        return
    scope = Scope(**store.properties["scope"])
    with limit_task_size(store.spark), store.transaction() as txn:
        old_file_teams = materialize(store.look_up("file_teams", revisions))
        corrected = with_provenance(
            _select_revision_rows(filter_to_scope(resent_df, scope), revisions).drop(
                "revision"
            )
        )
        summaries = summarize_statuses(
            txn.upsert("filtered", corrected, _FILE_KEYS, touched=revisions),
            _TEAM_FILE_KEYS,
        )
        new_file_teams = txn.upsert(
            "file_summaries", summaries, _TEAM_FILE_KEYS, old_file_teams
        ).select(*_TEAM_FILE_KEYS)
        affected_teams = materialize(
            old_file_teams.unionByName(new_file_teams).select(*TEAM_KEY).distinct()
        )
        scores = _build_score_tables(
            txn.look_up("file_summaries", affected_teams),
            store.read("weights"),
            refreshed=True,
        )
        run_concurrently(
            store.spark,
            partial(
                txn.upsert,
                "file_teams",
                new_file_teams.distinct(),
                _FILE_KEYS,
                revisions,
            ),
            partial(txn.upsert, "revisions", revisions, _FILE_KEYS),
            *(
                partial(txn.upsert, name, table, TEAM_KEY, affected_teams)
                for name, table in scores.items()
            ),
        )


def _require_empty(store: Store) -> None:
    if store.version:
        raise InputError(
            f"{store.folder} is in use already; storing first deliveries would undo its corrections"
        )


def _find_newer_revisions(store: Store, resent_df: DataFrame) -> DataFrame:
    latest = materialize(
        resent_df.groupBy(*_FILE_KEYS).agg(F.max("revision").alias("revision"))
    )
    if not store.has("revisions"):
        return latest
    joined = latest.join(
        store.look_up("revisions", latest).withColumnRenamed("revision", "stored"),
        _FILE_KEYS,
        "left",
    )
    return materialize(
        joined.filter("stored IS NULL OR revision > stored").drop("stored")
    )


def _select_revision_rows(resent_df: DataFrame, revisions: DataFrame) -> DataFrame:
    return join_lookup(
        resent_df, revisions, [*_FILE_KEYS, "revision"], "left_semi"
    ).distinct()


def _build_score_tables(
    file_summaries: DataFrame, weights: DataFrame, refreshed: bool
) -> dict[str, DataFrame]:
    summary = materialize(merge_summaries(file_summaries))
    tables = build_report(file_summaries, summary, weights).unnumbered().tables()
    return {
        name: tables[name].withColumn("refreshed", F.lit(refreshed))
        for name in _SCORE_TABLES
    }
