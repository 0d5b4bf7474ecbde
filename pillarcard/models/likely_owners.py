"""Infer the owning team of rows that are still unidentified after repair.

Rows with a known team vote for it under several signals (the `clue` column), ranging from the same check to the same
directorate. Each unresolved row is assigned the top team of its most reliable signal. Votes are aggregated before
the join and only the top team per signal key is kept, so a row joins to one candidate per signal.

Reliability is estimated by cross-validation on the same votes. Each fold holds out the data a row would lack if it
fell back on that signal: its whole check for system-level signals, and its whole system for the broader ones.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.functions import filenames
from pillarcard.functions.columns import with_optimizer_barrier
from pillarcard.functions.months import month_index
from pillarcard.functions.status import is_unidentified
from pillarcard.functions.text import normalize_text, strip_whitespace
from pillarcard.operators.joins import join_lookup
from pillarcard.operators.owner_review import find_single_edit_pairs
from pillarcard.operators.ownership import repair_teams
from pillarcard.operators.sieve import Sieve
from pillarcard.runtime import (
    limit_task_size,
    materialize,
    run_concurrently,
    scale_shuffle_partitions,
    stage_as_parquet,
)
from pillarcard.schema import REQUIREMENT_KEY, SOURCE_ROW_KEY, TEAM_KEY

_CHECK, _DIRECTORATE = "same check", "directorate"
_TRAIN_TOPIC = "train and indicator"
_DIRECTORATE_TOPIC = "directorate and indicator"
# Columns on which two rows must match for each signal.
_SYSTEM_SIGNALS = {"system and month": ("acronym", "month_no"), "system": ("acronym",)}
_SIGNAL_COLUMNS = {
    _CHECK: ("check",),
    **_SYSTEM_SIGNALS,
    _TRAIN_TOPIC: ("release_train", "topic"),
    _DIRECTORATE_TOPIC: ("directorate", "topic"),
    _DIRECTORATE: ("directorate",),
}
_SIMILAR_ACRONYM = "similar acronym"

_N_FOLDS = 5
_FOLD_COUNT_COLUMNS = [f"fold_{n}" for n in range(_N_FOLDS)]
# Checks with unresolved rows have too few labeled rows to hold out, so also validate on 1 in N of the other checks.
_CHECK_SAMPLE_MODULUS = 50
# Pseudo-count that smooths a signal's accuracy at each strength towards its overall accuracy.
_SMOOTHING_TRIALS = 20
# Grouping keys for vote counts, and the number of votes a task buffers before aggregating them.
_VOTE_GROUP_KEYS = [*TEAM_KEY, "key", "topic", "clue", "directorate"]
_HELD_BALLOTS = 250_000
# Adjacent rows share most signal keys and predictions, so shuffling them in buckets of this size improves compression.
_ROWS_PER_BUCKET = 4096


def infer_owners(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the predicted team, a `confidence` from 0 to 1 and the signal used (`clue`) per unresolved source row.

    The confidence is the accuracy of that signal and strength on rows with a known team, or 0.5 if there are no
    validation rows. If no signal yields a candidate, the team and `clue` are null and the confidence is 0.
    """
    spark, lookup = rows.sparkSession, materialize(lookup)
    with limit_task_size(spark), scale_shuffle_partitions(rows):
        # Repair only affects unidentified rows. Stage them, since it scans them three times if the lookup is large.
        unidentified = stage_as_parquet(
            _normalize_attributes(rows.filter(is_unidentified())), "unidentified"
        )
        repair_results = stage_as_parquet(
            repair_teams(unidentified, lookup), "repair-outcomes"
        )
        labeled = _normalize_attributes(rows.filter(~is_unidentified())).unionByName(
            repair_results.filter("repaired").drop("repaired")
        )
        unresolved = _add_row_numbers_and_keys(
            repair_results.filter(~F.col("repaired"))
        )
        predictions = run_concurrently(
            spark,
            lambda: _predict_by_votes(unresolved, labeled),
            lambda: _predict_by_similar_acronym(unresolved, rows, lookup),
        )
        # Stage the result so that the final join and aggregation run under this block's settings, not the caller's.
        return stage_as_parquet(
            _select_most_confident(unresolved, predictions), "likely-owners"
        )


def _add_row_numbers_and_keys(df: DataFrame) -> DataFrame:
    """Deduplicate source rows and add their signal `keys` and a temporary surrogate key, `row_no`."""
    keys = F.array(*map(_signal_key, _SIGNAL_COLUMNS)).alias("keys")
    bucketed = df.select(
        _row_bucket("source_row"), *SOURCE_ROW_KEY, "acronym", keys
    ).repartition("source_path", "run")
    deduplicated = bucketed.groupBy("run", *SOURCE_ROW_KEY, "acronym").agg(
        F.flatten(F.collect_set("keys")).alias("keys")
    )
    return materialize(
        deduplicated.drop("run").withColumn("row_no", F.monotonically_increasing_id())
    )


def _select_most_confident(
    unresolved: DataFrame, predictions: Sequence[DataFrame]
) -> DataFrame:
    candidates = unresolved.drop("keys").withColumn("confidence", F.lit(0.0))
    for prediction in predictions:
        candidates = candidates.unionByName(prediction, allowMissingColumns=True)
    bucketed = candidates.select(_row_bucket("row_no"), "*").repartition("run")
    id_aggs = (F.max(name).alias(name) for name in (*SOURCE_ROW_KEY, "acronym"))
    best = bucketed.groupBy("row_no", "run").agg(
        *id_aggs, F.max(F.struct("confidence", "clue", *TEAM_KEY)).alias("best")
    )
    return best.select(
        *SOURCE_ROW_KEY,
        "acronym",
        *(f"best.{name}" for name in (*TEAM_KEY, "confidence", "clue")),
    )


def _row_bucket(row_number_col: str) -> Column:
    return F.floor(F.col(row_number_col) / _ROWS_PER_BUCKET).alias("run")


def _normalized_acronym() -> Column:
    return F.nullif(normalize_text("acronym"), F.lit("")).alias("acronym")


def _normalize_attributes(rows: DataFrame) -> DataFrame:
    """Select and normalize the columns that signals match on. `topic` is a hash of the community and indicator."""
    check_hash = F.xxhash64("source_path", "measured_at", *REQUIREMENT_KEY)
    return rows.select(
        *SOURCE_ROW_KEY,
        *TEAM_KEY,
        _normalized_acronym(),
        check_hash.alias("occasion"),
        F.when(F.col("measured_at").isNotNull(), check_hash).alias("check"),
        month_index().alias("month_no"),
        F.xxhash64(normalize_text(filenames.directorate())).alias("directorate"),
        F.xxhash64(normalize_text("community"), normalize_text("indicator")).alias(
            "topic"
        ),
    )


def _signal_key(clue: str) -> Column:
    """Hash a signal's columns into a join key, which is null if a required check, acronym or month is missing."""
    columns = _SIGNAL_COLUMNS[clue]
    key = F.xxhash64(
        F.lit(clue),
        *(normalize_text(name) if name in TEAM_KEY else name for name in columns),
    )
    for name in {"check", "acronym", "month_no"}.intersection(columns):
        key = F.when(F.col(name).isNotNull(), key)
    return key


def _signal_key_columns(clue: str) -> list[Column]:
    return [F.lit(clue).alias("clue"), _signal_key(clue).alias("key")]


def _is_validation_sample() -> Column:
    return (F.col("clue") == _CHECK) & (F.col("key") % _CHECK_SAMPLE_MODULUS == 0)


def _aggregate_known_teams(
    counts: DataFrame, *keys: Column | str, extras: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate row counts and any `extras` by `keys` and trimmed team name, dropping blank or unidentified teams."""
    grouped = counts.groupBy(
        *keys, *(strip_whitespace(name).alias(name) for name in TEAM_KEY)
    )
    totals = grouped.agg(F.sum("count").alias("count"), *extras)
    is_known = (
        ~is_unidentified() & (F.col("squad") != "") & (F.col("release_train") != "")
    )
    return (
        totals.withColumn("is_known", with_optimizer_barrier(is_known))
        .filter("is_known")
        .drop("is_known")
    )


def _predict_by_votes(unresolved: DataFrame, labeled: DataFrame) -> DataFrame:
    row_keys = unresolved.select("row_no", F.explode("keys").alias("key")).dropna(
        subset="key"
    )
    required_keys = materialize(
        row_keys.select("key", F.lit(True).alias("wanted")).distinct()
    )
    cv_results = _cross_validate_votes(
        _count_votes_by_fold(labeled, Sieve(required_keys.select("key")))
    ).join(required_keys, "key", "left")
    cv_results = materialize(
        cv_results.filter(F.col("wanted") | _is_validation_sample()).drop("wanted")
    )

    trials = cv_results.select("clue", F.inline("trials")).filter(
        "n > 0 AND strength IS NOT NULL"
    )
    top_teams = _with_confidence(cv_results.drop("trials"), trials)
    return join_lookup(row_keys, top_teams, ["key"]).drop("key")


def _count_votes_by_fold(labeled: DataFrame, key_filter: Sieve) -> DataFrame:
    """Count votes per raw team and fold for the keys that pass `key_filter` or are in the validation sample.

    Folds are stored as columns to avoid duplicating a vote for every fold it helps to predict. The three train- and
    directorate-level signals are derived from one count per team, directorate and topic. A team's counts within a
    directorate are shuffled contiguously to one task, so its names compress well for any number of teams and partitions.
    """

    def build_vote(clue: str, fold_hash: Column) -> Column:
        context_cols = (
            F.when(F.lit(clue == _DIRECTORATE), F.col(name)).alias(name)
            for name in ("directorate", "topic")
        )
        return F.struct(
            *_signal_key_columns(clue),
            *context_cols,
            F.pmod(fold_hash, F.lit(_N_FOLDS)).alias("fold"),
        )

    row_votes = F.array(
        build_vote(_CHECK, F.xxhash64(*SOURCE_ROW_KEY)),
        *(build_vote(clue, F.col("occasion")) for clue in _SYSTEM_SIGNALS),
        build_vote(_DIRECTORATE, F.xxhash64("acronym")),
    )
    key = F.col("key")
    has_topic = F.col("topic").isNotNull()
    # Filter before aggregating: few check and system keys are needed, so this avoids shuffling nearly every row.
    filtered_votes = key_filter.passing(
        labeled.select(*TEAM_KEY, F.inline(row_votes)),
        key,
        anyway=has_topic | _is_validation_sample(),
    )
    counts = (
        _count_within_partitions(filtered_votes)
        .repartition(*TEAM_KEY, "key")
        .groupBy(*_VOTE_GROUP_KEYS)
        .agg(*_sum_fold_counts())
    )

    base_signal = F.struct("clue", "key")
    topic_signals = (
        F.struct(*_signal_key_columns(clue))
        for clue in (_TRAIN_TOPIC, _DIRECTORATE_TOPIC)
    )
    signals = F.when(has_topic, F.array(base_signal, *topic_signals)).otherwise(
        F.array(base_signal)
    )
    votes = counts.select(
        *TEAM_KEY, key.alias("ballot_key"), *_FOLD_COUNT_COLUMNS, F.inline(signals)
    )
    # A team's topics within a directorate are already co-located, so they are summed without another shuffle.
    grouped = key_filter.passing(votes, key, anyway=_is_validation_sample()).groupBy(
        *TEAM_KEY, "ballot_key", "clue", "key"
    )
    return grouped.agg(*_sum_fold_counts()).drop("ballot_key")


def _count_within_partitions(votes: DataFrame) -> DataFrame:
    """Compute partial vote counts per fold, sorted by team, without a shuffle."""

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        for fold, name in enumerate(_FOLD_COUNT_COLUMNS):
            table = table.append_column(
                name, pc.equal(table["fold"], fold).cast(pa.int8())
            )
        counts = table.group_by(_VOTE_GROUP_KEYS, use_threads=False).aggregate(
            [(name, "sum") for name in _FOLD_COUNT_COLUMNS]
        )
        counts = counts.rename_columns(
            {f"{name}_sum": name for name in _FOLD_COUNT_COLUMNS}
        )
        return (
            counts.select(schema.names)
            .sort_by([(name, "ascending") for name in _VOTE_GROUP_KEYS])
            .to_batches()
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= _HELD_BALLOTS:
                yield from aggregate_batches(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield from aggregate_batches(buffer)

    schema = votes.select(
        *_VOTE_GROUP_KEYS,
        *(F.lit(None).cast("long").alias(name) for name in _FOLD_COUNT_COLUMNS),
    ).schema
    return votes.mapInArrow(aggregate_partition, schema)


def _sum_fold_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _FOLD_COUNT_COLUMNS]


def _cross_validate_votes(fold_counts: DataFrame) -> DataFrame:
    """Return the top team (`leader`), its `strength` and the per-fold validation `trials` for each signal and key.

    Each fold is scored against the top team of the others. The input is pre-aggregated, so both groupings share one shuffle.
    """
    partitioned = fold_counts.repartition("key").withColumn(
        "count", sum(map(F.col, _FOLD_COUNT_COLUMNS))
    )
    votes = _aggregate_known_teams(
        partitioned, "clue", "key", extras=_sum_fold_counts()
    )

    def evaluate_fold(fold_col: str) -> Column:
        training_votes = F.when(
            F.col("count") > F.col(fold_col), F.col("count") - F.col(fold_col)
        )
        hits = F.max(F.struct(training_votes, *TEAM_KEY, fold_col))[fold_col]
        return F.struct(
            _vote_share_bucket(training_votes),
            hits.alias("hits"),
            F.sum(fold_col).alias("n"),
        )

    team_votes = votes.withColumn("team", F.struct(*TEAM_KEY))
    return team_votes.groupBy("key", "clue").agg(
        *_top_team_aggregates(),
        F.array(*map(evaluate_fold, _FOLD_COUNT_COLUMNS)).alias("trials"),
    )


def _predict_by_similar_acronym(
    unresolved: DataFrame, rows: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Predict owners from lookup acronyms one edit away, validating on identified rows with unlisted acronyms."""
    acronyms = materialize(rows.select(_normalized_acronym()).distinct())
    fuzzy_matches = find_single_edit_pairs(
        acronyms.dropna().join(lookup, "acronym", "left_anti"), lookup
    )
    votes = fuzzy_matches.join(
        lookup.withColumnRenamed("acronym", "candidate"), "candidate"
    )
    top_teams = materialize(
        _select_top_teams(
            votes.withColumns({"clue": F.lit(_SIMILAR_ACRONYM), "count": F.lit(1)}),
            "acronym",
        )
    )
    # Few acronyms are one edit away from a listed one, so filter to their rows before counting by team.
    validation_rows = Sieve(top_teams.select(F.xxhash64("acronym"))).passing(
        rows.select(_normalized_acronym(), *TEAM_KEY), F.xxhash64("acronym")
    )
    actual_teams = _aggregate_known_teams(
        validation_rows.groupBy("acronym", *TEAM_KEY).count(), "acronym"
    )
    hits = F.when(F.col("leader") == F.struct(*TEAM_KEY), F.col("count")).otherwise(0)
    trials = top_teams.join(materialize(actual_teams), "acronym").withColumns(
        {"hits": hits, "n": F.col("count")}
    )
    owners = _with_confidence(top_teams, trials)
    return join_lookup(unresolved.select("row_no", "acronym"), owners, ["acronym"])


def _select_top_teams(votes: DataFrame, *keys: str) -> DataFrame:
    """Return the most-voted team (`leader`) and its vote share in fifths (`strength`) per signal and `keys`."""
    team_votes = votes.groupBy("clue", *keys, F.struct(*TEAM_KEY).alias("team")).agg(
        F.sum("count").alias("count")
    )
    return team_votes.groupBy("clue", *keys).agg(*_top_team_aggregates())


def _top_team_aggregates() -> list[Column]:
    return [
        F.max(F.struct("count", "team"))["team"].alias("leader"),
        _vote_share_bucket(F.col("count")),
    ]


def _vote_share_bucket(votes: Column) -> Column:
    return F.floor(5 * F.max(votes) / F.sum(votes)).alias("strength")


def _with_confidence(leaders: DataFrame, trials: DataFrame) -> DataFrame:
    """Add a `confidence` to each top team: the smoothed held-out accuracy for its signal and strength."""
    hit_counts = trials.groupBy("clue", "strength").agg(
        F.sum("hits").alias("hits"), F.sum("n").alias("n")
    )
    hit_counts = (
        leaders.select("clue", "strength")
        .distinct()
        .join(hit_counts, ["clue", "strength"], "full")
        .fillna(0)
    )
    signal_window = Window.partitionBy("clue")
    overall_accuracy = (F.sum("hits").over(signal_window) + 1) / (
        F.sum("n").over(signal_window) + 2
    )
    confidence = (F.col("hits") + _SMOOTHING_TRIALS * overall_accuracy) / (
        F.col("n") + _SMOOTHING_TRIALS
    )
    # Safe to broadcast: at most seven signals with six strengths each.
    confidence_lookup = F.broadcast(
        hit_counts.select("clue", "strength", confidence.alias("confidence"))
    )
    return (
        leaders.join(confidence_lookup, ["clue", "strength"])
        .select("*", "leader.*")
        .drop("leader", "strength")
    )
