"""Validate the owner list against the system ownership observed in the measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.status import is_unidentified
from pillarcard.functions.text import normalize_text
from pillarcard.operators.components import connected_components
from pillarcard.operators.joins import join_lookup
from pillarcard.operators.ownership import (
    OWNER_COLUMNS,
    is_complete,
    build_ownership_lookup,
    repaired_team_columns,
    normalize_owner_entries,
    with_owner,
)
from pillarcard.operators.scoring import (
    filter_scorable_rows,
    merge_summaries,
    status_aggregates,
    compute_total_scores,
)
from pillarcard.runtime import materialize
from pillarcard.schema import REQUIREMENT_KEY, TEAM_KEY


def count_system_reports(df: DataFrame, *extras: Column) -> DataFrame:
    """Count rows per system and team, with names normalized as in the owner list.

    Rows are aggregated by raw name and materialized first, so normalization and filtering run once per
    spelling instead of once per row. A normalized key can therefore appear more than once.
    """
    raw_counts = df.groupBy("acronym", *TEAM_KEY).agg(
        F.count("*").alias("n_rows"), *extras
    )
    return materialize(normalize_owner_entries(raw_counts))


def is_identified() -> Column:
    """Return whether a normalized row has a system and an identified team."""
    return is_complete() & ~is_unidentified()


def find_unresolved_systems(report_counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return named systems that have unidentified rows and no listed owner, with the row count as `n_unresolved`."""
    unidentified = report_counts.filter(is_unidentified() & (F.col("acronym") != ""))
    systems = unidentified.groupBy("acronym").agg(F.sum("n_rows").alias("n_unresolved"))
    return systems.join(lookup, "acronym", "left_anti")


def audit_owner_entries(entries: DataFrame, df: DataFrame) -> DataFrame:
    """Classify each owner list entry as invalid, replaced or active, and count the rows it repairs."""
    usage = (
        df.groupBy("acronym", "squad")
        .count()
        .groupBy(normalize_text("acronym").alias("acronym"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_unidentified(), F.col("count"))).alias("n_repaired"),
        )
    )
    active_entries = build_ownership_lookup(entries).select(
        "acronym", F.col("entry_id").alias("active_entry_id")
    )
    joined = join_lookup(
        normalize_owner_entries(entries),
        active_entries.join(usage, "acronym", "left"),
        ["acronym"],
        "left",
    )
    is_active = F.col("entry_id") == F.col("active_entry_id")
    return joined.select(
        "entry_id",
        F.when(~is_complete(), "invalid")
        .when(is_active, "active")
        .otherwise("replaced")
        .alias("verdict"),
        "active_entry_id",
        *(
            F.coalesce(F.when(is_active, F.col(name)), F.lit(0)).alias(name)
            for name in ("n_rows", "n_repaired")
        ),
    )


def find_ownership_conflicts(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return teams that report a listed system they do not own, with their share of its identified rows."""
    team_counts = materialize(
        count_system_reports(df, F.max("measured_at").alias("last_measured_at"))
        .filter(is_identified())
        .groupBy("acronym", *_normalized_team())
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("last_measured_at").alias("last_measured_at"),
        )
    )
    listed_owners = lookup.select(
        "acronym", *(F.col(name).alias(f"listed_{name}") for name in TEAM_KEY)
    )
    systems = (
        team_counts.groupBy("acronym")
        .agg(F.sum("n_rows").alias("n_identified"))
        .join(listed_owners, "acronym")
    )
    train_differs, squad_differs = (
        F.col(name) != normalize_text(f"listed_{name}") for name in TEAM_KEY
    )
    conflicts = join_lookup(team_counts, systems, ["acronym"]).filter(
        train_differs | squad_differs
    )
    share = F.col("n_rows") / F.col("n_identified")
    return conflicts.select(
        "acronym",
        *TEAM_KEY,
        "listed_release_train",
        "listed_squad",
        "n_rows",
        share.alias("share"),
        "last_measured_at",
    )


def propose_owners(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Propose an owner for each unresolved system: the most frequent team among its identified rows, if any."""
    report_counts = count_system_reports(df)
    votes = (
        report_counts.filter(is_identified())
        .groupBy("acronym", *TEAM_KEY)
        .agg(F.sum("n_rows").alias("n_votes"))
    )
    top_team = F.min(F.struct((-F.col("n_votes")).alias("fewer"), *TEAM_KEY))
    candidates = votes.groupBy("acronym").agg(
        *(top_team[name].alias(name) for name in TEAM_KEY),
        F.max("n_votes").alias("n_votes"),
        F.sum("n_votes").alias("n_identified"),
    )
    proposals = find_unresolved_systems(report_counts, lookup).join(
        candidates, "acronym", "left"
    )
    return proposals.fillna(0, ["n_votes", "n_identified"])


def find_single_edit_pairs(observed: DataFrame, known: DataFrame) -> DataFrame:
    """Return all (acronym, candidate) pairs at Levenshtein distance 1, measured in code points.

    Both inputs must hold distinct acronyms. Each acronym is expanded into patterns with one wildcard, which
    replaces a character or marks an insertion point. Acronyms one edit apart share a pattern in which at least
    one of the wildcards replaces a character, so an equi-join finds every pair without comparing unrelated
    acronyms. Patterns and acronyms are shuffled as hashes, and each match is verified on the original strings.
    """
    observed = materialize(
        observed.select(F.xxhash64("acronym").alias("typed_id"), "acronym")
    )
    known = materialize(
        known.select(
            F.xxhash64("acronym").alias("known_id"), F.col("acronym").alias("candidate")
        )
    )
    # Number of characters the wildcard covers on each side for a substitution, an insertion and a deletion.
    observed_widths = (1, 0, 1)
    known_widths = (1, 1, 0)
    id_pairs = (
        _build_wildcard_patterns(observed, "acronym", observed_widths)
        .join(_build_wildcard_patterns(known, "candidate", known_widths), "pattern")
        .select("typed_id", "known_id")
        .distinct()
    )
    candidate_pairs = id_pairs.join(observed, "typed_id").join(known, "known_id")
    return candidate_pairs.filter(F.levenshtein("acronym", "candidate", 1) == 1).select(
        "acronym", "candidate"
    )


def find_typo_candidates(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return every listed acronym at edit distance 1 from each unresolved system."""
    lookup = materialize(lookup.select("acronym", "squad", "release_train"))
    unresolved = materialize(
        find_unresolved_systems(
            count_system_reports(df.filter(is_unidentified())), lookup
        )
    )
    matches = materialize(find_single_edit_pairs(unresolved, lookup))
    candidate_counts = matches.groupBy("acronym").agg(
        F.count("*").alias("n_candidates")
    )
    return (
        matches.join(lookup.withColumnRenamed("acronym", "candidate"), "candidate")
        .join(unresolved.join(candidate_counts, "acronym"), "acronym")
        .select(
            "acronym",
            "candidate",
            "squad",
            "release_train",
            "n_unresolved",
            "n_candidates",
        )
    )


def find_ownership_groups(df: DataFrame) -> DataFrame:
    """Group normalized teams into connected components, where teams that report the same system are connected.

    Each team of a system gets an edge to that system's anchor, the team with the lowest node ID. This yields
    the same components as connecting every pair of teams, with only one edge per team and system.
    """
    system_teams = (
        count_system_reports(df)
        .filter(is_identified())
        .select("acronym", *_normalized_team())
    )
    teams = materialize(
        system_teams.select(*TEAM_KEY)
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    system_nodes = materialize(
        join_lookup(system_teams, teams, TEAM_KEY).select("acronym", "node")
    )
    anchors = system_nodes.groupBy("acronym").agg(F.min("node").alias("anchor"))
    edges = (
        join_lookup(system_nodes, anchors, ["acronym"])
        .select("node", "anchor")
        .toDF("a", "b")
    )
    anchor_counts = anchors.groupBy(F.col("anchor").alias("node")).agg(
        F.count("*").alias("n_anchored")
    )
    team_components = materialize(
        teams.join(connected_components(edges), "node", "left")
        .join(anchor_counts, "node", "left")
        .select(
            *TEAM_KEY, F.coalesce("component", "node").alias("component"), "n_anchored"
        )
    )
    min_team_key = F.min(F.struct(*TEAM_KEY))
    groups = team_components.groupBy("component").agg(
        *(min_team_key[name].alias(f"group_{name}") for name in TEAM_KEY),
        F.count("*").alias("n_teams"),
        F.sum("n_anchored").alias("n_systems"),
    )
    return join_lookup(team_components, groups, ["component"]).drop(
        "component", "n_anchored"
    )


def compute_repair_impact(
    df: DataFrame, lookup: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute each team's total score and scorable row count before and after repair, in a single pass."""
    enriched = with_owner(filter_scorable_rows(df, unit=()), lookup, is_unidentified())
    partials = enriched.groupBy(*TEAM_KEY, *OWNER_COLUMNS, *REQUIREMENT_KEY).agg(
        *status_aggregates(), F.count("*").alias("n_rows")
    )
    before = F.struct(F.lit("before").alias("stage"), *TEAM_KEY)
    after = F.struct(
        F.lit("after").alias("stage"),
        *(column.alias(name) for name, column in repaired_team_columns().items()),
    )
    by_stage = partials.select(
        F.inline(F.array(before, after)),
        *partials.drop(*TEAM_KEY, *OWNER_COLUMNS).columns,
    )

    unit = ("stage", *TEAM_KEY)
    extras = [F.sum("n_rows").alias("n_rows")]
    totals = compute_total_scores(
        merge_summaries(by_stage.dropna(subset=TEAM_KEY), unit, extras),
        weights,
        unit,
        extras,
    )
    pivot_aggs = (
        F.max(F.when(F.col("stage") == stage, F.col(source))).alias(f"{name}_{stage}")
        for name, source in (("score", "total_score"), ("rows", "n_rows"))
        for stage in ("before", "after")
    )
    return (
        totals.groupBy(*TEAM_KEY)
        .agg(*pivot_aggs)
        .fillna(0, ["rows_before", "rows_after"])
    )


def _normalized_team() -> list[Column]:
    return [normalize_text(name).alias(name) for name in TEAM_KEY]


def _build_wildcard_patterns(
    acronyms: DataFrame, column_name: str, widths: tuple[int, ...]
) -> DataFrame:
    text = F.col(column_name)
    width = F.col("width")
    start = F.col("start")
    edits = acronyms.select(
        "*", F.posexplode(F.lit(list(widths))).alias("edit", "width")
    )
    positions = edits.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length(text) - width))
    )
    pattern = F.xxhash64(
        "edit", start, F.left(text, start), F.substr(text, start + width + 1)
    )
    return positions.withColumn("pattern", pattern).drop(
        column_name, "edit", "width", "start"
    )
