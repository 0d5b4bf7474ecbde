"""Credential detection with built-in Spark functions.

A permissive regex finds candidates and a random forest filters out false positives. The forest is trained with MLlib
and then evaluated as an array of nodes, so candidates are scored within their document's row and a scan needs no
shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.columns import with_optimizer_barrier, nested_literal
from pillarcard.llm.corpus import (
    bounded_sample,
    doc_id_column,
    text_column,
    temporary_tables,
)
from pillarcard.llm.secret_examples import DICTIONARY, generate_synthetic_findings
from pillarcard.llm.spans import let, mask_spans, find_matches

# Documented formats of widely used access keys and tokens.
_PROVIDER_KEY_PATTERN = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16,}+|gh[pousr]_\w{30,}+|github_pat_\w{30,}+|glpat-[\w-]{20,}+|xox[abprs]-[\w-]{10,}+"
    r"|[sr]k_live_\w{16,}+|sk-[\w-]{32,}+|AIza[\w-]{35,}+|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
    r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+[\w+/=]{16,}+)*+(?:\s*+[\w+/=]*+\s*+-----END [A-Z ]++-----)?"
)
_SECRET_KEYWORD_PATTERN = (
    "password|passwd|pwd|passphrase|senha|secret|token|key|credentials?|auth|bearer"
)
_BENIGN_KEYWORD_PATTERN = "commit|sha[0-9]*|md5|checksum|hash|digest|etag|uuid|id|revision|example|sample|integrity"
_ASSIGNMENT_PATTERN = r"""[:=]>?[ \t]{0,8}["']?"""
_CANDIDATE_PATTERN = (
    rf"""[:=](?<=(?i:{_SECRET_KEYWORD_PATTERN})["']?[ \t]{{0,8}}.)>?[ \t]{{0,8}}["']?[^\s"',;]{{6,}}+"""
    r"|:(?<=://[\w.-]{1,32}:)[^\s:@/]{6,}+(?=@)"
    rf"|(?<![\w+/-])(?=[\w+/-]{{10}})(?:{_PROVIDER_KEY_PATTERN}|(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{{20,}}+(?:==?(?![^\s\"']))?)"
)
_TREE_NODES_SCHEMA = "array<struct<feature: int, threshold: double, below: int, above: int, vote: double>>"


@dataclass(frozen=True)
class SecretForest:
    """A random forest over the output of `extract_secret_features`, stored as a flat array of nodes.

    `below` and `above` are the indices of a node's children on either side of its threshold. A leaf points to itself.
    """

    nodes: Sequence[dict]
    roots: Sequence[int]
    depth: int
    dictionary: Sequence[str]

    def score(self, finding: Column, path: Column) -> Column:
        """Return the fraction of trees that classify a struct of `value`, `before` and `after` as a secret."""

        def count_votes(nodes: Column, values: Column) -> Column:
            def select_child(node: Column) -> Column:
                return F.when(
                    values[node["feature"]] <= node["threshold"], node["below"]
                ).otherwise(node["above"])

            leaves = F.aggregate(
                F.array_repeat(F.lit(0), self.depth),
                nested_literal(self.roots, "array<int>"),
                lambda node_ids, _: F.transform(
                    node_ids, lambda node_id: select_child(nodes[node_id])
                ),
            )
            return F.aggregate(
                leaves, F.lit(0.0), lambda total, leaf: total + nodes[leaf]["vote"]
            )

        features = extract_secret_features(
            finding["value"], finding["before"], finding["after"], path, self.dictionary
        )
        inputs = F.struct(
            nested_literal(self.nodes, _TREE_NODES_SCHEMA).alias("nodes"),
            features.alias("values"),
        )
        return let(
            inputs, lambda bound: count_votes(bound["nodes"], bound["values"])
        ) / len(self.roots)


def extract_secret_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build the feature array: length, character transitions, dictionary coverage, path and surrounding context."""
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def whole_word_pattern(alternatives: str) -> str:
        return f"(?i)(?<![a-z])(?:{alternatives})(?![a-z])"

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    context = F.concat_ws(" ", before, after)
    columns = (
        length,
        match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_rate(r"(.)(?=\1)"),
        1 - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        value.rlike(f"^(?:{_PROVIDER_KEY_PATTERN})"),
        value.rlike(r"[(\[{<].*[)\]}>]|^\$[A-Z_]+$"),
        path.rlike(whole_word_pattern("tests?|fixtures?|examples?|docs?|md|lock|sum")),
        path.rlike(
            whole_word_pattern(
                "env|config|settings|credentials|secrets?|properties|ya?ml"
            )
        ),
        before.rlike(
            rf"""(?i)(?:(?:{_SECRET_KEYWORD_PATTERN})["']?\s*[:=]>?\s*["']?|bearer |://[\w.-]+:)$"""
        ),
        before.rlike(whole_word_pattern(_BENIGN_KEYWORD_PATTERN) + r"\W*$"),
        context.rlike(whole_word_pattern(_SECRET_KEYWORD_PATTERN)),
        context.rlike(whole_word_pattern(_BENIGN_KEYWORD_PATTERN)),
    )
    return F.array(*(column.cast("double") for column in columns))


def train_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 15,
    depth: int = 7,
    max_findings: int = 200_000,
) -> SecretForest:
    """Train a forest on labeled findings: `value`, the text `before` and `after` it, `path` and boolean `is_secret`.

    At most `max_findings` rows are used. Rows with a null value or label are dropped; other nulls become empty strings.
    """
    input_columns = ("value", "before", "after", "path")
    labeled_df = (
        findings.dropna(subset=["value", "is_secret"])
        .select(*input_columns, "is_secret")
        .fillna("")
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=1
    )
    with temporary_tables(findings.sparkSession) as materialize:
        sample_df = bounded_sample(
            materialize(labeled_df), max_findings, *input_columns
        )
        features = extract_secret_features(
            *map(F.col, input_columns), dictionary
        ).alias("values")
        train_df = materialize(
            sample_df.select(features, F.col("is_secret").cast("double").alias("label"))
        )
        if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError("The findings must include both secrets and false alarms")
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector("values"))
        )
    nodes = []
    roots = [
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), nodes)
        for tree in model.trees
    ]
    return SecretForest(nodes, roots, depth, dictionary)


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest | None = None,
    min_score: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return each row's `doc_id`, `n_candidates` in the full text, the `secrets` among them and the masked `text`.

    Each secret has a `kind`, a `start` and exclusive `end` in code points, and a `score` of at least `min_score`. If no
    `forest` is given, one is trained on `generate_synthetic_findings`. A null or missing path is treated as empty.
    A null text has no candidates and stays null. Duplicate rows each get their own findings.
    """
    scanned_df = _with_candidates(
        docs, doc_id_column(docs), forest, min_score, path_column
    )
    return scanned_df.select("doc_id", "n_candidates", "secrets", "text")


def mask_secrets(
    docs: DataFrame,
    forest: SecretForest | None = None,
    min_score: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return all rows and columns of `docs`, replacing each secret found by `scan_secrets` with `[SECRET]`."""
    scanned_df = _with_candidates(
        docs, F.struct("*").alias("row"), forest, min_score, path_column
    )
    return scanned_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_candidates(
    docs: DataFrame,
    passthrough: Column,
    forest: SecretForest | None,
    min_score: float,
    path_column: str,
) -> DataFrame:
    forest = forest or train_forest(generate_synthetic_findings(docs.sparkSession))
    path = (
        F.coalesce(docs[path_column].cast("string"), F.lit(""))
        if path_column in docs.columns
        else F.lit("")
    )

    def strip_assignment(match: Column) -> Column:
        prefix = F.regexp_extract(match["value"], f"^{_ASSIGNMENT_PATTERN}", 0)
        return (
            match.withField("start", match["start"] + F.length(prefix))
            .withField("before", F.concat(match["before"], prefix))
            .withField("value", F.substr(match["value"], F.length(prefix) + 1))
        )

    def score_match(match: Column) -> Column:
        span_fields = (match[name].alias(name) for name in ("start", "end"))
        return F.struct(
            F.lit("secret").alias("kind"),
            *span_fields,
            forest.score(match, path).alias("score"),
        )

    candidates = F.transform(
        F.transform(
            find_matches(text_column(docs), _CANDIDATE_PATTERN), strip_assignment
        ),
        score_match,
    )
    text = docs["text"].cast("string").alias("text")
    candidates_df = docs.select(
        passthrough, text, with_optimizer_barrier(candidates).alias("candidates")
    )
    secrets = F.filter("candidates", lambda candidate: candidate["score"] >= min_score)
    return candidates_df.withColumns(
        {
            "n_candidates": F.size("candidates").cast("long"),
            "secrets": secrets,
            "text": mask_spans(F.col("text"), secrets),
        }
    )


def _parse_tree(lines: Iterator[str], nodes: list[dict]) -> int:
    """Parse a tree from MLlib's debug string, append its nodes to `nodes` and return the index of its root.

    The debug string is the only way to access tree nodes from Python.
    """
    node_id, line = len(nodes), next(lines)
    nodes.append(
        node := {"feature": 0, "threshold": 0.0, "below": node_id, "above": node_id}
    )
    if split := re.search(r"feature (\d+) <= (\S+)\)", line):
        node.update(
            feature=int(split[1]),
            threshold=float(split[2]),
            below=_parse_tree(lines, nodes),
        )
        next(lines)
        node["above"] = _parse_tree(lines, nodes)
    else:
        node["vote"] = float(line.split(":")[1])
    return node_id
