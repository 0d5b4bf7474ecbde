"""Exact Jaccard self-join on word shingles, using k-wise prefix filtering (based on Wang et al., SIGMOD 2016).

Shingles are counted across the corpus, and each set is sorted by ascending document frequency. A rare token is
indexed on its own. A frequent token is indexed together with the next one or two, which is far more selective.

Why there are no false negatives: give a combination of k tokens the weight 1/k. A token missing from the other set
invalidates combinations of total weight at most 1, and a token found only in the other set at most (k - 1)/k, which
is kept below the threshold t. A set of n tokens therefore loses at most (1 - t) n of its weight against any similar
set, and its prefix is extended until it exceeds that weight.

Sets that share an index entry are not expanded into all pairs. They are grouped under the most representative set,
the pivot, and verified against it. Only those that fail are compared with the other members, in tiles of bounded
size, so the cost of a near-duplicate cluster is roughly linear in its size.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.llm.arrays import (
    TextArray,
    TokenizedTexts,
    sizes_to_offsets,
    run_start_mask,
    hash_ngrams,
    expand_ranges,
    mix64,
    to_struct_list_array,
)
from pillarcard.llm.blocks import BLOCK_BYTES, Blocks, CountLookup, add_serial_numbers
from pillarcard.llm.components import connected_components
from pillarcard.llm.corpus import (
    Materializer,
    document_key,
    materialize_to_parquet,
    temporary_tables,
)
from pillarcard.operators.joins import Lookup, join_lookup

# A node id packs a shingle rarity score (high bits) and the document's serial number (low bits), so the smallest id
# belongs to the most representative document.
_SERIAL_BITS, _RARITY_BITS = 50, 13

_SHINGLE_SET_SCHEMA = (
    "doc_id long, text_hash long, node long, size long, digest binary, tokens array<long>, "
    "entries array<struct<signature: long, largest_partner: long>>"
)


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. `shingle_words` and `threshold` define a match; the rest only affect performance.

    A token that occurs in at least `class_limits[i]` documents is indexed in combinations of i + 2 tokens.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (64, 4096)
    tile_tokens: int = 500_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def links(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic. Accepts columns or arrays."""
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= (size + other_size) * numerator


@dataclass(frozen=True)
class NearDuplicateResult:
    """Cluster assignments and the similarity links between shingle sets.

    `documents` has `doc_id`, `text_hash`, `n_shingles`, `set_id`, `component_id` and `kept` for each input row.
    Identical sets share a `set_id`. `component_id` is the smallest `doc_id` in the connected component, and `kept` is
    true for exactly one row per component, which has that id. `links` holds pairs (a, b) of set ids.
    """

    documents: DataFrame
    links: DataFrame


def near_duplicates(
    docs: DataFrame, settings: JoinSettings | None = None, every_link: bool = False
) -> NearDuplicateResult:
    """Cluster documents whose word shingle sets meet the Jaccard threshold, directly or transitively.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit hashes. A text
    shorter than the shingle length forms a single shingle. A text that is null or has no words matches nothing, not
    even an identical text. Other duplicate rows match each other. Null ids sort last, and rows that share an id are
    treated as separate documents, ordered by text hash.

    By default, the returned links are sufficient to connect each cluster. With `every_link`, they include every pair
    of distinct sets that meets the threshold, which can be quadratic in the cluster size.
    """
    settings = settings or JoinSettings()
    documents = Blocks.of_documents(docs, settings.block_bytes)
    with temporary_tables(docs.sparkSession) as materialize:
        shingle_sets = materialize(
            documents.map_with_counts(
                lambda block: _build_shingle_sets(
                    block["text"], settings.shingle_words
                )[0],
                partial(_build_prefix_index, settings),
                _SHINGLE_SET_SCHEMA,
            )
        )
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "node")
        distinct_sets = shingle_sets.filter(F.col("digest").isNotNull()).groupBy(
            "digest"
        )
        distinct_sets = materialize(
            distinct_sets.agg(
                F.min("node").alias("node"), F.min(sort_key).alias("first")
            )
        )

        members = _group_candidates_by_pivot(
            shingle_sets.join(distinct_sets, "node", "left_semi"), materialize
        )
        tokens = shingle_sets.filter(F.col("digest").isNotNull()).select(
            "node", "size", "tokens"
        )
        members = materialize(_verify_with_pivots(members, tokens, settings))
        pivot_links = members.filter("linked").select(
            F.col("pivot").alias("a"), F.col("node").alias("b")
        )
        links = materialize_to_parquet(
            pivot_links.unionByName(
                _verify_in_tiles(members, tokens, settings, every_link, materialize)
            )
        )

        components = distinct_sets.join(
            connected_components(links, materialize), "node", "left"
        )
        components = materialize(
            components.withColumn("root", F.coalesce("root", "node"))
        )
        canonical_docs = components.groupBy("root").agg(F.min("first").alias("keeper"))
        clusters = components.join(canonical_docs, "root").select(
            "digest", F.col("node").alias("set_id"), "keeper"
        )
        is_singleton = F.col("digest").isNull()
        result = join_lookup(
            shingle_sets.drop("tokens", "entries"), clusters, ["digest"], "left"
        ).select(
            "doc_id",
            "text_hash",
            F.col("size").alias("n_shingles"),
            F.coalesce("set_id", "node").alias("set_id"),
            F.when(is_singleton, F.col("doc_id"))
            .otherwise(F.col("keeper.doc_id"))
            .alias("component_id"),
            (is_singleton | (F.col("node") == F.col("keeper.node"))).alias("kept"),
        )
        return NearDuplicateResult(materialize_to_parquet(result), links.distinct())


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with all its columns per cluster from `near_duplicates`.

    Among rows with the same id and text, an arbitrary one is kept. As long as the list of documents to drop fits
    within the session's broadcast threshold, the other texts are not shuffled.
    """
    keep_flags = near_duplicates(docs, settings).documents.groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    )
    keep_flags = keep_flags.agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    duplicate_lookup = Lookup(
        keep_flags.filter(~F.col("all_stay")).drop("all_stay"), ["key"]
    )
    keyed_docs = docs.select(document_key(docs), F.struct("*").alias("row"))
    deduplicated = duplicate_lookup.join(keyed_docs, "left_anti")
    keep_one_keys = duplicate_lookup.table.filter("one_stays")
    if not keep_one_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_lookup(keyed_docs, keep_one_keys, ["key"], "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")


def _build_shingle_sets(
    texts: TextArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the offsets that delimit the sets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    gram_hashes = hash_ngrams(
        np.concatenate([hashes, np.zeros(shingle_words, np.uint64)]), shingle_words
    )
    for row in np.flatnonzero((n_words > 0) & (n_words < shingle_words)):
        start, end = words.bounds[row : row + 2]
        gram_hashes[start] = xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())
    sizes = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = gram_hashes[expand_ranges(words.bounds[:-1], sizes)]
    bounds = sizes_to_offsets(sizes)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[bounds[:-1][sizes > 0]] = True
    return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[bounds]


def _build_prefix_index(
    settings: JoinSettings, block: pa.Table, counts_of: CountLookup
) -> pa.Table:
    """Return one row per document, with a digest, shared tokens and index entries for those that could match."""
    block, (numerator, denominator) = add_serial_numbers(block), settings.ratio
    shingles, bounds = _build_shingle_sets(block["text"], settings.shingle_words)
    counts = counts_of(shingles)
    sizes = np.diff(bounds)
    n_shared = np.diff(sizes_to_offsets(counts > 1)[bounds])
    n_shared[n_shared * denominator < sizes * numerator] = 0
    nodes = block["serial"].to_numpy().copy()
    digests = [None] * len(block)
    n_entries = np.zeros(len(block), np.int64)
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for row in np.flatnonzero(n_shared):
        doc_slice = slice(bounds[row], bounds[row + 1])
        order = np.argsort(counts[doc_slice], kind="stable")[-n_shared[row] :]
        tokens = shingles[doc_slice][order]
        signatures, max_match_sizes = _compute_prefix_signatures(
            tokens, counts[doc_slice][order], int(sizes[row]), settings
        )
        parts.append((tokens, signatures, max_match_sizes))
        digests[row], n_entries[row] = xxhash.xxh3_128_digest(
            shingles[doc_slice].tobytes()
        ), len(signatures)
        nodes[row] |= (
            int(np.mean(1 / counts[doc_slice]) * ((1 << _RARITY_BITS) - 1))
            << _SERIAL_BITS
        )
    tokens, signatures, max_match_sizes = (
        np.concatenate(part).view(np.int64) for part in zip(*parts, strict=True)
    )
    columns = {
        "doc_id": block["doc_id"],
        "text_hash": block["text_hash"],
        "node": nodes,
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "tokens": pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(n_shared), pa.int32()), tokens
        ),
        "entries": to_struct_list_array(
            sizes_to_offsets(n_entries),
            signature=signatures,
            largest_partner=max_match_sizes,
        ),
    }
    return pa.table(columns)


def _compute_prefix_signatures(
    tokens: np.ndarray, counts: np.ndarray, size: int, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix signatures and, for each, the maximum size of a similar set that first matches on it.

    `tokens` holds only the shared tokens. The rest are unique to this set: they come first in the prefix but need no
    index entries.
    """
    numerator, denominator = settings.ratio
    max_width = max(
        k
        for k in range(1, len(settings.class_limits) + 2)
        if (k - 1) * denominator < k * numerator
    )
    widths = np.minimum(
        np.searchsorted(settings.class_limits, counts, "right") + 1, max_width
    )
    weight_scale = int(np.lcm.reduce(np.arange(1, max_width + 1)))
    n_unique = size - len(tokens)
    preceding_weight = (
        n_unique * weight_scale + sizes_to_offsets(weight_scale // widths)[:-1]
    )
    prefix_length = np.count_nonzero(
        preceding_weight * denominator
        <= (denominator - numerator) * size * weight_scale
    )

    signatures = tokens[:prefix_length]
    padded = np.concatenate([tokens, np.zeros(max_width, np.uint64)])
    for step in range(1, int(widths[prefix_length - 1])):
        signatures = np.where(
            widths[:prefix_length] > step,
            mix64(signatures) + padded[step : step + prefix_length],
            signatures,
        )
    # Positional filter: a set that first matches at an entry lacks every individually indexed token before it.
    n_missing = n_unique + np.minimum(
        np.arange(prefix_length), np.count_nonzero(widths == 1)
    )
    return (
        signatures,
        (size - n_missing) * (numerator + denominator) // numerator - size,
    )


def _group_candidates_by_pivot(
    shingle_sets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return (pivot, node, largest_partner) rows such that similar sets are pivot and member, or share a pivot."""
    entries = materialize(shingle_sets.select("node", "size", F.inline("entries")))
    buckets = entries.groupBy("signature").agg(
        F.min("node").alias("pivot"),
        F.max("node").alias("last"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    candidates = entries.join(
        materialize(buckets.filter("pivot < last").drop("last")), "signature"
    ).filter("node != pivot AND smallest <= largest_partner AND size <= largest_wanted")
    return candidates.groupBy("pivot", "node").agg(
        F.max("largest_partner").alias("largest_partner")
    )


def _verify_with_pivots(
    members: DataFrame, tokens: DataFrame, settings: JoinSettings
) -> DataFrame:
    pairs = members.join(tokens, "node").join(
        tokens.toDF("pivot", "pivot_size", "pivot_tokens"), "pivot"
    )
    overlap = F.size(F.array_intersect("tokens", "pivot_tokens")).cast("long")
    is_linked = settings.links(overlap, F.col("size"), F.col("pivot_size"))
    return pairs.select(
        "pivot", "node", "size", "largest_partner", is_linked.alias("linked")
    )


def _verify_in_tiles(
    members: DataFrame,
    tokens: DataFrame,
    settings: JoinSettings,
    every_link: bool,
    materialize: Materializer,
) -> DataFrame:
    """Find links among each pivot's members. Those already linked to the pivot only probe if `every_link` is set."""
    members = members.withColumn("settled", F.col("linked") & F.lit(not every_link))
    grids = members.groupBy("pivot").agg(
        F.count("*").alias("n_members"),
        F.ceil(
            F.sum(F.when(~F.col("settled"), F.col("size"))) / settings.tile_tokens
        ).alias("n_rows"),
        F.ceil(F.sum("size") / settings.tile_tokens).alias("n_columns"),
    )
    grid_members = (
        members.drop("size")
        .join(materialize(grids.filter("n_members > 1 AND n_rows > 0")), "pivot")
        .join(tokens, "node")
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    node_hash = F.xxhash64("node")

    def assign_tile(row, column, is_probe: bool):
        return F.struct(
            (row * n_columns + column).alias("tile"), F.lit(is_probe).alias("probes")
        )

    target_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1),
        lambda row: assign_tile(row, F.pmod(node_hash, n_columns), False),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), n_columns - 1),
        lambda column: assign_tile(F.pmod(node_hash, n_rows), column, True),
    )
    assignments = F.inline(
        F.when(F.col("settled"), target_tiles).otherwise(
            F.concat(target_tiles, probe_tiles)
        )
    )
    tiles = grid_members.select(
        "pivot", "node", "size", "largest_partner", "settled", "tokens", assignments
    )
    return tiles.groupBy("pivot", "tile").applyInArrow(
        lambda tile: _probe_tile(tile, settings, every_link), "a long, b long"
    )


def _probe_tile(tile: pa.Table, settings: JoinSettings, every_link: bool) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, sizes, max_match_sizes, is_resolved, is_probe = (
        tile[name].to_numpy()
        for name in ("node", "size", "largest_partner", "settled", "probes")
    )
    lengths = pc.list_value_length(tile["tokens"]).to_numpy()
    bounds = sizes_to_offsets(lengths)
    tokens = (
        pc.list_flatten(tile["tokens"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    component_ids = np.where(is_resolved, -1, nodes)
    in_probe = np.zeros(len(tokens), bool)
    links = []
    for probe in np.flatnonzero(is_probe):
        is_candidate = (
            ~is_probe
            & (is_resolved | (nodes < nodes[probe]))
            & (component_ids != component_ids[probe])
        )
        targets = np.flatnonzero(
            is_candidate
            & (sizes <= max_match_sizes[probe])
            & (max_match_sizes >= sizes[probe])
        )
        if not len(targets):
            continue
        probe_tokens = tokens[bounds[probe] : bounds[probe + 1]]
        in_probe[probe_tokens] = True
        is_shared = in_probe[tokens[expand_ranges(bounds[targets], lengths[targets])]]
        in_probe[probe_tokens] = False
        overlaps = np.add.reduceat(
            is_shared, sizes_to_offsets(lengths[targets])[:-1], dtype=np.int64
        )
        matches = targets[settings.links(overlaps, sizes[probe], sizes[targets])]
        if not every_link:
            matched_components, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            matches = matches[first_indices]
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                probe
            ]
        links += [sorted((nodes[probe], other)) for other in nodes[matches]]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T.copy()), names=["a", "b"]
    )
