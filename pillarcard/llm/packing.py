"""Pack tokenized documents into fixed-length training sequences."""

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.filesystem import read_text
from pillarcard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    expand_ranges,
    split_batches,
)
from pillarcard.llm.corpus import select_id_and_text, materialize_to_parquet
from pillarcard.llm.packing_plan import PackingStrategy, plan_sequences
from pillarcard.llm.tokens import TOKEN_ID_DTYPE, Encoder
from pillarcard.runtime import create_literal_df


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their sequence assignments, stored separately so that assignment shuffles no token data.

    `pieces` has `piece_id`, `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit integers).
    `places` has `piece_id`, `sequence_id` and `offset`. Sequence ids and offsets start at 0 and leave no gaps.
    """

    pieces: DataFrame
    places: DataFrame
    window: int

    def placed_pieces(self) -> DataFrame:
        return self.pieces.join(self.places, "piece_id").drop("piece_id")

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with its `n_tokens`, `pieces` and `ids`.

        `ids` is padded to the window length unless `n_tokens` is a power of two.
        """
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
        )
        n_tokens = F.sum("length").alias("n_tokens")
        grouped = (
            self.placed_pieces()
            .groupBy("sequence_id")
            .agg(n_tokens, sorted_pieces.alias("parts"))
        )
        padded_bytes = (
            F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
                self.window
            )
            * TOKEN_ID_DTYPE.itemsize
        )
        token_ids = F.aggregate(
            "parts", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
        )
        return grouped.select(
            "sequence_id",
            "n_tokens",
            F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
            F.rpad(
                token_ids,
                padded_bytes.cast("int"),
                F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
            ).alias("ids"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    max_depth: int = 3,
) -> PackingResult:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of at most `window` tokens.

    Only documents longer than the window are split, into full windows plus a remainder. `packing_plan` uses the
    histogram of piece lengths to decide how many sequences hold each combination of lengths, and the n-th piece of a
    given length is assigned to the n-th slot of that length. The tokenizer defaults to `byte_bpe_50k.json` in the
    `TOKENIZER_DIR` directory.

    A null or empty text becomes the single token `end_id`. Duplicate rows and rows with a null or duplicate id are
    packed like any other. Pieces of equal length are assigned in an order determined by their id and start offset.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or "file://" + os.path.abspath(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    definition = spark.sparkContext.broadcast(read_text(spark, tokenizer_file))
    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    pieces = texts.mapInArrow(
        partial(_tokenize_and_split, definition, window, end_id),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    pieces = materialize_to_parquet(
        pieces.withColumn("piece_id", F.monotonically_increasing_id())
    )

    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = create_literal_df(
        spark,
        _group_slots_by_length(plan_sequences(histogram, max_depth)),
        "length long, slots array<struct<first_rank: long, first_sequence: long, per_sequence: long>>",
    )
    # Safe to broadcast: the plan has one row per length, regardless of corpus size.
    ranked = _rank_within_length(pieces).join(F.broadcast(slots), "length")
    ranked = ranked.withColumn(
        "slot",
        F.element_at(F.filter("slots", lambda s: s["first_rank"] <= F.col("rank")), -1),
    )
    sequence_id = F.expr(
        "slot.first_sequence + (rank - slot.first_rank) DIV slot.per_sequence"
    )
    assignments = ranked.select(
        "piece_id", "length", "rank", sequence_id.alias("sequence_id")
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
    ) - F.col("length")
    return PackingResult(
        pieces,
        assignments.select("piece_id", "sequence_id", offset.alias("offset")),
        window,
    )


def _tokenize_and_split(
    definition: Broadcast, window: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spark allocates one core per task, so disable the tokenizer's own multithreading.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition.value)
    for batch in split_batches(batches, 4 << 20):
        token_ids, bounds = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        sizes = np.diff(bounds) + 1
        n_pieces = -(-sizes // window)
        rows = np.repeat(np.arange(len(sizes)), n_pieces)
        starts = expand_ranges(np.zeros_like(sizes), n_pieces) * window
        lengths = np.minimum(sizes[rows] - starts, window)
        columns = [
            batch["doc_id"].take(rows),
            starts,
            lengths,
            sizes[rows],
            to_binary_array(token_ids, sizes_to_offsets(lengths)),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )


def _group_slots_by_length(strategies: list[PackingStrategy]) -> list[tuple]:
    slots = {}
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in strategies:
        for length, per_sequence in Counter(lengths).items():
            slots.setdefault(length, []).append(
                (next_rank[length], first_sequence, per_sequence)
            )
            next_rank[length] += n_sequences * per_sequence
        first_sequence += n_sequences
    return list(slots.items())


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Lengths are salted to avoid skew, as most pieces may be full windows."""
    n_buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(
        F.xxhash64(F.coalesce("doc_id", "piece_id"), "start"), F.lit(n_buckets)
    )
    pieces = pieces.select(
        "piece_id", "doc_id", "start", "length", bucket.alias("lane")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        pieces.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "start", "piece_id")
    )
    rank = F.col("before") + rank_in_bucket - 1
    return pieces.join(bucket_offsets, ["length", "lane"]).select(
        "piece_id", "length", rank.alias("rank")
    )
