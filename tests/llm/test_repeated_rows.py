"""Tests for data skew caused by more duplicates of a row (same ID and text) than fit in one task."""

from collections import Counter

import pytest

from pillarcard.llm.blocks import Blocks
from pillarcard.llm.corpus import materialize_to_parquet
from pillarcard.llm.jaccard_join import JoinSettings, drop_near_duplicates
from pillarcard.llm.phrase_dedup import remove_repeated_phrases
from pillarcard.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import to_tuples
from tests.llm.corpora import make_documents_df, generate_text

BLOCK_BYTES = 20_000
UNIQUE_DOCS = Counter((n, generate_text(n, 50)) for n in range(10, 40))
DUPLICATE_DOCS = Counter(
    {(None, generate_text(1, 50)): 301, (2, generate_text(2, 2_000)): 3}
)
EMPTY = Counter({(None, ""): 400})
ALL_DOCS = UNIQUE_DOCS + DUPLICATE_DOCS + EMPTY


@pytest.fixture(scope="module")
def docs(spark):
    return materialize_to_parquet(make_documents_df(spark, list(ALL_DOCS.elements())))


def test_duplicates_are_distributed_evenly_across_blocks(docs, at_both_scales):
    blocks = Blocks.of_documents(docs, BLOCK_BYTES)
    assignments = to_tuples(blocks.rows.select("doc_id", "text", "block"))
    assert Counter(row[:2] for row in assignments) == ALL_DOCS
    for document, n_copies in (DUPLICATE_DOCS + EMPTY).items():
        copies_per_block = Counter(row[2] for row in assignments if row[:2] == document)
        assert max(copies_per_block.values()) == -(-n_copies // blocks.count)


def test_drop_near_duplicates_keeps_one_copy(docs, scaled_out):
    deduplicated_df = drop_near_duplicates(docs, JoinSettings(block_bytes=BLOCK_BYTES))
    assert deduplicated_df.dtypes == docs.dtypes
    assert (
        Counter(to_tuples(deduplicated_df.select("doc_id", "text")))
        == UNIQUE_DOCS + Counter(DUPLICATE_DOCS.keys()) + EMPTY
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_phrases])
def test_substring_deduplication_preserves_text_of_one_copy(docs, remove):
    result = to_tuples(remove(docs, block_bytes=BLOCK_BYTES).select("doc_id", "text"))
    assert len(result) == ALL_DOCS.total()
    assert Counter(row for row in result if row[1]) == UNIQUE_DOCS + Counter(
        DUPLICATE_DOCS.keys()
    )
