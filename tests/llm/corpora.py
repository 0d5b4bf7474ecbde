"""Small synthetic test corpora, with text generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne su ta ri po ve an el or us ti ba dé ção ñu".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "block serial start score kept row key text_hash spans ids length features toxic a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [f"x{rng.randrange(3)}"], [words[i], "extra"]]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate rows and IDs, unusual whitespace, and repetitive or long text."""
    duplicate_text = generate_text(900, 80)
    passage = generate_text(901, 70)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\x0b\x0c\r "),
        (1003, "word"),
        (1004, "WORD"),
        (1005, duplicate_text),
        (1005, duplicate_text),
        (1006, passage),
        (1006, f"{generate_text(902, 30)}\t\t{passage}  "),
        (None, f"{passage} {generate_text(903, 60)}"),
        (None, generate_text(904, 60)),
        (None, None),
        (
            -7,
            "\ufeff😀 no\u00a0break \u00a0  wide\u3000 \x1c\x00 <|endoftext|>  it's\r\n\r\n\n"
            * 9,
        ),
        (1007, "a" * 3_000),
        (1008, "ab cd " * 900),
        (2**62, f"{generate_text(905, 30_000)} {passage}"),
    ]


def make_documents_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Build a documents DataFrame of up to three partitions, with null metadata and conflicting extra columns."""
    ids, texts = ([row[n] for row in documents] for n in (0, 1))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        "lang": pa.nulls(len(ids), pa.string()),
        "source": pa.nulls(len(ids), pa.string()),
    }
    columns |= {"n_chars": pa.nulls(len(ids), pa.int64())} | dict.fromkeys(
        CONFLICTING_COLUMNS, pa.repeat("extra", len(ids))
    )
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_in_corpus_order(docs_df: DataFrame) -> list[tuple[int | None, bytes]]:
    rows = docs_df.selectExpr(
        "doc_id", "coalesce(text, '') AS text", "xxhash64(coalesce(text, '')) AS tie"
    ).collect()
    rows.sort(key=lambda row: (row.doc_id is None, row.doc_id or 0, row.tie))
    return [(row.doc_id, row.text.encode()) for row in rows]
