"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "rank",
    "text_key",
    "document",
    "kept",
    "score",
    "shard",
    "words",
    "ids",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  Words",
    "ÀÉ İ \N{KELVIN SIGN} straße 日本語 🙂\N{NO-BREAK SPACE} x\N{EM SPACE}  y\x85 \x1c z\x00",
    "don't I'll  we've\n\n 1234 !!! <|endoftext|>   ",
    "a " * 45,
    "b" * 3000,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    words = (f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))
    return "".join(word + rng.choice("     \n") for word in words).rstrip()


def apply_random_edits(text: str, seed: int, num_edits: int = 1) -> str:
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def mixed_documents() -> list[Document]:
    """Return edge cases, exact/near duplicates, shared passages and long texts with unique ids."""
    passage = generate_text(1, 60)
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 12_000), generate_text(2, 9_000)]
    texts += [generate_text(seed, 20 + 7 * seed) for seed in range(3, 30)]
    texts += [
        generate_text(5, 55),
        generate_text(5, 55).replace(" ", " \t"),
        generate_text(5, 55).upper(),
    ]
    texts += [apply_random_edits(generate_text(40, 400), seed) for seed in range(25)]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(seed % 3, 25)}"
        for seed in range(50, 62)
    ]
    texts += [generate_text(seed, 150, vocabulary=2) for seed in range(70, 80)]
    ids = Random(0).sample(range(-50, 500), len(texts) - 1)
    return list(zip([*ids, 2**62], texts))


def documents_with_invalid_ids() -> list[Document]:
    """Return documents with duplicate rows, duplicate ids and null ids."""
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    text_c = generate_text(3, 40)
    return [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, text_b),
        (None, text_a),
        (None, text_c),
        (None, None),
    ]


def documents_to_arrow(rows: list[Document]) -> pa.Table:
    ids, texts = zip(*rows) if rows else ((), ())
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    base_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return pa.table(
        base_columns | {"lang": pa.nulls(len(rows), pa.string())} | extra_columns
    )


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Build a DataFrame from the rows, adding an all-null column and CONFLICTING_COLUMNS."""
    return spark.createDataFrame(documents_to_arrow(rows)).coalesce(2)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(query).to_arrow_table()
