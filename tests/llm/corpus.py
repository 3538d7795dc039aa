"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    band block bucket carried class content fields found host ids joined key lane node numbers origin page rank repeats
    score shard sketch start template tiebreak turn units version
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t ",
    "x",
    "12 34 !?",
    " leading",
    "trailing ",
    "two  spaces   three    ",
    "tab\there\r\nnext \n line",
    "é è  wide \u3000 gap",
    "mark ▁ inside▁ a▁▁ word",
    "日本語のテキストです",
    "🙂 🙂\u200d↔\ufe0f",
    "nul\0byte",
    "it's <|endoftext|> <s> ",
    "a" * 3000,
    "ab " * 2000,
]


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering unusual and very long texts, a duplicate row, an id with two texts, and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, random_text(1, 30_000)),
        (2001, random_text(2, 40)),
        (2001, random_text(2, 40)),
        (-2002, random_text(3, 40)),
        (-2002, random_text(4, 40)),
        (None, random_text(5, 40)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def mixed_whitespace_texts(count: int) -> list[str]:
    """Generate short texts with adjacent whitespace characters of every kind, where tokenizers are most error-prone."""
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x1c",
        "\x85",
        " ",
        " ",
        "\u3000",
        "▁",
        "a",
        "é",
        "'s",
        "7",
        ".",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(count)]


def reference_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
