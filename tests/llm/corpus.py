"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeconform.runtime import create_local_df

SYLLABLES = {
    "xa": "ka lo mi ten su ra vel do ni pa ho bu".split(),
    "xb": "sch ür ben keit zu lich gen ach tö wer eck of".split(),
    "xc": "жи ра но ву ле ко ты мо ши да бе гу".split(),
}
# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = "score spans features words window width start item key group node block shard count doc masked".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1 2 3",
    "one",
    "\x00\x01",
    "😀 é́     İß",
    "x" * 50_000,
]


def prose(seed: int, words: int = 60, language: str = "xa") -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in random_words
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {record[id_col]: record for record in collect_records(df)}


def connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
