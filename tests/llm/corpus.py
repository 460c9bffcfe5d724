"""Helpers for building small test corpora. All texts, chat turns and credentials in these tests are synthetic."""

from random import Random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names the operators use for intermediate and output columns, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "key",
    "Found",
    "row",
    "salt",
    "size",
    "copies",
    "removed",
    "place",
    "fingerprint",
    "score",
    "a.b",
)
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa"],
    "bb": ["sch", "ung", "ei", "rüb", "ch", "eit"],
    "cc": ["жи", "ла", "во", "ст", "ру", "ня"],
}


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows: list[tuple], partitions: int = 3):
    """Create a DataFrame from `(doc_id, text, lang, source)` tuples. Omitted trailing values default to null."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(partitions)


def with_colliding_columns(df):
    """Add each column in `COLLIDING_COLUMNS` to `df`, using the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def preserves_colliding_columns(df) -> bool:
    """Return whether `df` is non-empty and the columns added by `with_colliding_columns` are unchanged."""
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMNS
    )


def collect_sorted_tuples(df) -> list[tuple]:
    """Collect the rows of `df` as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [(value is not None, value) for value in row[:1]] + [repr(row)],
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}
