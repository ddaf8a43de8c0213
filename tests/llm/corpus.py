"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
).append(pa.field("n_chars", pa.int64()))

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "doc",
    "result",
    "node",
    "hash",
    "count",
    "spans",
    "words",
    "bytes",
    "row",
    "label",
    "a.b",
)

_SYLLABLES = "an be cho da el fi gu ho in ja ko lu mä ne or pa ré si tu ve".split()


def generate_text(seed: object, n_words: int = 60) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def generate_lines(seed: object, n_lines: int) -> list[str]:
    return [generate_text((seed, i), 8) for i in range(n_lines)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two Words",
    "  Leading,   inner\tand trailing blanks \n",
    "no break space\u0085next\x1cfile\x00null",
    "ÉCOLE İstanbul ΣΟΦΟΣ Straße é ﬁ 漢字かな 🙂👩‍👩‍👧 𝔘",
    "it's they'RE 12.5% <|endoftext|> <s> ▁mark a_b #*$%&|<>",
    "x" * 3000,
    "\n".join(generate_lines("long", 2500)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": rest[0] if rest else "site",
        }
        | {"n_chars": None if text is None else len(text)}
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).coalesce(
        partitions
    )


def build_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate ID and nulls in every column."""
    rows = [(doc_id, text, "site") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (50, generate_text("twice"), "site")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (50, generate_text("same id"), None),
        (None, generate_text("no id"), "site"),
        (None, None, None),
    ]


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(f"own {name}").alias(name)
            for name in (*COLLIDING_COLUMNS, *extra_columns)
        ),
    )


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMNS
    )


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return [find_root(node) for node in range(n_nodes)]
