"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from silverreel.workspace import create_local_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "text_hash kept model _block digest node owner spans secrets sequence_id offset length start row address entry "
    "page place rule n_words perplexity _slice _metadata host path"
).split()

_SYLLABLES = "ka lo mi ren sta vo the ing or al un des".split()


def generate_text(seed, num_words=120):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows():
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank, Unicode and long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, generate_text("nameless")),
        (None, generate_text("also nameless")),
        (4, generate_text("twice")),
        (4, generate_text("twice")),
        (5, generate_text("one of two")),
        (5, generate_text("two of two")),
        (6, "word"),
        (7, "Ünïcödé İ ΣΑΣ é \U0001f600 漢字 \x00\x1c it's <|endoftext|> 12.5,x"),
        (-8, generate_text("long", 60_000)),
        (2**62, "echo " * 3000),
    ]


def make_df(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns that collide with the operators' column names."""
    return (
        create_local_df(spark, rows, schema)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def sample_rows(data_dir, table, *columns, size="sf0.01"):
    rows = pq.read_table(
        f"{data_dir}/{size}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def as_multiset(rows):
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
