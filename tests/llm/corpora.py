"""Helpers for building small test corpora. All texts are synthetic."""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rxmill.sources.scratch import BROADCAST_SETTING

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "benchmark": {"item_id": LONG, "text": TEXT},
    "labels": {"doc_id": LONG, "quality": INT, "toxic": INT},
}

# Names that the operators use for their output or temporary columns.
COLLIDING_COLUMN_NAMES = """
    _record _verdict _place _match _overlap _latest _key _cut _mix key place line first count group
    size SHARD slot n_words kept spans score rate copies posterior fingerprint row a.b
""".split()


def table(columns, rows):
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_df(spark, rows, **columns):
    """Create a DataFrame with three partitions. The columns default to ``doc_id`` and ``text``."""
    rows = table(columns or {"doc_id": LONG, "text": TEXT}, rows)
    return spark.createDataFrame(rows).repartition(3)


def numbered(spark, texts):
    return make_df(spark, enumerate(texts))


def with_colliding_columns(df):
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES}
    )


def assert_input_columns_preserved(result_df, *overwritten):
    """Assert that column names are unique and colliding columns are unchanged, except ``overwritten``."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    row = result_df.first()
    preserved = [
        name for name in COLLIDING_COLUMN_NAMES if name.lower() not in overwritten
    ]
    assert [row[name] for name in preserved] == [f"own {name}" for name in preserved]


def write_corpus(path, **tables):
    """Write a Parquet corpus directory. Omitted tables are empty and short rows are null-padded."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(table(columns, tables.get(name, [])), f"{path}/{name}.parquet")
    return str(path)


def random_text(seed, n_words, alphabet="abcdefghijklmnop"):
    """Generate random text in which every fourth word is a stop word."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if n % 4 == 3
            else "".join(rng.choices(alphabet, k=6))
        )
        for n in range(n_words)
    )


def edge_case_rows():
    """Return rows with null, empty, blank and very long texts, duplicate rows and IDs, and null IDs."""
    normal_text = random_text(1, 80)
    return [
        (1, normal_text),
        (1, normal_text),
        (1, random_text(2, 60)),
        (None, normal_text),
        (None, None),
        (2, None),
        (3, ""),
        (4, " \t\n\r\n"),
        (5, "Ünï\u00a0CÖDÉ 𝒳 \x00 İ"),
        (-6, random_text(3, 40_000)),
        (7, "a" * 300_000),
        (8, "1" * 100_000),
        (9, "so " * 50_000),
    ]


@contextmanager
def without_broadcasts(spark):
    """Disable broadcast joins to simulate a corpus whose intermediate tables are too large to broadcast."""
    config_keys = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in config_keys:
            spark.conf.unset(key)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
