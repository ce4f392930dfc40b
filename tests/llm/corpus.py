"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def generate_text(num_words, seed=0, vocabulary=5000):
    """Generate a text of random words. Texts with different seeds share no long passages."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiklmnost")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


# Null, empty, whitespace-only, non-ASCII and very long texts, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "Ünï ÇODE İ ß 漢字 😀 x y\x00z ▁ ﻿"),
    (9005, generate_text(60_000, seed=-1)),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (9006, "another text under that id"),
    (None, "a row without an id"),
]


def create_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_extra_columns(df, *names):
    """Add literal columns whose values equal their names, plus one whose name needs quoting."""
    for name in (*names, "odd.name"):
        df = df.selectExpr("*", f"'{name}' AS `{name}`")
    return df


def read_rows(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
