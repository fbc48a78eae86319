"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.utf8(),
        "lang": pa.utf8(),
        "source": pa.utf8(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.utf8()})
PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.utf8(), "html": pa.utf8()})

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key variant rank copy count host signals matches more spans start length piece ids offset shard slot "
    "curve_index bag digest weight component kept n_words n_tokens verdict rule path gram sha1 page name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "tabs\tand\nlines\r\nand\x0bmore  spaces ",
    "no\u00a0break\u2003wide\x85next\x1cfile",
    "Ünï\u0308code İstanbul ΟΔΟΣ 語彙 \U0001f9f8\U0001f9f8 \x00 \ufffd",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>. <0x41> ▁marked▁▁",
]


def table(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark, rows):
    """Create a documents DataFrame from tuples or bare texts. A bare text uses its zero-based index as `doc_id`."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_words(seed, count):
    """Generate a list of random words. In practice, lists from different seeds share no n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghiklmnoprstu", k=9)) for _ in range(count)]


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
