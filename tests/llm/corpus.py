"""Helpers for building small test corpora. All texts, pages and vectors here are synthetic."""

import random
from collections.abc import Sequence
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridpanel.storage.workspace import create_small_df

TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = (
    "bucket count digest findings fingerprint group identity ids item leaks length offset page part payload rank row "
    "score shard size slot toxic vector weight words"
).split()

_VOCABULARY = [
    "".join(parts)
    for parts in product(
        "ba de fi go hu ka le mi no pu ra se ti vo zu".split(), repeat=3
    )
]
random.Random(0).shuffle(_VOCABULARY)
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random text whose word frequencies follow Zipf's law."""
    return " ".join(
        random.Random(seed).choices(
            _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul \N{KELVIN SIGN}elvin ΟΔΟΣ cafe\u0301 naïve\xa0\xa0 x\u2003 y \u2028z 漢字かな 🙂 \x00\x01 \x01 a\x1cb",
    "It's we'll 'S don't... 3.14,\n\n<|endoftext|> a<|startoftext|>b  <|endoftext|>\n\n\nEnd  ",
    "x" * 30_000,
    generate_text(1, 400_000),
]
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS, 10_000),
    (None, generate_text(2, 40)),
    (None, None),
    *[(-7, generate_text(3, 40))] * 2,
    (2**63 - 1, generate_text(3, 40)),
]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def write_corpus(
    output_dir: Path, base_corpus_dir: Path | None = None, **tables: Sequence[tuple]
) -> str:
    """Write all tables as Parquet, appending the given rows to any base corpus and adding ``CONFLICTING_COLUMNS``."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        if base_corpus_dir:
            base_table = pq.read_table(
                base_corpus_dir / f"{name}.parquet", columns=schema.names
            )
            table = pa.concat_tables([base_table.cast(schema), table])
        for column in sorted(set(CONFLICTING_COLUMNS) - set(schema.names)):
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table, schema in TABLE_SCHEMAS.items():
            columns = ", ".join(schema.names)
            conn.execute(
                f"CREATE VIEW {table} AS SELECT {columns} FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(conn.sql(sql))
