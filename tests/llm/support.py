"""Helpers for small test corpora. All texts, names, numbers and addresses are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
# Column and variable names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """block class_id copies dims document hits host key keys m node page part paths removed
    row_key rule score seed size target targets token turns verdict version weight x""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in CLASHING_COLUMNS))


def make_docs_df(spark, rows, extra_schema: str = "") -> DataFrame:
    return with_clashing_columns(
        make_df(spark, rows, f"doc_id BIGINT, text STRING{extra_schema}")
    )


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def write_corpus(corpus_dir: Path, **tables) -> Path:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return corpus_dir


def read_table_rows(corpus_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(corpus_dir / f"{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_corpus_sql(corpus_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir / name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
