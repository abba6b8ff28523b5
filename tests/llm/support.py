"""Small corpora for the tests. The texts, with their personal data and secrets, are made up."""

import random
from collections.abc import Callable, Iterable
from itertools import count, cycle
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfloom.llm.tables import COLUMNS
from tests.support.tables import assert_same_rows, records, sql_path

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
SYLLABLES = {
    "north": "ka ro ti mu sen val ik dor".split(),
    "south": "é la bo ñu che zi que fra".split(),
    "east": "ши ва до ну ле кра".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate `n_words` random words of one to three syllables each."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build the named corpus table in Arrow format. Omitted trailing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "documents", enumerate(texts))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def write_corpus(out_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write every corpus table to `out_dir` as Parquet. Tables omitted from `rows` are empty."""
    for name in COLUMNS:
        pq.write_table(table(name, rows.get(name, [])), out_dir / f"{name}.parquet")
    return str(out_dir)


def assert_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    """Assert that the job's output matches its reference SQL run in DuckDB."""
    with duckdb.connect() as conn:
        for name in COLUMNS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
        expected = conn.sql(sql_path(job).read_text(encoding="utf-8")).to_arrow_table()
    assert_same_rows(records(job(spark, data_dir)), expected.to_pylist())


_rng = random.Random(0)
PASSAGE = generate_text(_rng, 30)
ARTICLE = generate_text(_rng, 200)
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "12345 !!!",
    "ka",
    "KA",
    "\x00ka\x00 😀\u00a0İ \ufeffro\u2028ti",
    "ka" * 40_000,
    "7" * 30_000,
    generate_text(_rng, 12_000),
    ARTICLE,
    ARTICLE,
    ARTICLE.upper().replace(" ", "\n"),
    ARTICLE + " dor",
    f"{generate_text(_rng, 20)}, {PASSAGE.title()}!",
    f"{generate_text(_rng, 90)} 😀 ka.ro@ti.example 10.0.0.1 token = 'abcdef123456' mu",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/x",
    "http://notexample.org/es/",
    "http://a.example.org/ES/",
    "http://example.org/en/10?x=/es/",
    "http://example.org/en/",
    "http://example.org:80/es/",
    "http://É.com/de/#/fr/",
    "http://a.com?/de/",
    "x/y://a.com/fr/://b.com/de/\n",
]
_REGULAR_DOCUMENTS = [
    (generate_text(_rng, 60, language), language, "b")
    for language in ["north", "south"] * 5
]
EDGE_CASE_TABLES = {
    "documents": [
        *zip(count(), EDGE_CASE_TEXTS, cycle([None, "north"]), cycle([None, "", "a"])),
        *((doc_id, *row) for doc_id, row in enumerate(_REGULAR_DOCUMENTS, 100)),
    ],
    "benchmark": [
        (9, PASSAGE),
        (10, PASSAGE[:70]),
        (11, "Ik, dor: ka"),
        (12, None),
        (13, "..."),
    ],
    "labels": [
        (0, 0),
        (4, 0),
        (5, None),
        (11, 1),
        (11, 1),
        (100, 1),
        (999, 1),
        (None, 0),
    ],
    "pages": list(enumerate(EDGE_CASE_URLS)),
}
