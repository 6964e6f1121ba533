"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthstat.llm.tables import SCHEMAS

TEXTS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "en": "the th ing er sh ou ea wh ly ed and of".split(),
    "de": "der sch ein ung keit ich ver ge ü ß und ach".split(),
    "nl": "het ij aa oo sch een van lijk ge ui en heid".split(),
    "fr": "le eau ou é è ment que oi ier ç et les".split(),
    "es": "el ción os ñ ll ado que ue rr í y las".split(),
}


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame from tuples."""
    return spark.createDataFrame(_to_arrow_table(rows, schema)).repartition(3)


def write(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> str:
    """Write a corpus table as Parquet and return the data directory."""
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table_name]), data_dir / f"{table_name}.parquet"
    )
    return str(data_dir)


def write_texts(data_dir: Path, texts: Iterable[tuple[int, str | None]]) -> str:
    """Write (doc_id, text) pairs as the documents table."""
    return write(data_dir, "documents", [(*pair, None, None, None) for pair in texts])


def read_texts(data_dir: str) -> list[tuple[int, str | None]]:
    """Read (doc_id, text) pairs from the documents table."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


def with_columns_named(df: DataFrame, names: str) -> DataFrame:
    """Add string columns to test for name collisions with an operator's own columns."""
    return df.withColumns({name: F.lit("extra") for name in names.split()})


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate random text from syllables typical of ``lang``."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def generate_distinct_words(prefix: str, n_words: int) -> str:
    """Generate ``n_words`` distinct, space-separated words."""
    return " ".join(f"{prefix}{n}" for n in range(n_words))


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` sends any rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )
