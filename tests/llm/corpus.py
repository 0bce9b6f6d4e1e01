"""Helpers for building small synthetic test corpora."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartloom.functions.rows import create_small_dataframe
from cartloom.llm.tables import SCHEMAS

SYLLABLES = {
    "ka": "ka ki ku ta ti tu ma mi na no".split(),
    "ro": "ro re ra lo le la vo ve sé ón".split(),
    "zw": "zwi sch ung eck arg ütz pfl orn ach ist".split(),
}

# Inputs that have broken tokenisers: null or empty text, no words, unusual whitespace, other scripts, control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "A",
    "one two",
    "x\u00a0y\x1fz \x00 É é İ",
    "😀 漢字 e\u0301",
    "a\r\nb\vc\fd  e ",
]

# Output and temporary column names used by the operators, for testing name collisions.
CLASHING_NAMES = """score size key row node group root n n_words n_tokens held_out kept language probability plan
    quality source_key rated_id found host verdict fingerprint term side place a.b""".split()


def words(n_words: int, seed: int, language: str = "ka") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, language: str = "ka") -> str:
    return " ".join(words(n_words, seed, language))


def tokens(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def table(spark, name: str, rows):
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def documents(spark, texts, ids=None, langs=None, sources=None):
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    nulls = [None] * len(texts)
    columns = ids or range(len(texts)), texts, langs or nulls, sources or nulls
    return table(
        spark,
        "documents",
        [(*row, len(row[1] or "")) for row in zip(*columns, strict=True)],
    ).coalesce(2)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_NAMES})


def write_folder(output_dir: Path, **tables) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for path in (Path(data_dir, f"{name}.parquet") for name in SCHEMAS):
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(statement))


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
