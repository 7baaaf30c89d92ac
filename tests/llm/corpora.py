"""Small test corpora. All text is synthetic, generated from made-up syllables."""

import random
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba do fi gu ha jo ke li mu na po qua ri so tu ve wa xi yo zu".split()
_FUNCTION_WORDS = "a an the of to in on is it as".split()

# Names the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "score predicted keep key size votes fingerprint component_id identity row group first shard "
    "ids start n_tokens n_bytes digest copy cell draw tokens probability sampled weight best "
    "text_hash item_id distance contaminated host path rule verdict id vector code rank "
    "held_out topic claim columns values over_limit folder"
).split()


def generate_words(count: int, seed: int) -> list[str]:
    """Generate ``count`` synthetic words, about a third of which are short function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    """Generate sentences with a total of ``count`` synthetic words."""
    words = generate_words(count, seed)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a 3-partition DataFrame of ``(doc_id, text)`` rows with one language and source."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.array(
                [None if row[1] is None else "en" for row in rows], pa.string()
            ),
            "source": pa.array(
                [None if row[0] is None else "web" for row in rows], pa.string()
            ),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame using each text's index as its ``doc_id``."""
    return documents(spark, list(enumerate(texts)))


@cache
def odd_rows() -> list[tuple]:
    """Return edge cases: null, empty and very long texts, null or duplicate IDs, duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(40, 4)),
        (4, generate_text(40, 4)),
        (5, generate_text(40, 5)),
        (5, generate_text(40, 6)),
        (None, generate_text(40, 7)),
        (None, None),
        (6, generate_text(120_000, 8)),
        (7, "x" * 200_000),
        (8, "Ünï çödé 漢字かな \U0001f600 \x00 e\u0301 İß"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of ``CLASHING_NAMES``, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CLASHING_NAMES, "a.b"))
    )


def sorted_rows(rows) -> list[tuple]:
    """Convert a DataFrame or iterable of rows to tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
