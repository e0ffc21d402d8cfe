"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, collect_dicts, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa", "ri", "po"),
    "bb": ("sch", "ung", "keit", "ör", "ein", "pf", "ge", "tz"),
    "cc": ("да", "ни", "ло", "пре", "ство", "ж", "ым", "ко"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row doc variant start count word words term size draw bucket hashed number position rank offset copies target "
    "threshold passes budget fingerprint component_id score held_out label found leaks matches stratum kept spans _key"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "aa",
        "source": "web",
        "n_chars": len(text or ""),
        **overrides,
    }


def make_corpus_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return documents(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def make_edge_case_rows() -> list[dict]:
    """Return rows with nulls in each column, empty and very long texts, unusual whitespace, and duplicate texts and rows."""
    duplicate_row = make_document(10, generate_text(10, 70))
    return [
        make_document(0, None),
        make_document(1, ""),
        make_document(2, " \t\r\n\x0b\x0c "),
        make_document(3, "One"),
        make_document(4, generate_text(4, 30_000)),
        make_document(5, "x" * 200_000),
        make_document(6, "İstanbul ÉCOLE \U0001f600 a\x00b c \x1c ß"),
        make_document(
            7, generate_text(7, 80, "bb"), lang=None, source=None, n_chars=None
        ),
        make_document(8, generate_text(8, 80, "bb"), lang="bb", source="books"),
        make_document(9, generate_text(8, 80, "bb"), lang="bb", source="books"),
        duplicate_row,
        duplicate_row,
        make_document(-11, "12 34 -- 56"),
        make_document(None, generate_text(12, 60)),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in collect_dicts(df)}


def write_tables(
    output_dir: Path,
    docs: list[dict],
    benchmark: list[dict] = (),
    labels: list[dict] = (),
) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, docs),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
        "labels": (LABELS_SCHEMA, labels),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, list(rows)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
