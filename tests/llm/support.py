"""Test helpers for generating synthetic text and small DataFrames with edge-case rows."""

import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tests.support import data_dir
from tillroll.llm.tables import SCHEMAS

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en".split(),
    "de": "ch ei ü ung be ge st ie sch ver ä ß".split(),
}
_VOCABULARIES = {
    lang: [
        "".join(word)
        for n in range(1, 5)
        for word in itertools.product(syllables, repeat=n)
    ]
    for lang, syllables in _SYLLABLES.items()
}
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(_VOCABULARIES["en"]) + 1))
)

# Intermediate and output column names used by the operators and their helpers.
CONFLICTING_COLUMNS = (
    """a b bucket component component_id contaminated copy count decoded digest draw
    fingerprint first formatted grade group kept key leader leaks n n_words page parts payload piece
    position row running serial shard slice slot spans stratum sum token_ids total toxic turns
    with.dot""".split()
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    words = random.Random(seed).choices(
        _VOCABULARIES[lang], cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )
    sentences = (
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_df(spark, rows, schema_ddl: str):
    schema = DataType.fromDDL(schema_ddl)
    table = pa.Table.from_struct_array(pa.array(list(rows), to_arrow_type(schema)))
    return spark.createDataFrame(table, schema).coalesce(3)


def document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows):
    return make_df(spark, rows, SCHEMAS["documents"])


def make_documents_df(spark, texts):
    return documents(spark, itertools.starmap(document, enumerate(texts)))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        document(1001, None),
        document(1002, ""),
        document(1003, " \n\t "),
        document(None, generate_text(1004, 80)),
        document(1005, generate_text(1005, 80), None, None),
        document(1006, generate_text(1006, 150_000)),
        document(1007, generate_text(1007, 80)),
        document(1007, generate_text(1007, 80)),
        document(1008, generate_text(1008, 80)),
        document(1008, generate_text(1009, 80)),
        document(-1, "\x00 \N{BYTE ORDER MARK} 😀 İß 漢字\N{LINE SEPARATOR}"),
        (None,) * 5,
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(row, overwritten=()) -> None:
    """Assert that each conflicting column appears once and only those in ``overwritten`` changed."""
    assert len(set(row.__fields__)) == len(row.__fields__)
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten
    )


def load_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()
