"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staymart.llm.batches import TextBatch

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "str", "lang": "str", "source": "str"}
)
# Names that the operators use for temporary columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "count",
    "node",
    "size",
    "draw",
    "words",
    "_salt",
    "a.b",
    "c`d",
)
SYLLABLES = {
    "en": "th er an in on re ed ing wh sh".split(),
    "de": "ch sch ei ung keit pf tz ü ä ß".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = Random(f"{seed}")
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    words = ("".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths)
    return "".join(word + rng.choice(separators) for word in words).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, and a duplicate row and id."""
    return [
        (1, generate_text(1, 60), "en", "web"),
        (1, generate_text(1, 60), "en", "web"),
        (2, generate_text(2, 80, "de"), "de", "web"),
        (2, generate_text(3, 50, "de"), "de", "books"),
        (3, None, "en", "web"),
        (4, "", "de", None),
        (5, " \n\t ", None, "books"),
        (6, "12 + 30 = 42 😀", None, None),
        (None, generate_text(4, 70), None, "books"),
        (None, None, None, None),
        (2**63 - 1, generate_text(5, 60_000), "en", "web"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of `doc_id`, `text`, and optionally `lang` and `source`."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def make_texts(strings: Iterable[str]) -> TextBatch:
    return TextBatch(pa.array(list(strings), pa.string()))
