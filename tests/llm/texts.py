"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.arrays import Ragged

_SYLLABLES = "an er in on re th ti ou ed en ha ly st wh ñó é ß ach ment ción".split()
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    row doc version digest start end copies salt slices node cluster bands hash depth entry id size
    lot bin ids cut change given excerpts chunks leader filter_part filter_bits toxic label a.b
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two WORDS",
    "it's  they'll   x　 y\u0085 z \x1c \x00 \r\n\r\n  end ",
    "a<|endoftext|> b <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endof text|>",
    "J̌ ǰ É İ ΟΔΟΣ ẞ 👩‍👩‍👧 ﬁ",
    "这是一个没有空格的句子。" * 40,
    "x" * 5_000,
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic text from a seed. Different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40):x}"
    return " ".join(words)


def make_ragged(texts: Iterable[str | None]) -> Ragged:
    return Ragged.from_arrow(pa.array(list(texts), pa.string()))


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame plus the CLASHING_NAMES columns, each set to its name."""
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string()).coalesce(3)
    return docs_df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_extra_columns_intact(result: pa.Table) -> None:
    for name in CLASHING_NAMES:
        assert set(result[name].to_pylist()) <= {name}
