"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns and keep ``n_chars`` up to date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import queries
from tillsight.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tillsight.llm.packing import pack_pieces
from tillsight.llm.passages import remove_repeated_passages
from tillsight.llm.pseudonyms import pseudonymise
from tillsight.llm.workspace import workspace
from tillsight.sources.storage import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop documents scoring >= 0.7."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs, threshold=0.7)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50+ words and drop any documents this empties."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", _pack_row_struct()), min_words=50
    )
    return _with_updated_text(
        deduped_df.filter("text != '' OR size(removed_spans) = 0")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII using the key configured for the session."""
    key = queries.get_pseudonym_key(spark)
    return _with_updated_text(
        pseudonymise(docs.select("text", _pack_row_struct()), key)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(last_stage(spark, docs, sf_dir), "packed-corpus")


def _pack_row_struct() -> Column:
    """Pack all input columns into a struct so an operator's output columns can't overwrite them."""
    return F.struct("*").alias("given")


def _with_updated_text(df: DataFrame) -> DataFrame:
    row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in df.schema["given"].dataType.names:
        is_unchanged = F.col("text").eqNullSafe(F.col("given.text"))
        n_chars = F.when(is_unchanged, F.col("given.n_chars")).otherwise(
            F.length("text")
        )
        row = row.withField("n_chars", n_chars)
    return df.select(row.alias("row")).select("row.*")
