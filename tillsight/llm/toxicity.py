"""A toxicity classifier: logistic regression on character n-grams with naive Bayes scaling.

Following Wang and Manning (2012), each n-gram's feature is multiplied by its log-count ratio, the
log of how much likelier it is in a toxic text than in a clean one. The regression's penalty then
lets telling n-grams have large effects and holds all others near zero.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.llm.arrays import Ragged, lengths_to_offsets, sorted_distinct
from tillsight.llm.batches import (
    make_arrow_udf,
    map_slices,
    prepare_executors,
    slice_batches,
)
from tillsight.llm.documents import sanitise_text
from tillsight.llm.workspace import workspace

NGRAM_SIZES = range(3, 7)
MAX_EXAMPLES = 100_000

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# An n-gram is used if a G-test finds it tied to the label at the 1 percent level.
_MIN_G_STATISTIC = 6.63
# Counts are divided by the root of a text's length. A few words more are assumed, so that one
# n-gram in a tiny text isn't blown up, and a text of the usual length is left as it is.
_EXTRA_WORDS, _USUAL_WORDS = 50, 300
_MAX_ITERATIONS = 50


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Hashed n-grams, their log-count ratios, and the regression's weights for them."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 from ``threshold`` on.

        Only ``text`` is read, all of it, and a null text scores like an empty one. Every row is
        kept. Given columns with these two names are replaced.
        """
        probability = make_arrow_udf(self._probabilities, "DOUBLE")
        scored = docs.withColumn("score", probability(sanitise_text()))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """The rows that score below ``threshold``, with their columns as they were."""
        probability = make_arrow_udf(self._probabilities, "DOUBLE")
        return docs.filter(probability(sanitise_text()) < threshold)

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        columns, values = _extract_features(texts, self.ngrams, self.ratios)
        effects = values * self.weights[columns.values]
        margins = (
            np.bincount(columns.row_numbers(), effects, len(texts)) + self.intercept
        )
        return np.exp(-np.logaddexp(0, -margins))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_ngrams: int = 8192,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Fit the classifier to the whole texts of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1. At most ``max_examples`` labelled ids are used,
    chosen by hash; that bounds the broadcast which finds their texts. The model keeps the
    ``max_ngrams`` n-grams most clearly tied to the label. Both classes weigh the same in the fit,
    and ``penalty`` is the strength of its L2 regularisation.

    Null ids, other labels and labels without a document are left out. An id labelled both ways is
    toxic, and an id with several rows counts once, with its smallest text. A null text is an empty
    one. Without both classes nothing can be learnt, and every text gets the smoothed share of toxic
    examples as its score, which is 0.5 without any.
    """
    prepare_executors(docs.sparkSession)
    with workspace(docs.sparkSession, "toxicity") as stage:
        examples = stage(_select_training_examples(docs, labels, max_examples))
        total, toxic = examples.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        ngrams, ratios = np.zeros(0, np.int64), np.zeros(0)
        if 0 < toxic < total:
            ngrams, ratios = _select_informative_ngrams(examples, max_ngrams)
        if not len(ngrams):
            prior = float(np.log((toxic + 1) / (total - toxic + 1)))
            return ToxicityModel(ngrams, ratios, weights=np.zeros(0), intercept=prior)

        schema = StructType().add("label", "double").add("features", VectorUDT())
        vectors = map_slices(
            examples, partial(_vectorise_batch, ngrams=ngrams, ratios=ratios), schema
        )
        class_size = F.when(F.col("label") == 1, toxic).otherwise(total - toxic)
        regression = LogisticRegression(
            weightCol="weight",
            regParam=penalty / total,
            # Standardising the features would undo their scaling.
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        # Every iteration is a job, so the vectors are gathered into one task per core.
        gathered = stage(vectors).coalesce(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        fitted = regression.fit(gathered.withColumn("weight", total / (2 * class_size)))
        return ToxicityModel(
            ngrams, ratios, fitted.coefficients.toArray(), fitted.intercept
        )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    usable = labels.select("doc_id", F.col("toxic").try_cast("int").alias("toxic"))
    usable = usable.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    per_id = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = per_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", sanitise_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).drop("doc_id")
    )


def _select_informative_ngrams(
    examples: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams most clearly tied to the label, in hash order, and their log-count ratios."""
    per_task = examples.mapInArrow(_count_by_class, "ngram INT, clean INT, toxic INT")
    # There is at most one row for each of the 2**22 hash values.
    table = (
        per_task.groupBy("ngram")
        .agg(F.sum("clean"), F.sum("toxic"))
        .toArrow()
        .sort_by("ngram")
    )
    ngrams = table[0].to_numpy()
    counts = np.stack([table[1].to_numpy(), table[2].to_numpy()])
    class_sizes = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    class_shares = class_sizes / class_sizes.sum()
    expected = counts.sum(axis=0) * class_shares
    g_statistics = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    best = np.argsort(-g_statistics, kind="stable")[:max_ngrams]
    best = np.sort(best[g_statistics[best] > _MIN_G_STATISTIC])
    # One imagined occurrence, shared between the classes by their size, smooths the counts.
    clean, toxic = np.log(counts[:, best] / class_shares + 1)
    return ngrams[best], toxic - clean


def _count_by_class(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts of one task each n-gram occurs."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in slice_batches(batches):
        words, spellings = _words(batch["text"])
        present, _ = _count_ngrams_per_text(words, _hash_word_ngrams(spellings))
        labels = np.repeat(batch["toxic"].to_numpy(), present.lengths)
        np.add.at(counts.ravel(), labels << _HASH_BITS | present.values, np.int32(1))
    seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch([seen, *counts[:, seen]], names=["ngram", "clean", "toxic"])


def _vectorise_batch(
    batch: pa.RecordBatch, ngrams: np.ndarray, ratios: np.ndarray
) -> list:
    """Labels, and features in the layout in which MLlib stores sparse vectors."""
    columns, values = _extract_features(batch["text"], ngrams, ratios)
    fields = {
        "type": np.zeros(len(batch), np.int8),
        "size": np.full(len(batch), len(ngrams), np.int32),
        "indices": pa.ListArray.from_arrays(
            columns.offsets, columns.values.astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(columns.offsets, values),
    }
    return [
        batch["toxic"],
        pa.StructArray.from_arrays(fields.values(), names=list(fields)),
    ]


def _extract_features(
    texts: pa.Array, ngrams: np.ndarray, ratios: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """For each text, the positions in ``ngrams`` of those that it holds; and their values."""
    words, spellings = _words(texts)
    found = _hash_word_ngrams(spellings, only=ngrams)
    positions = Ragged(np.searchsorted(ngrams, found.values), found.offsets)
    columns, counts = _count_ngrams_per_text(words, positions)
    damping = np.sqrt((words.lengths + _EXTRA_WORDS) / _USUAL_WORDS)
    return columns, np.log1p(counts) * ratios[columns.values] / np.repeat(
        damping, columns.lengths
    )


def _words(column: pa.Array) -> tuple[Ragged, pa.Array]:
    """Each text as the numbers of its lower-cased words, and the distinct words by number."""
    texts = Ragged.from_arrow(pc.utf8_lower(column))
    in_word = _IS_WORD_BYTE.take(texts.values)
    starts, ends = texts.runs(in_word)
    spelled = Ragged(texts.values[in_word], lengths_to_offsets(ends - starts))
    coded = spelled.to_arrow(pa.string()).dictionary_encode()
    numbers = Ragged(coded.indices.to_numpy(), np.searchsorted(starts, texts.offsets))
    return numbers, coded.dictionary


def _hash_word_ngrams(
    words: pa.Array, only: np.ndarray | slice = slice(None)
) -> Ragged:
    """Each word's distinct hashed n-grams. A space on each side lets them mark the word's edges."""
    padded = pc.binary_join_element_wise("", words, "", " ")
    wide = Ragged.from_arrow(padded).values.tobytes().decode().encode("utf-32-le")
    characters = np.frombuffer(wide, "<u4").astype(np.uint64)
    owners = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    wanted = np.zeros(1 << _HASH_BITS, dtype=bool)
    wanted[only] = True
    hashes, pairs = characters * _HASH_MULTIPLIER, []
    for size in range(2, NGRAM_SIZES.stop):
        hashes = hashes[:-1]
        hashes += characters[size - 1 :]
        hashes *= _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            buckets = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
            within_word = owners[: len(hashes)] == owners[size - 1 :]
            kept = np.flatnonzero(within_word & wanted.take(buckets))
            pairs.append(owners.take(kept) << _HASH_BITS | buckets.take(kept))
    return _unpack_row_hashes(sorted_distinct(np.concatenate(pairs)), len(words))


def _count_ngrams_per_text(
    words: Ragged, word_ngrams: Ragged
) -> tuple[Ragged, np.ndarray]:
    """The distinct n-grams of each text, and the number of its words that hold each."""
    by_word = Ragged(word_ngrams.values.astype(np.int32), word_ngrams.offsets).take(
        words.values
    )
    return Ragged(by_word.values, by_word.offsets[words.offsets]).value_counts()


def _unpack_row_hashes(pairs: np.ndarray, n_rows: int) -> Ragged:
    """Sorted numbers that hold a row above a hash, as each row's hashes."""
    offsets = lengths_to_offsets(np.bincount(pairs >> _HASH_BITS, minlength=n_rows))
    return Ragged(pairs & ((1 << _HASH_BITS) - 1), offsets)
