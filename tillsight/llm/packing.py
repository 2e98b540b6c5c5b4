"""Packing of documents into fixed-length training sequences with minimal splitting.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are then assigned
to sequences by best-fit bin packing to reduce padding.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import Ragged, index_ranges, lengths_to_offsets
from tillsight.llm.batches import map_slices
from tillsight.llm.best_fit import pack_best_fit
from tillsight.llm.documents import sanitise_text
from tillsight.llm.tokenizer import TokenizerFile
from tillsight.llm.workspace import workspace
from tillsight.sources.storage import materialise


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers) and ``ids_crc32``. Only a document's first
    piece may be shorter. A null or empty text yields one piece containing just the end id. Every
    input row is encoded, including those with null or duplicate ids. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer = TokenizerFile.read(tokenizer_path)
    pieces = map_slices(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), sanitise_text().alias("text")
        ),
        partial(
            _encode_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
        ),
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Requires ``doc_id``, ``piece``, ``length`` and ``ids_crc32``. All columns are passed through, so
    drop ``ids`` first if only the layout is needed. Every row is packed, including duplicates. Ties
    in length are broken by a hash of the piece, so the layout is independent of row order and
    partitioning. Empty input produces no sequences.
    """
    rows = pieces.select(F.struct("*").alias("row"))
    indexed_rows = materialise(
        rows.withColumn("id", F.monotonically_increasing_id()), "pieces"
    )
    tiebreaker = F.xxhash64("row.doc_id", "row.piece", "row.ids_crc32")
    items = indexed_rows.select(
        "id", F.col("row.length").alias("size"), tiebreaker.alias("lot")
    )
    with workspace(pieces.sparkSession, "packing") as stage:
        assignments = materialise(pack_best_fit(items, capacity, stage), "places")
    row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return indexed_rows.join(assignments, "id").select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded ``ids`` and per-piece ``doc_ids`` and ``lengths``.

    The lengths are needed to build an attention mask that prevents cross-document attention.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _encode_and_split(
    batch: pa.RecordBatch, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> list:
    encoded = tokenizer.encode(Ragged.from_arrow(batch["text"]))
    token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
    n_pieces = encoded.lengths // capacity + 1
    row_indices = np.repeat(np.arange(len(encoded)), n_pieces)
    piece_indices = index_ranges(np.zeros_like(n_pieces), n_pieces)
    first_lengths = (encoded.lengths % capacity + 1)[row_indices]
    lengths = np.where(piece_indices == 0, first_lengths, capacity)
    starts = np.where(
        piece_indices == 0, 0, first_lengths + (piece_indices - 1) * capacity
    )
    piece_token_ids = Ragged(token_ids, lengths_to_offsets(lengths)).to_arrow()
    return [
        batch["doc_id"].take(row_indices),
        piece_indices,
        starts,
        lengths,
        piece_token_ids,
    ]
