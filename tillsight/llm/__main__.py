"""CLI entry point for the corpus queries: ``python -m tillsight.llm QUERY DATA_DIR [options]``."""

import sys

from tillsight.cli import main
from tillsight.llm import queries

QUERIES = (
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.deduplicated_passages,
    queries.pseudonymised_documents,
    queries.bpe_round_trip,
    queries.document_token_counts,
    queries.packed_pieces,
    queries.document_shards,
    queries.nearest_embeddings,
    queries.highest_inner_products,
)

if __name__ == "__main__":
    sys.exit(main(jobs={query.__name__: query for query in QUERIES}))
