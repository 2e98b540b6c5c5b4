"""Independent DuckDB reference queries used to validate the results of the corpus queries."""

from pathlib import Path

_FOLDER = Path(__file__).parent / "sql"

NEAR_DUPLICATE_GROUPS_SQL = (_FOLDER / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
HIGHEST_INNER_PRODUCTS_SQL = (_FOLDER / "highest_inner_products.sql").read_text(
    encoding="utf-8"
)
