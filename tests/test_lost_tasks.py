"""Tests that retrying partially completed tasks does not drop or duplicate rows."""

import pytest
from pyspark import TaskContext

from tests.comparing import assert_same_rows
from tillsight.operators.enrich import enrich
from tillsight.operators.quarantine import with_quarantine_reason
from tillsight.plans.inputs import read_raw_rows
from tillsight.plans.loads import upsert_days
from tillsight.plans.processing import folder_writer, run_per_outlet

WRITERS = {
    "enrichment": lambda df, output_dir: folder_writer(output_dir)(
        "daily_enriched", enrich(df)
    ),
    "outlet_etl": lambda df, output_dir: run_per_outlet(df, output_dir)[
        1
    ].daily_enriched,
    "quarantine": lambda df, output_dir: folder_writer(output_dir)(
        "rows", with_quarantine_reason(df)
    ),
    "upsert": lambda df, output_dir: upsert_days(df, "first", output_dir),
}


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it yields its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose by the test")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_task_retries_produce_identical_output(
    spark, messy_dir, tmp_path, as_on_a_cluster, write
):
    raw_df = read_raw_rows(spark, messy_dir)
    expected = write(raw_df, str(tmp_path / "undisturbed")).collect()
    assert_same_rows(
        write(fail_first_attempt(raw_df), str(tmp_path / "retried")).collect(), expected
    )
