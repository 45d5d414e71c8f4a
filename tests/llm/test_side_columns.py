from __future__ import annotations

import pytest
from pyspark.errors import PythonException

from checklake.llm.side_columns import materialize_with_row_ids, attach_columns
from checklake.sources import files
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def stored(spark):
    df = spark.range(0, 100, 1, 3).selectExpr("id % 40 AS id", "'mine' AS block")
    return materialize_with_row_ids(df, "number", "rows")


@pytest.mark.parametrize("arrow_reaches", [True, False])
def test_attaches_values_by_row_id_across_blocks(stored, arrow_reaches, monkeypatch):
    monkeypatch.setattr(files, "arrow_reaches", lambda _: arrow_reaches)
    values_df = stored.selectExpr(
        "nullif(id * 2, 6) AS twice", "number", "string(number) AS name"
    )
    joined_df = attach_columns(
        stored.coalesce(1), values_df.repartition(5), "number", block_rows=16
    )
    assert joined_df.columns == ["id", "block", "number", "twice", "name"]
    assert_same_rows(
        joined_df,
        [
            (*row, None if row.id == 3 else row.id * 2, str(row.number))
            for row in stored.collect()
        ],
    )


def test_missing_values_raise_instead_of_misaligning_rows(stored):
    values_df = stored.where("id <> 7").selectExpr("number", "id AS copy")
    with pytest.raises(PythonException, match="have no values"):
        attach_columns(stored, values_df, "number").collect()
