"""Verify that jobs with a reference SQL query return the same rows as that query on dirty input data."""

import pytest

from lotline.plans import (
    cleaning,
    publishing,
    publishing_sql,
)
from tests.support import assert_same_rows, collect_by_key, connect_duckdb, query, rows


@pytest.mark.parametrize("tables", ["tiny_dir", "rough_dir"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            publishing.curate_secured_roll,
            publishing_sql.SECURED_ROLL_WITHOUT_OUTLINES,
            id="secured",
        ),
        pytest.param(
            publishing.curate_assembled_roll,
            publishing_sql.ASSEMBLED_ROLL_WITHOUT_OUTLINES,
            id="assembled",
        ),
    ],
)
def test_curated_roll_matches_sql_regardless_of_quality_checks(
    spark, request, tables, job, statement
):
    data_dir = request.getfixturevalue(tables)
    curated = rows(job(spark, data_dir))
    geometry_by_apn = collect_by_key(
        cleaning.shapes_to_geojson(spark, data_dir), "apn", "geometry"
    )
    assert all(
        row.pop("geometry") == geometry_by_apn.get(row["apn_normalized"])
        for row in curated
    )
    assert_same_rows(curated, query(connect_duckdb(data_dir), statement))
