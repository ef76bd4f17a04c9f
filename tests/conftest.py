import functools
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotline.session import build_session
from tests.support import TABLES, connect_duckdb, query

# Synthetic null, malformed and edge-case values injected at random into the dirty test tables.
EDGE_CASE_VALUES = (
    None,
    None,
    None,
    "",
    " \t",
    "NaN",
    "-1",
    "0",
    "1e3",
    "2.5",
    "1,5",
    "o'éa-b 7x",
    "\u2003 12\xa0",
    "9" * 30,
)

# Hot keys, each assigned to about a third of a dirty table's rows to simulate data skew.
SKEWED_VALUES = {
    "secured_roll": {"owner": "BIG OWNER, LLC", "ngh": "HOT", "tax_rate_area": "27156"},
    "transfer_list": {
        "parcel_number": "001-0000-001-0000",
        "grantee": "Big Buyer",
        "nbr": "HOT",
    },
    "transfer_history": {"asmt": "001000001000", "transfereename": "BIG  BUYER"},
    "prop_char": {"asmt": "001000001000"},
    "asmt_master": {"assesseename": "big owner llc"},
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Write dirty copies of the mid-sized tables, with edge-case values, duplicates, hot keys and random row order."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for table_name in TABLES:
        table = pq.read_table(data_root / "sf0.01" / f"{table_name}.parquet")
        records = table.to_pylist()
        if table_name != "delivery_files":
            string_cols = [
                field.name
                for field in table.schema
                if field.type == pa.string() and field.name != "list_name"
            ]
            max_row_no = max(record["row_no"] for record in records)
            duplicates = rng.sample(records, len(records) // 20)
            records += [
                {**record, "row_no": max_row_no + index}
                for index, record in enumerate(duplicates, 1)
            ]
            for record in records:
                record |= {
                    column: value
                    for column, value in SKEWED_VALUES.get(table_name, {}).items()
                    if rng.random() < 1 / 3
                }
                record |= {
                    column: rng.choice(EDGE_CASE_VALUES)
                    for column in string_cols
                    if rng.random() < 0.01
                }
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def rough_sql(rough_dir):
    """Return a function that runs a DuckDB query against the dirty tables."""
    return functools.partial(query, connect_duckdb(rough_dir))
