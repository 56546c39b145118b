"""Every catalogue query against its DuckDB reference SQL."""

import os

import pytest
from data_folders import data_dir

from fraudmart.plans import catalog as C
from fraudmart.plans import catalog_sql as S
from fraudmart.plans.compare import diff_rows
from fraudmart.plans.sources import RAW_TABLES

QUERY_OF = {
    "RECORD_LOAD_SQL": "record_load",
    "LOAD_DIMENSIONS_SQL": "load_dimensions",
    "LOADED_TRANSACTIONS_SQL": "transactions",
    "TERMINAL_HISTORY_SQL": "rebuild_terminal_history",
    "BLACKLIST_HISTORY_SQL": "rebuild_blacklist_history",
}
PAIRS = sorted(
    (QUERY_OF.get(name, name[: -len("_SQL")].lower()), name) for name in dir(S) if name.endswith("_SQL")
)
FOLDERS = ["sf0.001"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql_name", PAIRS)
def test_query_matches_reference_sql(spark, folder, query, sql_name):
    src = data_dir(folder)
    result = diff_rows(getattr(C, query)(spark, src), getattr(S, sql_name), src, RAW_TABLES)
    assert result["only_spark"] == [] and result["only_reference"] == [], result
    assert result["spark"] == result["reference"]
