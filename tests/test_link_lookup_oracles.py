"""Link and dashboard-request queries agree with their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from staylens.plans import link_lookup_sql as sql
from staylens.plans import link_queries as kq
from staylens.plans import lookup_queries as uq

CASES = [
    ("extract_links", kq.extract_links, sql.EXTRACT_LINKS_SQL),
    ("filter_links", kq.filter_links, sql.EXTRACT_LINKS_SQL),
    ("snapshot_file_names", kq.snapshot_file_names, sql.SNAPSHOT_FILE_NAMES_SQL),
    ("missing_snapshots", kq.missing_snapshots, sql.MISSING_SNAPSHOTS_SQL),
    ("lookup_zipcode_parse", uq.lookup_zipcode_parse, sql.LOOKUP_ZIPCODE_PARSE_SQL),
    ("popular_lookups", uq.popular_lookups, sql.POPULAR_LOOKUPS_SQL),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_matches_reference_sql(spark, name, query, reference, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(query(spark, data_dir), duck(reference, data_dir))
