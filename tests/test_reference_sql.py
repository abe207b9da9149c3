"""Every job with reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import duckdb
import pytest

from adlens.plans import sql as reference_sql
from adlens.plans.catalog import JOBS
from tests.conftest import normalise, tables_dir

TABLES = ["ad_log", "log_lines", "app_dict_lines", "app_registry", "stopword_lines", "business_areas",
          "geo_responses", "group_lines", "person_vertices", "follow_edges", "ad_impressions", "ad_clicks"]



def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, name, scale):
    folder = tables_dir(scale)
    df = JOBS[name](spark, folder)
    cols, expected = duck(folder, reference_sql.load(name))
    assert df.columns == cols
    got = normalise(df.collect())
    want = normalise(expected)
    assert len(got) == len(want)
    assert got == want
