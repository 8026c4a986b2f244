"""Model tables against independent reference SQL run in DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from compare import diff_frames, duck_connection
from marketlift.plans import reference_sql
from marketlift.plans.models import Models

QUERIES = sorted(reference_sql.MODEL_OF_QUERY)


def _spark_result(m: Models, query: str):
    if query == "campaign_weekly_spend":
        return m.campaign_weekly_spend()
    if query == "campaign_weekly_funnel":
        return m.campaign_weekly_funnel()
    return m.table(reference_sql.MODEL_OF_QUERY[query])


@pytest.fixture(scope="module", params=["sf01", "odd"])
def dataset(request, spark):
    location = request.getfixturevalue(request.param)
    return Models.from_location(spark, location), duck_connection(location)


@pytest.mark.parametrize("query", QUERIES)
def test_model_matches_reference_sql(dataset, query):
    m, con = dataset
    ref = con.execute(reference_sql.model_statement(query)).df()
    assert diff_frames(_spark_result(m, query).toPandas(), ref) is None


def test_dq_summary_matches_reference_sql(dataset):
    m, con = dataset
    ref = con.execute(reference_sql.dq_summary_statement()).df()
    got = m.mart_data_quality_summary.toPandas()
    assert diff_frames(got, ref) is None
    assert list(got["source_table"] + "/" + got["dq_flag"]) == list(ref["source_table"] + "/" + ref["dq_flag"])
