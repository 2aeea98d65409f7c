"""Check predicate pushdown and column pruning in jobs that read wide tables."""

import re

import pytest

from lintel.models.boosting import Boosting
from lintel.plans import extraction, feature_store, featurization, price_evaluation
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (extraction.extract_filtered_listings, "EqualTo(type_bien,villa)"),
        (featurization.approx_city_medians, "GreaterThan(prix,0.0)"),
        (feature_store.feature_store_read_as_of, "LessThanOrEqual(written_at"),
        (feature_store.feature_store_read_entities, "EqualTo(group_name,geographic)"),
        (price_evaluation.regression_metrics, "EqualTo(dataset,test)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_tables, job, pushed):
    assert any(
        pushed in line
        for line in re.findall(
            "PushedFilters.*", get_physical_plan(job(spark, small_tables))
        )
    )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (featurization.row_features, "description"),
        (featurization.temporal_features, "description"),
        (price_evaluation.errors_by_city, "description"),
        (feature_store.feature_freshness, "features"),
    ],
)
def test_large_text_columns_are_pruned(spark, small_tables, job, unread):
    schemas = re.findall("ReadSchema.*", get_physical_plan(job(spark, small_tables)))
    assert schemas and not any(unread in schema for schema in schemas)
