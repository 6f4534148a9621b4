"""A filter value that isn't there is an error, never a run without the filter."""

from __future__ import annotations

import pytest

from tavola.plans import inputs
from tavola.schemas import COUNTRY_SCHEMA


def test_unlisted_country(spark):
    countries = spark.createDataFrame([(1, "Utopia")], COUNTRY_SCHEMA)
    assert inputs.country_name(countries, 1) == "Utopia"
    with pytest.raises(LookupError):
        inputs.country_name(countries, 2)


def test_missing_batch(spark):
    with pytest.raises(LookupError):
        inputs.required_batch(spark.createDataFrame([], "file_date string"))
