"""The pooled models are set up with the arguments of the comparison."""

import pyspark.ml.regression
import pytest

from marketlens.plans import models


class _Reached(Exception):
    pass


@pytest.mark.parametrize("given, bins", [({}, 128), ({"boosting_bins": 200}, 200)])
def test_boosting_takes_its_bins(spark, data_root, monkeypatch, given, bins):
    def stop(**settings):
        assert settings.get("maxBins") == bins
        raise _Reached

    monkeypatch.setattr(pyspark.ml.regression, "GBTRegressor", stop)
    with pytest.raises(_Reached):
        models.pooled_valuation_model_comparison(spark, f"{data_root}/sf0.001", **given)
