"""Tests that SHAP attribution reuses computation shared between models."""

from unittest.mock import patch

import numpy as np
from numpy.polynomial import legendre

from stationcast.models.attribution import compute_shap_values
from stationcast.models.growing import fit_boosting
from stationcast.settings import BoostingSettings


def test_quadrature_nodes_are_reused_across_leaves():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 8))
    y = rng.normal(size=300)
    (model,) = fit_boosting([(x, y)], BoostingSettings(150, max_depth=5), seed=1)
    with patch.object(legendre, "leggauss", wraps=legendre.leggauss) as leggauss_spy:
        base_value, shap_values = compute_shap_values(model, x)
    assert leggauss_spy.call_count <= 3
    np.testing.assert_allclose(
        base_value + shap_values.sum(axis=1), model.predict(x), atol=1e-9
    )
