"""The sweeps against numpy fits of each configuration."""

import hashlib
import math
import os
import time

import numpy as np
import pytest

from wattlens.operators import linear as lm
from wattlens.plans.common import ID, load_clean
from wattlens.plans.models import long_frame


def _hash(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:15], 16)


def _r2(y, p):
    sst = ((y - y.mean()) ** 2).sum()
    return None if sst <= 0 else 1 - ((y - p) ** 2).sum() / sst


def _split(group, seed, size):
    """Test and training rows of a pandas group."""
    group = group.assign(_h=[_hash(seed, i) for i in group[ID]]).sort_values(["_h", ID]).reset_index(drop=True)
    n_test = math.ceil(len(group) * size)
    return group.iloc[:n_test], group.iloc[n_test:]


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return load_clean(spark, os.path.join(data_root, "sf0.001")).cache()


def test_stacked_elastic_nets_equal_coordinate_descent():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(100, 40, 7))
    x[:, :, 6] = -x[:, :, 5] + 0.05 * rng.normal(size=(100, 40))  # two features are nearly one
    y = x[:, :, 0] - x[:, :, 6] + rng.normal(size=(100, 40))
    gram, rhs = np.einsum("inj,ink->ijk", x, x) / 40, np.einsum("inj,in->ij", x, y) / 40
    for l1, l2 in ((0.01, 0.0), (0.3, 0.0), (0.008, 0.002)):
        expected = [lm.coordinate_descent(g, r, l1, l2) for g, r in zip(gram, rhs)]
        assert np.allclose(lm.elastic_net_stack(gram, rhs, l1, l2), expected, atol=1e-5)
    with pytest.raises(RuntimeError, match="converge"):
        lm.elastic_net_stack(gram, rhs, 0.01, 0.0, max_steps=2)
