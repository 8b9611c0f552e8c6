"""Sources with very long documents still go through the flight and come near their target."""

import numpy as np
import pandas as pd
import pytest

from netgauge.llm import mixing


@pytest.mark.parametrize("longest", [[], [4_000], [90_000, 20_000, 4_000]])
def test_long_documents_do_not_ground_a_source(monkeypatch, longest):
    flown, fly = [], mixing.flight
    monkeypatch.setattr(mixing, "flight", lambda sizes, *rest: flown.append(len(sizes)) or fly(sizes, *rest))
    rng = np.random.default_rng(4)
    sizes = np.array(longest + rng.integers(50, 400, 50 - len(longest)).tolist())
    rows = pd.DataFrame({"size": sizes, "draw": rng.integers(1 << 60, size=50), "chance": 0.3, "groups": 1})
    got = mixing._flown(rows)
    assert flown[0] >= 15 and set(got["chance"]) <= {0.0, 1.0}
    target, taken = 0.3 * sizes.sum(), float(got["chance"] @ got["size"])
    # Where one document is longer than the target, the nearest sum may lie far from it.
    assert abs(taken - target) <= (20 if max(sizes) < target else abs(sizes[sizes < target].sum() - target) + 20)


def test_few_documents(monkeypatch):
    for sizes in ([7], [5, 5], [1_000, 1, 1]):
        rows = pd.DataFrame({"size": sizes, "draw": range(len(sizes)), "chance": 0.5, "groups": 1})
        assert set(mixing._flown(rows)["chance"]) <= {0.0, 1.0}
