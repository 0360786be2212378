"""Row-set comparison of a Spark result with a pandas frame, floats within a tolerance."""

import numpy as np
import pandas as pd


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    keys = [c for c in got.columns if got[c].dtype.kind != "f" and want[c].dtype.kind != "f"]
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        x, y = got[c], want[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            ok = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = (x.astype(str) == y.astype(str)).to_numpy()
        assert ok.all(), f"{c}: {(~ok).sum()} rows differ, e.g. {x[~ok].head(3).tolist()} vs {y[~ok].head(3).tolist()}"
