"""Look-alike estimate for new stores: trimmed least squares with forward feature selection.

Every new store has its own cohort (mature stores of its hub plus itself), so the
fits are independent and run as one grouped ``applyInPandas``. Within a cohort:
features and the target are scaled by their largest magnitude; a fit keeps the rows inside the
1.5 IQR fences of the target, then drops the worst-fitting row one at a time until
``keep`` of the rows remain; it is rejected when a coefficient exceeds 10
on that scale. Forward selection adds, each round, the candidate with the best training
R² among those within 0.05 of the best cross-validated R², while that improves; of its
steps, the one with the smallest gap between training and cross-validated R² is kept.
While either R² stays below 0.6 the fit is retried with fewer rows kept, more features
and three-way products, and the attempt with the best cross-validated R² wins.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.latest import latest_row

RESULT_SCHEMA = ("target_id bigint, hub_id bigint, n_cohort int, features array<string>, prediction double, "
                 "r2_train double, r2_test double, peers array<bigint>, reason string, attempt int")


def _ols(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    return beta


def _predict(beta: np.ndarray, x: np.ndarray) -> np.ndarray:
    return beta[0] + x @ beta[1:]


def _r2(y: np.ndarray, pred: np.ndarray) -> float:
    ss = float(((y - y.mean()) ** 2).sum())
    return 1.0 - float(((y - pred) ** 2).sum()) / ss if ss > 0 else 0.0


def _iqr_inside(v: np.ndarray) -> np.ndarray:
    q1, q3 = np.percentile(v, [25, 75])
    iqr = q3 - q1
    return (v > q1 - 1.5 * iqr) & (v < q3 + 1.5 * iqr)


def trimmed_fit(x: np.ndarray, y: np.ndarray, ids: np.ndarray, keep: float = 0.75, max_coef: float = 10.0,
                folds: int = 5):
    """(beta, train R², mean fold R², kept mask) or None when rejected."""
    n = len(y)
    inside = _iqr_inside(y)
    if inside.sum() < round(n / 2) or inside.sum() < x.shape[1] + 2:
        return None
    kept = inside.copy()
    goal = max(int(n * keep), x.shape[1] + 2)
    while kept.sum() > goal:
        beta = _ols(x[kept], y[kept])
        resid = np.abs(y - _predict(beta, x))
        resid[~kept] = -np.inf
        worst = max(np.flatnonzero(resid == resid.max()), key=lambda i: ids[i])
        kept[worst] = False
    beta = _ols(x[kept], y[kept])
    if np.any(beta[1:] > max_coef):
        return None
    train_r2 = _r2(y[kept], _predict(beta, x[kept]))
    rows = np.flatnonzero(kept)
    order = rows[np.argsort(ids[rows])]
    scores = []
    for f in range(folds):
        test = order[f::folds]
        train = np.setdiff1d(order, test)
        if len(test) < 2 or len(train) < x.shape[1] + 2:
            continue
        b = _ols(x[train], y[train])
        scores.append(_r2(y[test], _predict(b, x[test])))
    test_r2 = float(np.mean(scores)) if scores else float("nan")
    return beta, train_r2, test_r2, kept


def forward_select(x: np.ndarray, y: np.ndarray, ids: np.ndarray, names: Sequence[str], max_features: int = 10,
                   band: float = 0.05, keep: float = 0.75) -> list:
    """Forward selection history: one (columns, fit) per accepted step, in order.

    Each round adds the candidate with the best training R squared among those
    within ``band`` of the best cross-validated R squared; selection stops when the
    cross-validated R squared no longer improves.
    """
    chosen: list[int] = []
    history: list = []
    limit = min(max_features, max(1, len(y) // 4))
    while len(chosen) < limit:
        trials = []
        for j in range(x.shape[1]):
            if j in chosen:
                continue
            fit = trimmed_fit(x[:, chosen + [j]], y, ids, keep=keep)
            if fit is not None and not np.isnan(fit[2]):
                trials.append((j, fit))
        if not trials:
            break
        top = max(t[1][2] for t in trials)
        pick = max((t for t in trials if t[1][2] >= top - band), key=lambda t: (t[1][1], -t[0]))
        if history and pick[1][2] <= history[-1][1][2]:
            break
        chosen.append(pick[0])
        history.append((list(chosen), pick[1]))
    return history


# Limits on the relative gap |train R2 - cross-validated R2| / train R2, loosened in turn.
PREFIX_GAPS = (0.15, 0.22, 0.29)


def choose_prefix(history: list, band: float = 0.05, gaps: Sequence[float] = PREFIX_GAPS):
    """Pick the selection step that generalises best, or the best cross-validated one.

    Among the remaining steps within ``band`` of their best cross-validated R
    squared, the one with the least relative train-to-validation gap is taken if the
    gap is within the limit; otherwise it is discarded and the choice repeated. When
    no step is left, the limit is loosened and the search restarts on all steps.
    """
    if not history:
        return None

    def gap(step):
        train, test = step[1][1], step[1][2]
        return abs(train - test) / train if train > 0 else float("inf")

    for limit in gaps:
        left = list(history)
        while left:
            top = max(step[1][2] for step in left)
            near = [step for step in left if step[1][2] >= top - band]
            pick = min(near, key=lambda step: (gap(step), len(step[0])))
            if gap(pick) <= limit:
                return pick
            left.remove(pick)
    return max(history, key=lambda step: (step[1][2], -len(step[0])))


GOOD_R2 = 0.6
# Fit settings tried in turn while either R2 of the best fit so far is below GOOD_R2.
FIT_LADDER = (
    {"keep": 0.75, "max_features": 10, "triples": False},
    {"keep": 0.68, "max_features": 10, "triples": False},
    {"keep": 0.68, "max_features": 15, "triples": False},
    {"keep": 0.68, "max_features": 15, "triples": True},
)


def triple_products(frame: pd.DataFrame, cols: Sequence[str]) -> pd.DataFrame:
    """Products of every three distinct columns, named ``a_x_b_x_c``."""
    out = {}
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            for k in range(j + 1, len(cols)):
                b, c = cols[j], cols[k]
                out[f"{a}_x_{b}_x_{c}"] = frame[a].fillna(0.0) * frame[b].fillna(0.0) * frame[c].fillna(0.0)
    return pd.DataFrame(out, index=frame.index)


def estimate_group(pdf: pd.DataFrame, features: Sequence[str], min_rows: int = 13,
                   triples: Sequence[str] = (), ladder=FIT_LADDER) -> pd.DataFrame:
    target = pdf[pdf["status"] == "new"]
    tid = int(pdf["target_id"].iloc[0])
    hub = int(pdf["hub_id"].iloc[0])
    base = {"target_id": tid, "hub_id": hub, "n_cohort": len(pdf), "features": [], "prediction": None,
            "r2_train": None, "r2_test": None, "peers": [], "reason": None, "attempt": None}
    if len(pdf) < min_rows or target.empty:
        base["reason"] = "too_few_rows"
        return pd.DataFrame([base])
    best = None
    for attempt, setting in enumerate(ladder, start=1):
        names = list(features)
        frame = pdf
        if setting["triples"]:
            if not triples:
                continue
            extra = triple_products(pdf, list(triples))
            frame = pd.concat([pdf, extra], axis=1)
            names = names + list(extra.columns)
        found = fit_cohort(frame, names, setting)
        if found is not None and (best is None or found["r2_test"] > best["r2_test"]):
            best = {**found, "attempt": attempt}
        if best is not None and min(best["r2_train"], best["r2_test"]) >= GOOD_R2:
            break
    if best is None:
        base["reason"] = "no_valid_fit"
        return pd.DataFrame([base])
    base.update(best)
    return pd.DataFrame([base])


def fit_cohort(pdf: pd.DataFrame, features: Sequence[str], setting: dict):
    """Selected features, prediction for the new store, fit quality and three nearest peers."""
    target = pdf[pdf["status"] == "new"]
    old = pdf[pdf["status"] == "old"].sort_values("store_id")
    x_all = pdf[list(features)].fillna(0.0).to_numpy(dtype=float)
    scale = np.abs(x_all).max(axis=0)
    scale[scale == 0] = 1.0
    x_old = old[list(features)].fillna(0.0).to_numpy(dtype=float) / scale
    x_new = target[list(features)].fillna(0.0).to_numpy(dtype=float) / scale
    y_raw = old["y"].to_numpy(dtype=float)
    y_scale = float(np.abs(y_raw).max()) or 1.0
    y = y_raw / y_scale
    ids = old["store_id"].to_numpy()
    step = choose_prefix(forward_select(x_old, y, ids, features, setting["max_features"], keep=setting["keep"]))
    if step is None:
        return None
    cols, (beta, r2_train, r2_test, _) = step
    pred_new = float(_predict(beta, x_new[:, cols])[0]) * y_scale
    pred_old = _predict(beta, x_old[:, cols]) * y_scale
    nearest = np.lexsort((ids, np.abs(pred_old - pred_new)))[:3]
    return {"features": [features[c] for c in cols], "prediction": pred_new, "r2_train": float(r2_train),
            "r2_test": float(r2_test), "peers": [int(ids[i]) for i in nearest]}


def lookalike_estimates(cohort_features: DataFrame, features: Sequence[str], triples: Sequence[str] = ()) -> DataFrame:
    """One estimate row per new store from rows (target_id, store_id, hub_id, status, y, features...)."""
    features, triples = list(features), list(triples)
    return cohort_features.groupBy("target_id").applyInPandas(
        lambda pdf: estimate_group(pdf, features, triples=triples), RESULT_SCHEMA
    )


def weak_fits(results: DataFrame, keys: Sequence[str] = ("target_id",), order: Sequence[str] = (),
              train: str = "r2_train", test: str = "r2_test", good: float = 0.6) -> DataFrame:
    """Fits worth another attempt: both R squared positive but at least one below ``good``.

    With ``order`` (for example a run time), only the latest result per key counts,
    so a store whose newest fit is good no longer shows up.
    """
    latest = results
    if order:
        payload = [c for c in results.columns if c not in set(keys) | set(order)]
        latest = latest_row(results, list(keys), list(order), payload)
    tr, te = F.col(train), F.col(test)
    return latest.filter((tr > 0) & (te > 0) & ((tr < good) | (te < good)))
