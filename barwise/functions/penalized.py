"""Penalised least squares from sufficient statistics.

Every quantity here is computed from moment matrices `A'A` with `A = [1, x, y]`, aggregated by
Spark per fold; the matrices are (p + 2) x (p + 2) whatever the number of rows.  The objective,
with features standardised by their mean and population standard deviation over the fitting
rows, is

    (1 / 2n) * sum (y - b0 - z.b)^2 + lambda * ((1 - alpha) / 2 * sum b_j^2 + alpha * sum |b_j|)

solved by coordinate descent on the standardised Gram matrix, warm-started along a decreasing
penalty path.  Constant features get coefficient 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Moments:
    """Moments of [1, x, y] for one set of rows (x and y measured from a common shift)."""

    m: np.ndarray  # (p + 2, p + 2)

    @property
    def n(self) -> float:
        return float(self.m[0, 0])

    def parts(self):
        p = self.m.shape[0] - 2
        n = self.m[0, 0]
        sx = self.m[0, 1:p + 1]
        sy = self.m[0, p + 1]
        sxx = self.m[1:p + 1, 1:p + 1]
        sxy = self.m[1:p + 1, p + 1]
        syy = self.m[p + 1, p + 1]
        return n, sx, sy, sxx, sxy, syy


@dataclass
class Standardised:
    mx: np.ndarray
    my: float
    sd: np.ndarray
    active: np.ndarray  # features with non-zero spread
    gram: np.ndarray    # correlation matrix of active features
    g: np.ndarray       # mean of z_j * (y - mean y) for active features


def standardise(mom: Moments, rel_tol: float = 1e-12) -> Standardised:
    n, sx, sy, sxx, sxy, _ = mom.parts()
    mx = sx / n
    my = sy / n
    cov = sxx / n - np.outer(mx, mx)
    cxy = sxy / n - mx * my
    var = np.clip(np.diag(cov), 0.0, None)
    sd = np.sqrt(var)
    scale = np.maximum(np.abs(mx), 1.0)
    active = sd > rel_tol * scale
    sa = sd[active]
    gram = cov[np.ix_(active, active)] / np.outer(sa, sa)
    np.fill_diagonal(gram, 1.0)
    g = cxy[active] / sa
    return Standardised(mx, my, sd, active, gram, g)


def lambda_max(st: Standardised, alpha: float) -> float:
    return float(np.max(np.abs(st.g))) / max(alpha, 1e-3) if st.g.size else 0.0


def lambda_path(lmax: float, n_lambda: int = 100, ratio: float = 1e-4) -> np.ndarray:
    if lmax <= 0:
        return np.zeros(n_lambda)
    return np.exp(np.linspace(np.log(lmax), np.log(lmax * ratio), n_lambda))


def _soft(v: float, t: float) -> float:
    if v > t:
        return v - t
    if v < -t:
        return v + t
    return 0.0


def coordinate_descent(gram: np.ndarray, g: np.ndarray, lam: float, alpha: float,
                       b0: np.ndarray | None = None, tol: float = 1e-12,
                       max_sweeps: int = 100_000) -> np.ndarray:
    """Minimise 1/2 b'Gb - g'b + lam * ((1 - alpha)/2 |b|^2 + alpha |b|_1) (G has unit diagonal)."""
    p = g.size
    if p == 0:
        return np.zeros(0)
    if alpha == 0.0:
        return np.linalg.solve(gram + lam * np.eye(p), g)
    b = np.zeros(p) if b0 is None else b0.copy()
    exact = feature_sign_search(gram, g, lam * alpha, lam * (1.0 - alpha), b, tol)
    if exact is not None:
        return exact
    q = gram @ b
    l1 = lam * alpha
    den = 1.0 + lam * (1.0 - alpha)
    gl = g.tolist()

    def sweep(idx) -> float:
        max_d = 0.0
        for j in idx:
            old = b[j]
            new = _soft(gl[j] - q[j] + old, l1) / den
            if new != old:
                d = new - old
                b[j] = new
                q[:] += gram[:, j] * d
                max_d = max(max_d, abs(d))
        return max_d

    # Full sweeps, each followed by an exact solve on the current active set; stop as soon
    # as either point meets the optimality conditions within `tol`.
    still = False
    for _ in range(max_sweeps):
        moved = sweep(range(p)) > 0.0
        for point in (_polish(gram, g, lam, alpha, b), b):
            if kkt_violation(gram, g, lam, alpha, point) < tol:
                return point
        if not moved:
            # A point that also stays with a fresh gradient is optimal up to rounding.
            if still:
                return b
            q[:] = gram @ b
        still = not moved
    raise ArithmeticError(f"no optimum within {max_sweeps} sweeps at penalty {lam:g}, mixing {alpha:g}")


def feature_sign_search(gram, g, l1, l2, b0, tol=1e-12, max_iter: int = 2000):
    """Exact active-set solver for 1/2 b'Gb - g'b + l2/2 |b|^2 + l1 |b|_1.

    Guess signs on an active set, solve the stationarity equations there exactly, and step
    back to the first sign change when the solution crosses zero; add the inactive coordinate
    with the largest violation when the active set is optimal.  Finite and warm-startable;
    returns None if it did not converge (the caller then falls back to coordinate descent).
    """
    p = g.size
    b = b0.copy()
    s = np.sign(b)
    eye = np.eye(p)
    for _ in range(max_iter):
        grad = g - gram @ b - l2 * b
        act = s != 0
        on_act = np.abs(grad[act] - l1 * s[act]).max(initial=0.0)
        off = np.where(act, 0.0, np.abs(grad) - l1)
        if on_act <= tol:
            j = int(np.argmax(off))
            if off[j] <= tol:
                return b
            s[j] = np.sign(grad[j])
            act = s != 0
        idx = np.flatnonzero(act)
        m = gram[np.ix_(idx, idx)] + l2 * eye[: idx.size, : idx.size]
        sol = np.linalg.lstsq(m, g[idx] - l1 * s[idx], rcond=None)[0]
        cur = b[idx]
        if np.all(np.sign(sol) == s[idx]):
            b[idx] = sol
            continue
        # Walk from the current point toward the solution; stop at the first zero crossing.
        d = sol - cur
        best_t, best_k = 1.0, None
        for k in range(idx.size):
            if d[k] != 0 and np.sign(sol[k]) != s[idx[k]]:
                t = -cur[k] / d[k] if cur[k] != 0 else 0.0
                if 0.0 <= t < best_t:
                    best_t, best_k = t, k
        new = cur + best_t * d
        if best_k is not None:
            new[best_k] = 0.0
        b[idx] = new
        s[idx] = np.sign(new)
    return None


def _polish(gram, g, lam, alpha, b):
    """Solve the stationarity equations exactly on the active set when signs are consistent."""
    act = np.flatnonzero(b)
    if act.size == 0:
        return b
    s = np.sign(b[act])
    a = gram[np.ix_(act, act)] + lam * (1.0 - alpha) * np.eye(act.size)
    try:
        sol = np.linalg.lstsq(a, g[act] - lam * alpha * s, rcond=None)[0]
    except np.linalg.LinAlgError:
        return b
    if np.all(np.sign(sol) == s):
        trial = b.copy()
        trial[act] = sol
        if kkt_violation(gram, g, lam, alpha, trial) <= kkt_violation(gram, g, lam, alpha, b):
            return trial
    return b


def kkt_violation(gram, g, lam, alpha, b) -> float:
    """Largest violation of the optimality conditions of the standardised objective."""
    if b.size == 0:
        return 0.0
    grad = g - gram @ b - lam * (1.0 - alpha) * b
    l1 = lam * alpha
    nz = b != 0
    v_nz = np.abs(grad[nz] - l1 * np.sign(b[nz])) if nz.any() else np.zeros(0)
    v_z = np.maximum(np.abs(grad[~nz]) - l1, 0.0) if (~nz).any() else np.zeros(0)
    return float(max(v_nz.max(initial=0.0), v_z.max(initial=0.0)))


def to_original_scale(st: Standardised, b: np.ndarray, shift_x: np.ndarray, shift_y: float):
    """Coefficients on the original feature scale and the intercept."""
    coef = np.zeros(st.sd.size)
    coef[st.active] = b / st.sd[st.active]
    mean_x = st.mx + shift_x
    mean_y = st.my + shift_y
    intercept = mean_y - float(coef @ mean_x)
    return intercept, coef


def heldout_mse(fold: Moments, coef: np.ndarray, intercept_shifted: float) -> float:
    """Mean squared error of y - (b0 + x.coef) over a fold, from the fold's moments."""
    n, sx, sy, sxx, sxy, syy = fold.parts()
    b0 = intercept_shifted
    sse = (syy - 2.0 * (b0 * sy + coef @ sxy) + b0 * b0 * n + 2.0 * b0 * (coef @ sx)
           + coef @ sxx @ coef)
    return float(sse / n)


@dataclass
class CVResult:
    lambdas: np.ndarray
    cvm: np.ndarray
    cvsd: np.ndarray
    i_min: int
    i_1se: int


def cross_validate(folds: list[Moments], alpha: float, lambdas: np.ndarray) -> CVResult:
    """K-fold curve: train on the other folds' moments, score the held-out fold's moments."""
    total = Moments(sum(f.m for f in folds))
    k = len(folds)
    errs = np.zeros((k, lambdas.size))
    ns = np.array([f.n for f in folds])
    for i, fold in enumerate(folds):
        train = Moments(total.m - fold.m)
        st = standardise(train)
        b = np.zeros(st.g.size)
        for j, lam in enumerate(lambdas):
            b = coordinate_descent(st.gram, st.g, lam, alpha, b, tol=1e-9)
            coef = np.zeros(st.sd.size)
            coef[st.active] = b / st.sd[st.active]
            b0 = st.my - float(coef @ st.mx)
            errs[i, j] = heldout_mse(fold, coef, b0)
    w = ns / ns.sum()
    cvm = w @ errs
    cvsd = np.sqrt((w @ (errs - cvm) ** 2) / (k - 1))
    i_min = int(np.argmin(cvm))
    limit = cvm[i_min] + cvsd[i_min]
    i_1se = int(np.flatnonzero(cvm <= limit)[0])
    return CVResult(lambdas, cvm, cvsd, i_min, i_1se)


def fit(total: Moments, alpha: float, lam: float, shift_x, shift_y, path: np.ndarray | None = None):
    """Fit at `lam` on all rows (warm-started along `path` down to `lam`); original scale."""
    st = standardise(total)
    b = np.zeros(st.g.size)
    if path is not None:
        for lp in path:
            if lp <= lam:
                break
            b = coordinate_descent(st.gram, st.g, lp, alpha, b, tol=1e-9)
    b = coordinate_descent(st.gram, st.g, lam, alpha, b, tol=1e-14)
    intercept, coef = to_original_scale(st, b, np.asarray(shift_x), float(shift_y))
    return intercept, coef, kkt_violation(st.gram, st.g, lam, alpha, b)
