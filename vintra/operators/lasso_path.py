"""Every lasso fit of a data set, from its moments.

Between two penalties at which a slope enters or leaves the model, the lasso's
slopes are straight lines in the penalty.  So the fits at these knots describe
the fit at any penalty, and no grid has to be searched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vintra.operators.linear import Moments

#: Knots closer than this (relative) are one; a feature that others explain up to this share never enters.
CLOSE, EXPLAINED = 1e-12, 1e-10


@dataclass
class Knot:
    alpha: float
    slopes: np.ndarray
    intercept: float = 0.0


def lasso_knots(m: Moments) -> list[Knot]:
    """Fits at every penalty where the set of non-zero slopes changes, falling, and at last at 0.

    The penalty is that of ``Penalty.lasso``.  A slope that enters or leaves is 0 at its knot.
    """
    p = len(m.mean) - 1
    cov, c = m.cov[:p, :p], m.cov[:p, p]
    spread = np.sqrt(np.clip(np.diag(m.cov), 0, None))
    usable = spread[:p] > 1e-12 * np.maximum(np.abs(m.mean[:p]), 1e-300)
    knots: list[Knot] = []

    def add(alpha: float, slopes: np.ndarray) -> None:
        if not knots or alpha < knots[-1].alpha * (1 - CLOSE):
            knots.append(Knot(alpha, slopes.copy()))

    active: list[int] = []
    signs = np.zeros(p)
    if spread[p] > 1e-12 * abs(m.mean[p]) and usable.any():
        first = int(np.argmax(np.where(usable, np.abs(c), -1)))
        alpha = abs(c[first])
        add(alpha, np.zeros(p))
        active, signs[first] = [first], np.sign(c[first])
        entered, left = first, None
        while True:
            # On this stretch the active slopes are at_zero - alpha * change.
            own = cov[np.ix_(active, active)]
            at_zero, change = np.linalg.solve(own, np.column_stack([c[active], signs[active]])).T
            events = []  # (penalty, feature, sign that it enters with, or 0 if it leaves)
            for i, feature in enumerate(active):
                if feature != entered and change[i] != 0:
                    events.append((at_zero[i] / change[i], feature, 0))
            for j in np.flatnonzero(usable):
                if j in active:
                    continue
                shared = cov[j, active]
                if cov[j, j] - shared @ np.linalg.solve(own, shared) <= EXPLAINED * cov[j, j]:
                    continue
                rest, slope = c[j] - shared @ at_zero, shared @ change
                for sign in (1, -1):
                    # What just left still meets the penalty with its old sign, at this very knot.
                    if (j, sign) != left and slope != sign:
                        events.append((rest / (sign - slope), int(j), sign))
            events = [e for e in events if 0 < e[0] <= alpha * (1 + 1e-9)]
            if not events:
                slopes = np.zeros(p)
                slopes[active] = at_zero
                knots.append(Knot(0.0, slopes))
                break
            reached, feature, sign = max(events)
            alpha = min(alpha, reached)
            slopes = np.zeros(p)
            slopes[active] = at_zero - alpha * change
            if sign:
                add(alpha, slopes)
                active, entered, left = sorted([*active, feature]), feature, None
                signs[feature] = sign
            else:
                slopes[feature] = 0
                add(alpha, slopes)
                knots[-1].slopes[feature] = 0
                active.remove(feature)
                entered, left = None, (feature, int(signs[feature]))
    else:
        knots.append(Knot(0.0, np.zeros(p)))
    for knot in knots:
        knot.intercept = float(m.mean[p] - knot.slopes @ m.mean[:p])
    return knots
