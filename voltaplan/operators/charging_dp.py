"""Exact per-plan charging optimisation by dynamic programming over battery energy.

The plan problem: per 15-minute slot choose a drawn energy x (grid plus solar)
and an on/off state, minimising sum(price * grid - refund * solar) plus a small
penalty per charging start, with the battery energy bounded in every slot and
each "on" slot drawing between the charger's minimum and maximum.

For a given draw x the cheapest split is known in closed form (solar first when
it is cheaper than the grid), so a slot's cost is a convex piecewise-linear
function of x. The state after slot h is (energy, on/off) and the value
function V_h(energy) of each on/off state is piecewise linear. One slot is:

* off: V shifted by the trip debit;
* on: the infimal convolution of each linear piece of V with the slot's convex
  cost, a convex piecewise-linear function obtained by merging slopes;

then the lower envelope of all candidate pieces is taken and clipped to the
slot's energy bounds. This is exact: no energy grid, no rounding. The schedule
is recovered by walking back from the cheapest end state, where every optimal
predecessor lies on a breakpoint.

A separate convex version (no minimum draw, no start penalty) gives the
continuous relaxation: a lower bound on the cost, and on the cost to go from
any energy after any slot. A quick search that keeps few pieces first finds a
good schedule; the exact pass then leaves out only pieces that cannot beat it,
because their value plus the relaxed cost to go is higher.

A value function rarely has more than ten pieces, so the pieces are plain tuples in sorted
lists: array operations would cost far more to start than to run. Spark runs these kernels
for every plan in parallel through ``applyInPandas``.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate
from operator import mul

import numpy as np

EPS = 1e-9
INF = float("inf")


@dataclass
class PlanInput:
    price: np.ndarray       # kr/kWh drawn from the grid
    available: np.ndarray   # 1 when the vehicle may charge in the slot
    solar_cap: np.ndarray   # kWh of solar the slot can deliver (negative: no charging)
    trip: np.ndarray        # kWh debited at the end of the slot
    floor: np.ndarray       # lowest battery energy at the end of the slot
    ceiling: np.ndarray     # highest battery energy at the end of the slot
    soc0: float
    charge_eff: float
    min_kwh: float
    max_kwh: float
    refund: float
    start_penalty: float = 0.001


@dataclass
class PlanResult:
    status: str
    grid: np.ndarray | None
    solar: np.ndarray | None
    objective: float | None
    pieces: int = 0


# ---------------------------------------------------------------- slot cost

def cost_of(x: float, price: float, refund: float, cap: float) -> float:
    """Cost of drawing x kWh: solar first at -refund when cheaper than grid, then grid."""
    return price * x - ((price + refund) * min(x, cap) if price + refund > 0 and cap > 0 else 0.0)


def cost_pieces(price: float, refund: float, cap: float, lo: float, hi: float, eff: float):
    """Slopes and lengths, in stored energy, of the slot cost on drawn [lo, hi]."""
    solar_first = price + refund > 0 and cap > 0
    start = cost_of(lo, price, refund, cap)
    pieces = []
    if solar_first and cap > lo:
        cut = min(cap, hi)
        if cut > lo:
            pieces.append((-refund / eff, (cut - lo) * eff))
        if hi > cut:
            pieces.append((price / eff, (hi - cut) * eff))
    elif hi > lo:
        pieces.append((price / eff, (hi - lo) * eff))
    return start, pieces


# ---------------------------------------------------------------- piecewise-linear sets
# A function is a list of closed segments (x0, x1, y, slope) with y the value at x0, sorted by
# x0; its value at x is the minimum over segments containing x (points allowed, x0 == x1).

def evaluate(S, x: float, tolerance: float = 1e-7) -> float:
    best = INF
    for x0, x1, y, k in S:
        if x0 - tolerance <= x <= x1 + tolerance:
            v = y + k * (min(max(x, x0), x1) - x0)
            if v < best:
                best = v
    return best


def clip(S, lo: float, hi: float, shift: float = 0.0):
    """``S`` with every energy moved by ``shift``, within the bounds."""
    out = []
    for x0, x1, y, k in S:
        x0 += shift
        a, b = max(x0, lo), min(x1 + shift, hi)
        if a <= b + EPS:
            out.append((a, max(a, b), y + k * (a - x0), k))
    return out


def _append(out, segment, a: float, b: float) -> None:
    """Add ``segment`` on [a, b] to ``out``, joined to the last one if it goes on in a line."""
    if b - a <= EPS:
        return
    x0, _, y, k = segment
    y += k * (a - x0)
    if out:
        p0, p1, py, pk = out[-1]
        if abs(pk - k) <= 1e-12 and a - p1 <= EPS and p1 - p0 > EPS and abs(py + pk * (a - p0) - y) <= 1e-9:
            out[-1] = (p0, b, py, pk)
            return
    out.append((a, b, y, k))


def lower(F, G):
    """Lower envelope of two functions."""
    if not F or not G:
        return F or G
    points = [s for s in F if s[1] - s[0] <= EPS] + [s for s in G if s[1] - s[0] <= EPS]
    if points:
        F, G = ([s for s in S if s[1] - s[0] > EPS] for S in (F, G))
    out = []
    i, j, x = 0, 0, -INF
    while i < len(F) and j < len(G):
        f, g = F[i], G[j]
        f0, g0 = max(f[0], x), max(g[0], x)
        if f0 + EPS < g0:
            x = min(f[1], g0)
            _append(out, f, f0, x)
        elif g0 + EPS < f0:
            x = min(g[1], f0)
            _append(out, g, g0, x)
        else:
            a, x = max(f0, g0), min(f[1], g[1])
            if x - a > EPS:
                left = f[2] + f[3] * (a - f[0]) - g[2] - g[3] * (a - g[0])
                right = f[2] + f[3] * (x - f[0]) - g[2] - g[3] * (x - g[0])
                if left <= 0 and right <= 0:
                    _append(out, f, a, x)
                elif left >= 0 and right >= 0:
                    _append(out, g, a, x)
                else:
                    first, second = (f, g) if left < 0 else (g, f)
                    cross = a + (x - a) * left / (left - right)
                    if cross - a <= EPS:
                        cross = a
                    elif x - cross <= EPS:
                        cross = x
                    _append(out, first, a, cross)
                    _append(out, second, cross, x)
        i += f[1] <= x + EPS
        j += g[1] <= x + EPS
    for s in F[i:] or G[j:]:
        _append(out, s, max(s[0], x), s[1])
    if points:
        for s in points:
            if s[2] < evaluate(out, s[0], EPS) - EPS:
                out.append(s)
        out.sort()
    return out


def convolve(S, start: float, pieces, shift: float):
    """``S`` plus a convex cost (start value, sorted slope pieces) on stored energy.

    ``shift`` is added to every energy (stored minimum minus the trip debit). Segments that
    together are convex take the cost as one function, by merging slopes.
    """
    out, i = [], 0
    while i < len(S):
        x, end, y, k = S[i]
        slopes = [(k, end - x)]
        value = y + k * (end - x)
        i += 1
        while i < len(S) and S[i][3] >= k and abs(S[i][0] - end) <= EPS and abs(S[i][2] - value) <= EPS:
            _, after, _, k = S[i]
            slopes.append((k, after - end))
            value, end = value + k * (after - end), after
            i += 1
        x, y = x + shift, y + start
        run = []
        for k, length in sorted(slopes + pieces):
            if length > EPS:
                run.append((x, x + length, y, k))
                x, y = x + length, y + k * length
        out = lower(out, run or [(x, x, y, 0.0)])
    return out


# ---------------------------------------------------------------- exact solver

# Pieces per on/off state in the quick searches for a first schedule; a larger number is tried
# only when the smaller ones find none.
QUICK_PIECES = (3, 12, 48)
# Costs this close (kr) count as equal.
SURE = 1e-8


def can_charge(inp: PlanInput, h: int) -> bool:
    return (inp.available[h] > 0 and inp.solar_cap[h] >= 0 and inp.max_kwh >= inp.min_kwh - EPS)


def solve(inp: PlanInput) -> PlanResult:
    """Cheapest schedule for one plan, or status ``infeasible`` when none exists."""
    to_go = cost_to_go(inp)
    if to_go is None:
        return PlanResult("infeasible", None, None, None)
    bound = relaxed(to_go[0], inp.soc0)
    idle = np.zeros(len(inp.price))
    if bound >= -SURE and violations(inp, idle, idle) <= EPS:  # nothing beats not charging at all
        return PlanResult("optimal", idle, idle.copy(), 0.0)
    best = None
    for few in QUICK_PIECES:
        best = search(inp, to_go, INF, few)
        if best.status != "limit_reached" or best.grid is not None:
            break
    if best.status != "limit_reached":
        return best
    if best.grid is not None and best.objective - bound <= SURE:
        best.status = "optimal"
        return best
    return search(inp, to_go, INF if best.grid is None else best.objective)


def relaxed(to_go, x: float) -> float:
    """The relaxed cost to go from energy ``x``; beyond its ends, that of the end."""
    xs, ys, slopes = to_go
    if x <= xs[0]:
        return ys[0]
    if x >= xs[-1]:
        return ys[-1]
    i = bisect_right(xs, x) - 1
    return ys[i] + slopes[i] * (x - xs[i])


def within(S, to_go, limit: float):
    """The pieces of ``S`` on which value plus relaxed cost to go can be at most ``limit``."""
    if limit == INF:
        return S
    xs, _, slopes = to_go
    out = []
    for s in S:
        x0, x1, y, k = s
        # The sum is convex on a piece: its minimum is where the cost to go falls as the piece rises.
        at = min(max(xs[bisect_left(slopes, -k)], x0), x1)
        if y + k * (at - x0) + relaxed(to_go, at) <= limit + SURE:
            out.append(s)
    return out


def search(inp: PlanInput, to_go, limit: float, max_pieces: int | None = None) -> PlanResult:
    """The dynamic program, without pieces that cannot lead to a cost of at most ``limit``.

    With ``max_pieces`` only the most promising pieces per on/off state are kept; if that
    left any out, the status is ``limit_reached`` and the schedule need not be the cheapest.
    """
    H = len(inp.price)
    e, least, most = float(inp.charge_eff), float(inp.min_kwh), float(inp.max_kwh)
    refund, penalty = float(inp.refund), float(inp.start_penalty)
    price, trip, floor, ceiling, caps = (np.asarray(x, float).tolist() for x in (
        inp.price, inp.trip, inp.floor, inp.ceiling, np.maximum(inp.solar_cap, 0.0)))
    init = [(float(inp.soc0), float(inp.soc0), 0.0, 0.0)]
    off, on = init, []
    history = []
    pruned = False
    peak = 1
    for h in range(H):
        d, lo, hi = trip[h], floor[h], ceiling[h]
        new_off, new_on = clip(lower(off, on), lo, hi, -d), []
        if can_charge(inp, h):
            start, pieces = cost_pieces(price[h], refund, caps[h], least, most, e)
            before = lower(on, [(x0, x1, y + penalty, k) for x0, x1, y, k in off])
            new_on = clip(convolve(before, start, pieces, least * e - d), lo, hi)
        new_off, new_on = (within(S, to_go[h + 1], limit) for S in (new_off, new_on))
        if max_pieces is not None and max(len(new_off), len(new_on)) > max_pieces:
            pruned = True
            new_off, new_on = (most_promising(S, to_go[h + 1], max_pieces) for S in (new_off, new_on))
        off, on = new_off, new_on
        peak = max(peak, len(off) + len(on))
        history.append((off, on))
        if not off and not on:
            # after pruning, an empty state set no longer proves infeasibility
            return PlanResult("limit_reached" if pruned else "infeasible", None, None, None, peak)
    # cheapest end state
    value, s, state = min((v, x, state) for state, S in ((0, off), (1, on)) for x0, x1, y, k in S
                          for v, x in ((y, x0), (y + k * (x1 - x0), x1)))
    grid = np.zeros(H)
    solar = np.zeros(H)
    for h in range(H - 1, -1, -1):
        d = trip[h]
        prev = history[h - 1] if h > 0 else (init, [])
        if state == 0:
            s += d
            state = 0 if evaluate(prev[0], s) <= evaluate(prev[1], s) else 1
            continue
        cap = caps[h]
        best, x, pstate = INF, None, None
        for old, P in enumerate(prev):
            draws = {least, most, min(max(cap, least), most)}
            draws.update(min(max(draw, least), most) for p in P for draw in ((s + d - p[0]) / e, (s + d - p[1]) / e)
                         if least - EPS <= draw <= most + EPS)
            for draw in sorted(draws):
                total = (evaluate(P, s + d - e * draw) + cost_of(draw, price[h], refund, cap)
                         + (0.0 if old else penalty))
                if total < best - 1e-12:
                    best, x, pstate = total, draw, old
        if x is None:
            raise ArithmeticError(f"no predecessor of slot {h} at {s} kWh")
        solar[h] = min(x, cap) if price[h] + refund > 0 else 0.0
        grid[h] = x - solar[h]
        s += d - e * x
        state = pstate
    objective = objective_value(inp, grid, solar)
    status = "limit_reached" if pruned else "optimal"
    return PlanResult(status, grid, solar, objective, peak)


def most_promising(S, to_go, n: int):
    """The ``n`` pieces with the lowest value plus relaxed cost to go at one of their ends."""
    if len(S) <= n:
        return S
    total = [min(y + relaxed(to_go, x0), y + k * (x1 - x0) + relaxed(to_go, x1)) for x0, x1, y, k in S]
    return [S[i] for i in sorted(sorted(range(len(S)), key=total.__getitem__)[:n])]


def objective_value(inp: PlanInput, grid: np.ndarray, solar: np.ndarray) -> float:
    on = (grid + solar) > EPS
    starts = on & ~np.concatenate([[False], on[:-1]])
    return float(np.sum(inp.price * grid - inp.refund * solar) + inp.start_penalty * starts.sum())


def violations(inp: PlanInput, grid: np.ndarray, solar: np.ndarray) -> float:
    """Largest constraint violation of a schedule (0 when feasible)."""
    x = grid + solar
    soc = inp.soc0 + np.cumsum(inp.charge_eff * x - inp.trip)
    on = x > EPS
    cap = np.where(inp.solar_cap < 0, -INF, inp.solar_cap)
    v = [np.max(inp.floor - soc, initial=0), np.max(soc - inp.ceiling, initial=0),
         np.max(np.where(on, inp.min_kwh - x, 0), initial=0),
         np.max(np.where(on, x - inp.max_kwh * inp.available, 0), initial=0),
         np.max(np.where(on, solar - cap, solar), initial=0),
         np.max(-grid, initial=0), np.max(-solar, initial=0)]
    return float(max(v))


# ---------------------------------------------------------------- continuous relaxation

def relaxation_bound(inp: PlanInput) -> float | None:
    """Cheapest cost with continuous draw in [0, max * available], no minimum, no penalty.

    Returns None when even the relaxation is infeasible.
    """
    to_go = cost_to_go(inp, only_first=True)
    return None if to_go is None else relaxed(to_go[0], inp.soc0)


def cost_to_go(inp: PlanInput, only_first: bool = False) -> list[tuple[list, list, list]] | None:
    """Relaxed cost of the slots from h on, by battery energy before slot h, for h = 0..H.

    Each function is convex, given by its breakpoints, their values and the slopes between them;
    one step back in time merges the slopes of the later function with those of the slot's cost.
    None when the starting energy cannot meet the bounds. ``only_first`` leaves out all but h = 0.
    """
    e, H, refund = float(inp.charge_eff), len(inp.price), float(inp.refund)
    price, trip, floor, ceiling, caps, most = (np.asarray(x, float).tolist() for x in (
        inp.price, inp.trip, inp.floor, inp.ceiling, np.maximum(inp.solar_cap, 0.0),
        np.where(inp.solar_cap >= 0, np.maximum(inp.max_kwh * inp.available, 0.0), 0.0)))
    # The function from energy x on: value y there, then slopes over lengths, up to energy end.
    x, end, y, slopes, lengths = floor[-1], ceiling[-1], 0.0, [0.0], [ceiling[-1] - floor[-1]]
    out = [None] * (H + 1)
    for h in range(H, -1, -1):
        # Energy after slot h - 1 lies within that slot's bounds.
        lo, hi = (floor[h - 1], ceiling[h - 1]) if h else (float(inp.soc0), float(inp.soc0))
        a, b = max(lo, x), min(hi, end)
        if b < a - 1e-7:
            return None
        while slopes and x + lengths[0] <= a + EPS:
            x, y = x + lengths[0], y + slopes[0] * lengths[0]
            del slopes[0], lengths[0]
        if slopes:
            y += slopes[0] * (a - x)
            lengths[0] -= a - x
        x = a
        while slopes and end - lengths[-1] >= b - EPS:
            end -= lengths[-1]
            del slopes[-1], lengths[-1]
        if slopes:
            lengths[-1] -= end - b
        end = b if slopes else a
        if h == 0 or not only_first:
            out[h] = (list(accumulate(lengths, initial=x)), list(accumulate(map(mul, slopes, lengths), initial=y)),
                      slopes.copy())
        if h == 0:
            return out
        # Before slot h - 1: energy s with s + e * draw - trip = energy after it.
        _, pieces = cost_pieces(price[h - 1], refund, caps[h - 1], 0.0, most[h - 1], e)
        x, end = x + trip[h - 1], end + trip[h - 1]
        for slope, length in pieces:
            if length > EPS:
                x, y = x - length, y + slope * length
                at = bisect_left(slopes, -slope)
                if at < len(slopes) and slopes[at] == -slope:
                    lengths[at] += length
                else:
                    slopes.insert(at, -slope)
                    lengths.insert(at, length)
