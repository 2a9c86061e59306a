"""Per-scheduler parsing and state rules as declarative specs.

Each dialect says where the username, state, size and reason sit among a line's
whitespace-separated tokens, how many cores one unit of size is, and which states are
running, queued and held. `normalize_jobs` turns the specs into one CASE chain per
field, so all four dialects are parsed in a single projection with no Python per row.
Adding a scheduler means adding a spec.
"""

from dataclasses import dataclass, replace
from typing import Callable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qtally.functions.columns import computed_once, lenient_int, token, tokens

Pred = Callable[[Column, Column, Column], Column]  # (state, reason, whole line) -> flag


@dataclass(frozen=True)
class Dialect:
    name: str
    username: int  # 0-based token positions
    state: int
    size: int
    reason: Optional[int]
    cores_per_unit: int
    running: Pred
    queued: Pred
    held: Pred
    legacy_running: Pred
    legacy_queued: Pred
    legacy_held: Pred


def _any_of(*words):
    return lambda s, r, line: F.greatest(*[line.contains(w) for w in words]) if len(words) > 1 else line.contains(words[0])


def _state_has(word):
    return lambda s, r, line: s.contains(word)


def _line_has(word):
    return lambda s, r, line: line.contains(word)


def _state_is(value):
    return lambda s, r, line: s == value


_torque_like = dict(
    username=1, state=2, size=3, reason=None,
    running=_state_has("Running"), queued=_state_has("Idle"), held=_state_has("Hold"),
    legacy_running=_line_has("Running"), legacy_queued=_line_has("Idle"), legacy_held=_line_has("Hold"),
)

# Slurm lines are `username cpus state reason`; the others are `jobid username state size ...`.
# BQTools sizes are nodes of 24 cores.
DIALECTS = {
    "Slurm": Dialect(
        "Slurm", username=0, size=1, state=2, reason=3, cores_per_unit=1,
        running=_state_is("R"),
        queued=lambda s, r, line: (s == "PD") & ~r.contains("Depend"),
        held=lambda s, r, line: (s == "PD") & r.contains("Depend"),
        legacy_running=_any_of("R", "None"),
        legacy_queued=_any_of("PD", "Priority"),
        legacy_held=_any_of("PD", "Depend"),
    ),
    "Torque": Dialect("Torque", cores_per_unit=1, **_torque_like),
    "BQTools": Dialect("BQTools", cores_per_unit=24, **_torque_like),
    "SunGridEngine": Dialect(
        "SunGridEngine", username=1, state=2, size=3, reason=None, cores_per_unit=1,
        running=_state_is("r"), queued=_state_is("qw"), held=_state_is("hqw"),
        legacy_running=_state_is("r"), legacy_queued=_state_is("qw"), legacy_held=_state_is("hqw"),
    ),
}


#: Listings in which every scheduler prints the job id first.
JOB_DIALECTS = DIALECTS | {"Slurm": replace(DIALECTS["Slurm"], username=1, size=2, state=3, reason=4)}


def _case(dialects: dict, pick: Callable[[Dialect], Column], default: Column) -> Column:
    expr = None
    for d in dialects.values():
        cond = F.col("dialect") == d.name
        expr = F.when(cond, pick(d)) if expr is None else expr.when(cond, pick(d))
    return expr.otherwise(default)


def normalize_jobs(lines: DataFrame, legacy: bool = False, dialects: dict = DIALECTS) -> DataFrame:
    """Parse lines (with a `dialect` column) into username, state, reason, units, cores
    and the three flags. Cores that do not fit in 64 bits count as 0. Exact mode tests the state field; legacy mode tests the whole
    line the way the original report scripts did, so flags may overlap."""
    toks = F.col("_tokens")
    state = F.col("state")
    reason = F.col("reason")
    line = F.col("line")
    parsed = computed_once(lines, _tokens=tokens(line)).withColumns({
        "username": _case(dialects, lambda d: token(toks, d.username), F.lit("")),
        "state": _case(dialects, lambda d: token(toks, d.state), F.lit("")),
        "reason": _case(dialects, lambda d: token(toks, d.reason) if d.reason is not None else F.lit(""), F.lit("")),
        "n_tokens": F.size(toks),
        "units": _case(dialects, lambda d: lenient_int(token(toks, d.size)), F.lit(0).cast("bigint")),
    })
    run, que, hol = (
        ("legacy_running", "legacy_queued", "legacy_held") if legacy else ("running", "queued", "held")
    )
    return parsed.withColumns({
        "cores": F.coalesce(
            F.try_multiply("units", _case(dialects, lambda d: F.lit(d.cores_per_unit), F.lit(1)).cast("bigint")), F.lit(0).cast("bigint")),
        "running": _case(dialects, lambda d: getattr(d, run)(state, reason, line), F.lit(False)),
        "queued": _case(dialects, lambda d: getattr(d, que)(state, reason, line), F.lit(False)),
        "held": _case(dialects, lambda d: getattr(d, hol)(state, reason, line), F.lit(False)),
    }).drop("_tokens")
