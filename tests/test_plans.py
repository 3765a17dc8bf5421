"""Plan checks over every batch job: built-in expressions only, and no
window that gathers a whole table in one task."""

from __future__ import annotations

import pytest

from profitloom.plans import actions, batch, catalog, dashboard, feeds, history

MODULES = (dashboard, history, catalog, feeds, actions)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Jobs that assign fresh ids prefix-sum at most a fixed number of bucket rows in one window.
BOUNDED_GLOBAL_WINDOW = {"sync_order_lines"}


def jobs():
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "root"):
                    out[name] = fn
    return out


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    root = str(data_dir / "sf0.001")
    return {name: fn(spark, root)._jdf.queryExecution().executedPlan().toString() for name, fn in jobs().items()}


def test_every_job_is_checked(plans):
    assert len(plans) >= 60


def test_no_python_in_plans(plans):
    bad = {name for name, plan in plans.items() if any(node in plan for node in PYTHON_NODES)}
    assert not bad


def _unpartitioned_window(plan: str) -> bool:
    """A Window node lists [expressions], [partition keys], [order keys];
    empty lists are left out, so a node whose groups after the expressions are
    only sort keys (ASC/DESC) has no partition keys."""
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        depth, groups, current = 0, [], ""
        for ch in line[at + len("Window "):]:
            if ch == "[":
                depth += 1
                if depth == 1:
                    current = ""
                    continue
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(current)
                    continue
            if depth >= 1:
                current += ch
        keys = groups[1:]
        if keys and all((" ASC" in g or " DESC" in g) for g in keys):
            return True
    return False


def test_no_unpartitioned_windows(plans):
    found = {name for name, plan in plans.items() if _unpartitioned_window(plan)}
    assert BOUNDED_GLOBAL_WINDOW <= found  # the check does see the known bounded window
    assert not found - BOUNDED_GLOBAL_WINDOW


def _sent_calendar(plan: str) -> bool:
    """Whether ranges of days are expanded below a broadcast: then every executor, and Spark's driver, gets all the days.
    Days below a semi-join only choose the rows that are sent."""
    sent = chosen = None
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        sent = None if sent is not None and indent <= sent else sent
        chosen = None if chosen is not None and indent <= chosen else chosen
        if sent is None and "BroadcastExchange" in line:
            sent = indent
        elif sent is not None and chosen is None and "LeftSemi" in line:
            chosen = indent
        if sent is not None and chosen is None and "Generate" in line and (
                "explode(sequence(" in line or "UnsafeArrayData" in line):
            return True
    return False


def test_no_expanded_calendar_is_broadcast(plans):
    assert not {name for name, plan in plans.items() if _sent_calendar(plan)}


def test_comparing_two_histories_broadcasts_no_calendar(spark, data_dir):
    before, after = (history.daily_pnl_history(spark, str(data_dir / "sf0.001")) for _ in range(2))
    plan = batch.restated_days(before, after)._jdf.queryExecution().executedPlan().toString()
    assert not _sent_calendar(plan)
