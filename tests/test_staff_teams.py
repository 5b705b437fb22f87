"""Team totals on small staff lists, against a walk up every chain of managers."""

import random

from lakeshore.plans.staff_teams import team_totals


def walk(rows):
    boss = {e: m for e, m, _ in rows}
    pay = {e: s or 0 for e, _, s in rows}
    teams = {}
    for e in boss:
        seen, above = set(), boss[e]
        while above in boss and above not in seen:
            seen.add(above)
            if above != e:
                teams.setdefault(above, set()).add(e)
            above = boss[above]
    return {b: (sum(boss[e] == b for e in t), len(t), sum(pay[e] for e in t)) for b, t in teams.items()}


def totals(spark, rows):
    found = team_totals(spark.createDataFrame(rows, "employee_id long, manager_id long, salary int")).collect()
    assert len({r.employee_id for r in found}) == len(found)
    return {r[0]: tuple(r[1:]) for r in found}


def test_chains_circles_and_unknown_managers(spark):
    chain = [(k, k + 1, 10) for k in range(1, 12)] + [(12, None, None)]
    circle = [(21, 22, 1), (22, 23, 2), (23, 21, None), (24, 22, 8), (25, 24, 16)]
    alone = [(31, 31, 5), (32, 31, 7), (33, 99, 9), (34, 34, 3)]
    rows = chain + circle + alone
    got = totals(spark, rows)
    assert got == walk(rows)
    assert got[12] == (1, 11, 110) and got[21] == (1, 4, 26) and got[31] == (1, 1, 7) and 34 not in got


def test_random_staff_lists(spark):
    draw = random.Random(5)
    rows = [(k, draw.choice([None, draw.randrange(70), draw.randrange(70), k // 3]), draw.choice([None, k])) for k in range(60)]
    assert totals(spark, rows) == walk(rows)


def test_no_staff(spark):
    assert totals(spark, []) == {}
