"""Missed calls, their call backs and the desk they rang, and calls per desk
with one desk taking a third of them, checked against brute-force results
over small hand-made cleaned calls, odd ones included."""

import datetime as dt

from regdesk.plans import calls

# Phone numbers, desk names and extensions are made up for the test.
A, B, C, HOT = "0700000001", "0700000002", "0700000003", "0700000004"
DAY = dt.datetime(2025, 1, 6)


def _call(t, caller, callee, direction, status="Answered", details=None):
    return (t, t.date(), caller, callee, direction, status, details)


def _rows():
    rows = [
        # Returned the same day after 30 minutes; the desk ended the queue route.
        _call(DAY.replace(hour=9), A, "1001", "Incoming", "Unanswered",
              "Inbound: Desk (1001) → Queue → Ended by Registry (1050)"),
        _call(DAY.replace(hour=8), "Desk (1001)", A, "Outgoing"),
        _call(DAY.replace(hour=9, minute=30), "Desk (1001)", A, "Outgoing"),
        # Missed just before midnight, returned after midnight.
        _call(DAY.replace(hour=23, minute=50), A, "0700009999", "Incoming", "Unanswered", "1002"),
        _call(DAY + dt.timedelta(days=1, minutes=10), "1002", A, "Outgoing"),
        # Called back 25 hours later: too late.
        _call(DAY.replace(hour=10), B, "1003", "Incoming", "Unanswered", None),
        _call(DAY + dt.timedelta(days=1, hours=11), "1003", B, "Outgoing"),
        # No desk in the route and never called back.
        _call(DAY.replace(hour=11), C, "0700009999", "Incoming", "Unanswered", "Call answered by queue"),
        # Answered calls and callers that are desks are not missed outside calls.
        _call(DAY.replace(hour=12), B, "1003", "Incoming", "Answered", "Ended by Desk (1003)"),
        _call(DAY.replace(hour=12), "Desk (1004)", "1005", "Incoming", "Unanswered", "1005"),
    ]
    # One hot number: many missed calls a minute apart and one call back at the end.
    for i in range(300):
        rows.append(_call(DAY.replace(hour=13) + dt.timedelta(minutes=i), HOT, "1006", "Incoming",
                          "Unanswered", f"Inbound: Desk (1006) → Ended by Desk ({1006 + i % 2})"))
    rows.append(_call(DAY.replace(hour=18, minute=30), "1006", HOT, "Outgoing"))
    return rows


def _clean(spark):
    rows = [(i,) + r for i, r in enumerate(_rows())]
    return spark.createDataFrame(rows, "row_id bigint, call_time timestamp_ntz, call_date date, caller string, "
                                       "callee string, direction string, status string, details string")


def _brute_force():
    rows = _rows()
    out = {}
    for t, _, caller, callee, direction, status, details in rows:
        outside = caller.isdigit() and len(caller) == 10
        if direction != "Incoming" or status != "Unanswered" or not outside:
            continue
        later = [o[0] for o in rows if o[4] == "Outgoing" and o[3] == caller
                 and t <= o[0] <= t + dt.timedelta(hours=24)]
        out[(caller, t)] = min(later) if later else None
    return out


def test_missed_call_returns_match_a_brute_force_search(spark):
    got = {(r["caller"], r["missed_at"]): r["returned_at"]
           for r in calls.missed_call_returns(_clean(spark)).collect()}
    assert got == _brute_force()


def test_missed_calls_by_extension(spark):
    got = {r["extension"]: (r["missed"], r["returned"], r["not_returned"], r["longest_wait_min"])
           for r in calls.missed_calls_by_extension(_clean(spark)).collect()}
    assert got == {
        "1050": (1, 1, 0, 30.0),
        "1002": (1, 1, 0, 20.0),
        "1003": (1, 0, 1, None),
        None: (1, 0, 1, None),
        "1006": (150, 150, 0, 330.0),
        "1007": (150, 150, 0, 329.0),
    }


def test_hot_desk_takes_a_third_of_the_calls(spark):
    rows = []
    for i in range(3000):
        desk = "1001" if i % 3 == 0 else f"{1100 + i % 40}"
        status = "Unanswered" if i % 7 == 0 else "Answered"
        rows.append((i, DAY + dt.timedelta(minutes=i), (DAY + dt.timedelta(minutes=i)).date(), A, "0700009999",
                     "Incoming", status, f"Inbound: Desk (1000) → Ended by Desk ({desk})",
                     0.0 if status == "Unanswered" else 1.25))
    clean = spark.createDataFrame(rows, "row_id bigint, call_time timestamp_ntz, call_date date, caller string, "
                                        "callee string, direction string, status string, details string, "
                                        "talking_min double").repartition(8)
    want = {}
    for _, _, day, _, _, _, status, details, minutes in rows:
        key = (day, details[-5:-1])
        calls_, answered, unanswered, talk = want.get(key, (0, 0, 0, 0.0))
        want[key] = (calls_ + 1, answered + (status == "Answered"), unanswered + (status == "Unanswered"),
                     talk + minutes)
    got = {(r["call_date"], r["extension"]): (r["calls"], r["answered"], r["unanswered"], r["talk_minutes"])
           for r in calls.extension_call_handling(clean).collect()}
    assert got.keys() == want.keys()
    for key, (c, a, u, t) in want.items():
        assert got[key][:3] == (c, a, u) and abs(got[key][3] - t) < 1e-9, key
