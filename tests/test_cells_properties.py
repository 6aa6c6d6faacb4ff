from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from granary.plans import keyed

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
# Made-up contact rows for the test: a placeholder phone shared by many rows, a padded phone, nulls.
PHONES = st.sampled_from(["0", " 130", "130", "131", None])
VALUES = st.one_of(st.none(), st.sampled_from(["", "a", "b", "路", "0,0"]))
ROWS = st.lists(st.tuples(PHONES, VALUES, VALUES, VALUES, VALUES, st.integers(0, 3)), max_size=25)


def expected_records(rows):
    cells = {}
    for phone, name, address, gps, geohash, t in rows:
        if phone is None:
            continue
        for col, value in (("name", name), ("address", address), ("gps", gps), ("geohash", geohash)):
            cand = (t, "" if value is None else value)
            key = (phone, col)
            cells[key] = max(cells.get(key, cand), cand)
    out = {}
    for (phone, col), (_, value) in cells.items():
        out.setdefault(phone, {})[col] = value
    return {p: (v["name"], v["address"], v["gps"], v["geohash"]) for p, v in out.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_cells_round_trip_matches_plain_python(spark, rows):
    df = spark.createDataFrame(
        [(p, n, a, g, h, T0 + timedelta(hours=t)) for p, n, a, g, h, t in rows],
        "phone string, name string, address string, gps string, geohash string, updated_at timestamp")
    records = keyed.contact_records(keyed.contact_cells(df)).collect()
    got = {r.phone: (r.name, r.address, r.gps, r.geohash) for r in records}
    assert got == expected_records(rows)
