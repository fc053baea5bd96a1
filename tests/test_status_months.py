"""The status table merges the months that occur, however far apart."""

from crimescope.plans import status

ROWS = "crimeId string, districtName string, month string, lastOutcome string"


def test_a_mistyped_month_costs_one_merge(spark, tmp_root, monkeypatch):
    # Made-up outcomes; the last month is a typing error.
    rows = [("a", "d", "2021-12", "open"), ("a", "d", "2022-02", "closed"), ("b", "d", "2921-01", "open")]
    merged = []
    merge = status.merge_month
    monkeypatch.setattr(status, "merge_month", lambda o, t, month: (merged.append(month), merge(o, t, month)))
    table = status.merge_outcome_status(spark.createDataFrame(rows, ROWS), f"{tmp_root}/status", "2021-12")
    assert merged == ["2022-02", "2921-01"]
    found = {(r.crimeId, r.latestMonth, r.latestOutcome, r.updates) for r in table.collect()}
    assert found == {("a", "2022-02", "closed", 1), ("b", "2921-01", "open", 1)}
