"""Amount cleaning and city repair on hand-built rows."""

from __future__ import annotations

from salesatlas.operators import cleaning
from salesatlas.sources.schemas import CUSTOMER_ATTR, PRODUCT_MAT


def _bom(spark, amounts):
    return spark.createDataFrame([(1, f"M{i}", 10, a) for i, a in enumerate(amounts)], PRODUCT_MAT)


def test_dirty_amounts_become_the_mean_of_numeric_ones(spark):
    amounts = ["2", "4.5", "3kg", "1e1", "5d", "abc", "1,5", "", None]
    out = {r.mat_id: r.amount_required for r in cleaning.clean_material_amounts(_bom(spark, amounts)).collect()}
    # Numeric: 2, 4.5 and 1e1 (10), so the mean is 5.5.
    assert [out[f"M{i}"] for i in range(len(amounts))] == ["2", "4.5", "5.50", "5.50", "5.50", "abc", "1,5", "", None]


def test_without_numeric_amounts_dirty_ones_become_null(spark):
    out = cleaning.clean_material_amounts(_bom(spark, ["3kg"])).collect()
    assert out[0].amount_required is None


def test_parse_grammar(spark):
    amounts = [" 7 ", "1e1", "4.0E-1", "5d", "2,5", "3kg", "", "NaN", "inf", "１２", "-.5", "+3."]
    by_name = {r.mat_id: r.amount_value for r in cleaning.parse_amounts(_bom(spark, amounts)).collect()}
    ordered = [by_name[f"M{i}"] for i in range(len(amounts))]
    assert ordered == [7.0, 10.0, 0.4, None, None, None, None, None, None, None, -0.5, 3.0]


def test_mean_amount_counts(spark):
    r = cleaning.mean_amount(_bom(spark, ["2", "4", "3kg", None, "x"])).first()
    assert (r.mean_amount, r.numeric_rows, r.dirty_rows) == (3.0, 2, 1)


def test_unparseable_after_cleaning(spark):
    cleaned = cleaning.clean_material_amounts(_bom(spark, ["2", "3kg", "2,5", "", None, "n/a"]))
    left = sorted(r.amount_required for r in cleaning.unparseable_amounts(cleaned).collect())
    assert left == ["", "2,5", "n/a"]


def test_city_repair_is_whole_value_and_case_sensitive(spark):
    # Made-up customers for the test.
    rows = [(1, "KŸhlbrunn", "DE20", "DE", "EUR"), (2, "kŸhlbrunn", "DE20", "DE", "EUR"),
            (3, "KŸhlbrunn ", "DE20", "DE", "EUR"), (4, None, "DE20", "DE", "EUR"),
            (5, "Gšttrup", "DE20", "DE", "EUR"), (6, "GÖTTRUP", "DE20", "DE", "EUR")]
    out = {r.customer_id: r.city for r in cleaning.repair_city_names(spark.createDataFrame(rows, CUSTOMER_ATTR)).collect()}
    assert out == {1: "Kühlbrunn", 2: "kŸhlbrunn", 3: "KŸhlbrunn ", 4: None, 5: "Göttrup", 6: "GÖTTRUP"}
