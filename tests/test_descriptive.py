"""Test descriptive metrics against hand-calculated values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tests.support import assert_same_rows, make_line, create_lines_df, rows_of, run_sql
from tillworth.operators import categories, cohorts, customers, formulas, sales
from tillworth.operators.profile import profile_table
from tillworth.plans import descriptive
from tillworth.reporting import format_output, create_small_dataframe
from tillworth.settings import FormulaSettings
from tillworth.sources.warehouse import to_purchase_lines


def test_months_without_sales_are_zero_filled(small_shop):
    totals = [total for _, total in rows_of(sales.monthly_sales(small_shop))]
    assert totals == [24, 0, 136, 25, 0, 90]


@pytest.mark.parametrize(
    "period, first, last, count",
    [
        ("day", date(1969, 12, 28), date(1970, 4, 1), 95),
        ("week", date(1969, 12, 28), date(1970, 4, 5), 15),
        ("month", date(1969, 12, 31), date(1970, 4, 30), 5),
        ("quarter", date(1969, 12, 31), date(1970, 6, 30), 3),
        ("year", date(1969, 12, 31), date(1970, 12, 31), 2),
    ],
)
def test_time_series_spans_unix_epoch_for_each_period(
    spark, period, first, last, count
):
    lines = create_lines_df(
        spark, [make_line(1, 1, "1969-12-28 23:59:59"), make_line(1, 2, "1970-04-01")]
    )
    measures = {"mean": avg("sales_value")}
    series = rows_of(sales.summarize_by_time(lines, measures, period, fill=None))
    assert (series[0], series[-1], len(series)) == ((first, 1), (last, 1), count)
    assert all(mean is None for _, mean in series[1:-1])


def test_rejects_unknown_period(small_shop):
    with pytest.raises(ValueError, match="fortnight"):
        sales.summarize_by_time(small_shop, {"lines": F.count("*")}, "fortnight")


def test_customer_summary_counts_elapsed_days(small_shop):
    expected = [
        (1, "2024-01", 179, 6, 171.0, 28.5),
        (2, "2024-01", 79, 5, 27.0, 5.4),
        (3, "2024-03", 0, 1, 40.0, 40.0),
        (4, "2024-03", 1, 2, 12.0, 6.0),
        (5, "2024-04", 0, 1, 25.0, 25.0),
    ]
    assert_same_rows(format_output(customers.customer_summary(small_shop)), expected)


def test_elapsed_days_ignore_dst_transition(spark):
    lines = create_lines_df(
        spark,
        [make_line(1, 1, "2024-03-10 02:30"), make_line(1, 2, "2024-03-11 02:45")],
    )
    assert customers.customer_summary(lines).first().time_days == 1


def test_first_basket_spanning_month_end_uses_earlier_cohort(spark):
    lines = create_lines_df(
        spark,
        [make_line(1, 1, "2024-01-31 23:59"), make_line(1, 1, "2024-02-01 00:01")],
    )
    assert customers.customer_summary(lines).first().start_month == "2024-01"


def test_clv_formulas_match_expected_values(small_shop):
    summary = customers.customer_summary(small_shop)
    expected_population = [(5, 20.98, 3.0, 0.8, 179, 11.786517, 96.256006)]
    expected_by_cohort = [
        ("2024-01", 2, 16.95, 5.5, 0.5, 179, 27.911677, 142.571753),
        ("2024-03", 2, 23.0, 1.5, 1.0, 1, 5.169830, 9444.375),
        ("2024-04", 1, 25.0, 1.0, 1.0, 0, 3.746254, None),
    ]
    assert_same_rows(
        formulas.population_clv(summary), expected_population, absolute=1e-6
    )
    assert_same_rows(formulas.cohort_clv(summary), expected_by_cohort, absolute=1e-6)


def test_clv_formulas_use_custom_settings(small_shop):
    settings = FormulaSettings(
        margin=0.3, lifetime_years=1, churn_threshold=1, churn_epsilon=0.1
    )
    result = formulas.population_clv(
        customers.customer_summary(small_shop), settings
    ).first()
    assert result.clv_churn_method == pytest.approx(20.98 * 3 * 0.3 / 0.5)
    assert result.clv_lifetime_method == pytest.approx(20.98 * 3 * 0.3 * 365 / 179)


def test_late_line_in_first_basket_reduces_max_days_only_in_later_months(spark):
    lines = [
        make_line(1, 1, "2024-01-01"),
        make_line(1, 2, "2024-02-20"),
        make_line(1, 1, "2024-04-01"),
    ]
    history = cohorts.clv_month_end_history(create_lines_df(spark, lines)).orderBy(
        "month_end"
    )
    assert [row.max_days for row in history.collect()] == [0, 50, 50, 41]


def test_rollup_totals_match_reconciliation(spark, sample_dir):
    def get_grand_total(query, column):
        return pytest.approx(query(spark, sample_dir).agg(F.sum(column)).first()[0])

    totals = descriptive.sales_reconciliation(spark, sample_dir).first()
    assert totals.dated_sales == get_grand_total(
        descriptive.monthly_sales, "sales_value"
    )
    assert totals.basket_sales == get_grand_total(
        descriptive.basket_totals, "total_sales_basket"
    )
    assert totals.basket_sales == get_grand_total(
        descriptive.customer_summary, "total_sales"
    )
    assert totals.rfm_sales == get_grand_total(
        descriptive.cohort_value_curve, "sales_value"
    )


def test_category_rankings_are_sorted_descending(small_shop):
    selected_households = small_shop.where("household_key <= 2")
    by_count = categories.categories_by_frequency(
        small_shop, selected_households
    ).collect()
    by_sales = categories.categories_by_sales(small_shop, selected_households).collect()
    assert by_count == [("MILK", 6), ("BREAD", 3), ("EGGS", 2), ("WINE", 1)]
    assert by_sales == [("WINE", 90), ("MILK", 79), ("BREAD", 16), ("EGGS", 11)]


@pytest.mark.parametrize("warehouse", ["dirty_dir", "empty_dir"])
def test_profile_counts_are_exact(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    profile = descriptive.profile_lines(spark, data_dir).collect()
    assert sorted(row.column_position for row in profile) == [1, 2, 3, 4, 5, 6]
    for row in profile:
        name = row.column_name
        select_clause = (
            f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name})"
        )
        expected = rows_of(run_sql(data_dir, f"{select_clause} FROM basket_lines"))
        assert [(row.row_count, row.null_count, row.distinct_count)] == expected
        assert len(row.preview) == min(5, row.row_count - row.null_count)
        assert None not in row.preview


def test_profile_handles_special_characters_in_column_names(spark):
    profile = profile_table(spark.range(3).toDF("a.b `c`")).first()
    assert profile == ("a.b `c`", 1, "bigint", 3, 0, 3, ["0", "1", "2"])


def test_to_purchase_lines_handles_string_keys_and_nan_amounts(spark):
    ts = make_line(1, 1, "2024-01-01")[2]
    rows = [
        ("ann", "r1", ts, 1.005),
        ("ann", "r2", ts, float("nan")),
        ("bo", "r1", ts, 2.0),
    ]
    df = create_small_dataframe(
        spark, rows, "who string, receipt string, at timestamp_ntz, paid double"
    )
    summary = customers.customer_summary(
        to_purchase_lines(df, "who", "receipt", "at", "paid")
    )
    expected = [("ann", 2, 1.01), ("bo", 1, 2.0)]
    assert_same_rows(
        format_output(summary, "household_key", "frequency", "total_sales"), expected
    )
