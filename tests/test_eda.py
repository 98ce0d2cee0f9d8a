"""Tests for the EDA report on tables with arbitrary schemas."""

import statistics
from datetime import date
from decimal import Decimal

import pytest

from subtally.eda import distributions
from subtally.eda.report import SECTIONS, combine_sections, write_report_sections
from subtally.sources.stores import FolderStore
from tests.support import assert_rows_equal, create_df

SCHEMA = "order_id int, `net.price` double, units int, flat double, void int, colour string, sold date"
PRICES = [1.0, 2.0, 3.0, 4.0, 100.0]
ORDERS = [
    (i, price, 2 * int(price), 0.1, None, "red", date(2025, 1, i + 1))
    for i, price in enumerate(PRICES)
]
ORDERS += [
    (5, float("nan"), 7, 0.1, None, None, date(2025, 3, 1)),
    (6, float("inf"), 7, 0.1, None, None, None),
]


def test_report_covers_all_column_types(spark, tmp_path):
    target = FolderStore(spark, str(tmp_path))
    report_df = combine_sections(
        write_report_sections(
            {"orders": create_df(spark, SCHEMA, ORDERS).repartition(3)}, target
        )
    )
    stats = {
        (r.section, r.column_name, r.item, r.statistic): r.value
        for r in report_df.collect()
    }

    assert stats["overview", "net.price", "double", "n_nulls"] == 1
    assert stats["numeric_summary", "net.price", None, "stddev"] == pytest.approx(
        statistics.stdev(PRICES)
    )
    assert stats["numeric_summary", "void", None, "mean"] is None
    assert stats["outliers", "net.price", None, "n_high"] == 1
    assert stats["categories", "colour", "red", "share"] == pytest.approx(5 / 7)
    assert stats["histograms", "net.price", "20", "n_rows"] == 1
    assert stats["histograms", "flat", "1", "n_rows"] == 7
    assert ("histograms", "flat", "2", "n_rows") not in stats
    assert stats["timelines", "sold", "2025-01-01", "n_rows"] == 5
    assert stats["correlations", "net.price", "units", "correlation"] == pytest.approx(
        1
    )
    assert stats["correlations", "flat", "units", "correlation"] is None
    assert {section for section, column, *_ in stats if column == "order_id"} == {
        "overview"
    }
    assert all(not target.read(f"eda_{section}").isEmpty() for section in SECTIONS)


def test_report_omits_inapplicable_sections(spark, tmp_path):
    sections = write_report_sections(
        {"notes": create_df(spark, "note string", [])},
        FolderStore(spark, str(tmp_path)),
    )
    assert sections.keys() == {"overview", "categories"}


def test_handles_values_on_outlier_bounds_and_bin_edges(spark):
    def count_values(*values):
        return distributions.value_counts(
            create_df(spark, "x decimal(18,2)", ([Decimal(v)] for v in values)), ["x"]
        )

    outliers_df = distributions.detect_outliers(
        count_values("-0.2", "0.1", "0.2", "0.3", "0.6")
    )
    assert_rows_equal(outliers_df, [("x", 5, 0.1, 0.3, -0.2, 0.6, 0, 0)])
    histogram_df = distributions.compute_histogram(
        count_values("0.1", "0.29", "0.3", "0.7"), bins=3
    )
    assert_rows_equal(histogram_df.select("bin", "n_rows"), [(1, 2), (2, 1), (3, 1)])
