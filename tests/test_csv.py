"""Tests for loading CSV exports. All lines, including the malformed ones, are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from subtally.layers import staging
from subtally.plans.csv_load import find_exports, load_exports
from subtally.sources import csv, schemas
from subtally.sources.stores import FolderStore
from tests.support import assert_rows_equal, create_df, settings, collect_sorted_rows

NOW = datetime(2025, 10, 6, 3)


def parse_csv_lines(spark, table, lines):
    lines_df = create_df(
        spark, "line_no int, line_text string", enumerate(lines, start=2)
    ).repartition(2)
    return {row.line_text: row for row in csv.parse_lines(lines_df, table).collect()}


def test_parse_lines_preserves_field_values(spark):
    expected = {
        "1,2025-01-05,North": (1, "2025-01-05", "North"),
        '"+2",junk,"Orvath, ""West"""': (2, "junk", 'Orvath, "West"'),
        ',"",': (None, None, None),
        '-3, a ,5" disk': (-3, " a ", '5" disk'),
        '4, "x",""""': (4, ' "x"', '"'),
        '5,\\,"' + 'я""' * 20_000 + '"': (5, "\\", 'я"' * 20_000),
    }
    rows = parse_csv_lines(spark, schemas.USERS, expected)
    assert {
        line: (r.user_id, r.signup_date, r.region)
        for line, r in rows.items()
        if not r.problem
    } == expected


def test_parse_lines_reports_rejection_reason_for_malformed_lines(spark):
    expected = {
        "1,2,a,b,c,d,TRUE": None,
        "9223372036854775807,,,,,,": None,
        "1,2,a,b,c,d": "wrong number of fields",
        "1,2,a,b,c,d,true,": "wrong number of fields",
        "   ": "wrong number of fields",
        '1,2,a,b,c,"d,true': "badly closed quote",
        '1,2,a,b,c,"d"x,true': "badly closed quote",
        '1,2,a,b,c,d,true,"': "badly closed quote",
        "12.0,2,a,b,c,d,true": "unreadable invoice_id",
        "1, 2,a,b,c,d,true": "unreadable subscription_id",
        "9223372036854775808,2,a,b,c,d,true": "unreadable invoice_id",
        "1,2,a,b,c,d,yes": "unreadable is_paid",
    }
    assert {
        line: row.problem
        for line, row in parse_csv_lines(spark, schemas.INVOICES, expected).items()
    } == expected


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name, n_lines in (("b.csv", 700), ("a.csv", 300)):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, n_lines + 1))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = csv.read_lines(spark, str(tmp_path)).persist()
        assert lines_df.select("split_start").distinct().count() > 3
        numbered_rows = csv.number_lines(lines_df).orderBy("export_no").collect()
        lines_df.unpersist()
    assert [row.export_no for row in numbered_rows] == list(range(1, 1001))
    assert [row.line_no for row in numbered_rows] == [*range(1, 301), *range(1, 701)]
    assert all(
        row.line_text == f"{Path(row.source_file).name} {row.line_no}"
        for row in numbered_rows
    )


def test_load_exports_writes_raw_tables_compatible_with_staging(spark, tmp_path):
    export_dir = tmp_path / "export"
    (export_dir / "events").mkdir(parents=True)
    header = "user_id,signup_date,region"
    (export_dir / "users_0.csv").write_bytes(
        f"{header}\r\n1,2025-01-05,Север\r\n\r\n{header}\r\n2,,\r\n".encode()
    )
    (export_dir / "users_1.csv").write_text(
        f"{header}\n1,2025-02-05,resent\nexport interrupted"
    )
    (export_dir / "events" / "day.csv").write_text(
        "user_id,event_date,event_name\n1,x,y\n1,x,y\n"
    )
    target = FolderStore(spark, str(tmp_path / "raw"))

    for _ in range(2):
        report_df = load_exports(find_exports(spark, str(export_dir)), target, NOW)
    assert_rows_equal(
        report_df.withColumn("source_file", substring_index("source_file", "/", -1)),
        [
            ("raw_users", "users_0.csv", 2, 1, 2, 15),
            ("raw_users", "users_1.csv", 1, 1, 0, 16),
            ("raw_events", "day.csv", 2, 0, 0, 4),
        ],
    )
    assert_rows_equal(
        target.read("raw_users_rejected").drop("source_file"),
        [
            (4, header, "unreadable user_id"),
            (3, "export interrupted", "wrong number of fields"),
        ],
    )
    users_df = staging.USERS.stage(schemas.USERS.check(target.read("raw_users")))
    assert collect_sorted_rows(users_df.select("user_id", "region", "loaded_at")) == [
        (1, "Север", NOW),
        (2, None, NOW),
    ]


def test_find_exports_raises_for_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_exports(spark, str(tmp_path))
