"""Tests for loading CSV files through staging to the warehouse. Invalid files are synthetic."""

import csv
import itertools
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from hubloom.advertising.feeds import BANNERS, CAMPAIGNS, USERS
from hubloom.operators.constraints import ConstraintError
from hubloom.plans.staging import REJECTS_TABLE, load_staging
from hubloom.runtime import clone_session
from hubloom.sources.deliveries import Delivery, Inbox
from hubloom.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.frames import write_text_files

LOAD_TS = datetime(2025, 2, 2, 3)
CAMPAIGN_FILE = "\ufeffcampaign_id;daily_budget;start_date;end_date\r\n1;1000.005;1.2.2025;10.02.2025"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["header", *("" if n % 7 == 0 else f"строка {n}" for n in range(2, 400))]
    inbox = write_text_files(
        tmp_path / "in box", {"a+b %20/c/data.csv": "\n".join(lines), "top.csv": "h\n"}
    )
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "500"}
    )
    delivery = Delivery.from_folder(small_split_session, inbox)

    expected = [(n, text) for n, text in enumerate(lines, 1) if text and n > 1]
    assert_rows_equal(
        delivery.records(delivery.blocks).select("line_no", "line_text"), expected
    )
    assert_rows_equal(
        delivery.files.select("folder", "file_name", "header_text", "records"),
        [("a+b %20/c", "data.csv", "header", len(expected)), ("", "top.csv", "h", 0)],
    )


def test_files_are_loaded_or_rejected_atomically(spark, tmp_path):
    inbox = write_text_files(
        tmp_path / "inbox",
        {
            "10/CD_user.csv": "date_end;user_id\nsoon;30\n\n;31",
            "9/CD_user.csv": 'User_id;segment\n20;"a;""b"""\n',
            "9/CD_campaign.csv": CAMPAIGN_FILE,
            "10/CD_campaign.csv": CAMPAIGN_FILE + "\n2;5;31.02.2025;1.3.2025",
            "11/notes.txt": "no feed here",
        },
    )
    staging = str(tmp_path / "staging")
    feeds = [USERS, CAMPAIGNS]
    report = load_staging(spark, inbox, staging, LOAD_TS, feeds=feeds)

    assert_rows_equal(
        report,
        [
            ("9", "CD_user", "loaded", 1, 1),
            ("9", "CD_campaign", "loaded", 1, 1),
            ("10", "CD_user", "loaded", 2, 2),
            ("10", "CD_campaign", "rejected", 2, 0),
            ("11", "CD_user", "missing", 0, 0),
            ("11", "CD_campaign", "missing", 0, 0),
        ],
    )
    campaign = (1, LOAD_TS, 1, Decimal("1000.01"), date(2025, 2, 1), date(2025, 2, 10))
    assert_rows_equal(
        read_table(spark, staging, CAMPAIGNS.table, CAMPAIGNS.schema), [campaign]
    )
    rejects_df = read_table(spark, staging, REJECTS_TABLE).select(
        "line_no", "fault", "column_name"
    )
    assert_rows_equal(rejects_df, [(3, "unreadable", "start_date")])

    def assert_users_staged_in_file_order():
        users_df = read_table(spark, staging, USERS.table).select(
            "load_id", "user_id", "segment"
        )
        assert_rows_equal(users_df, [(1, 20, 'a;"b"'), (2, 30, None), (4, 31, None)])

    assert_users_staged_in_file_order()
    load_staging(spark, inbox, staging, LOAD_TS, feeds=[USERS])
    assert_users_staged_in_file_order()
    write_text_files(tmp_path / "inbox", {"9/CD_user.csv": "User_id\n99"})
    with pytest.raises(ConstraintError, match="missing or faulty"):
        load_staging(spark, inbox, staging, LOAD_TS, feeds=feeds, strict=True)
    assert_users_staged_in_file_order()


def test_multiline_mode_allows_newlines_in_quoted_fields(spark, tmp_path):
    header = "\ufeffbanner_id;creative_type;message\r\n"
    files = {
        "a/CD_banner.csv": header + '1;;"two\nlines; ""quoted"""\r\n2;video\r\n',
        "b/CD_banner.csv": header + '3;still;"fits\n";surplus\r\n',
    }
    inbox = write_text_files(tmp_path / "inbox", files)
    staging = str(tmp_path / "staging")
    report = load_staging(
        spark, inbox, staging, LOAD_TS, feeds=[BANNERS], multiline=True
    )

    assert_rows_equal(
        report.drop("feed"), [("a", "loaded", 2, 2), ("b", "rejected", 1, 0)]
    )
    banners_df = read_table(spark, staging, BANNERS.table).select(BANNERS.columns[:3])
    assert_rows_equal(
        banners_df, [(1, None, 'two\nlines; "quoted"'), (2, "video", None)]
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_both_modes_reject_extra_fields_and_read_all_folders(
    spark, tmp_path, multiline
):
    header = "User_id;segment\n"
    records = {
        "_c": '1;5" disk\n2;"a"";"',
        "empty": "1;x;",
        "far": "1;x" + ";" * 70 + "y",
    }
    files = {f"{folder}/CD_user.csv": header + text for folder, text in records.items()}
    inbox = write_text_files(tmp_path / "in", files | {"_SUCCESS": ""})
    staging = str(tmp_path / "staging")
    report = load_staging(
        spark, inbox, staging, LOAD_TS, feeds=[USERS], multiline=multiline
    )

    expected = [
        ("_c", "loaded", 2, 2),
        ("empty", "rejected", 1, 0),
        ("far", "rejected", 1, 0),
    ]
    assert_rows_equal(report.drop("feed"), expected)
    rejects_df = read_table(spark, staging, REJECTS_TABLE).select("line_no", "fault")
    assert_rows_equal(rejects_df, [(2, "surplus_fields")] * 2)


def test_record_boundaries_match_stdlib_csv_reader(spark, tmp_path):
    rng = random.Random(0)
    files = {
        f"{n}.csv": "".join(rng.choices('a;""\n', k=60)) + '"\n' for n in range(30)
    }
    records_df = Inbox(
        spark, write_text_files(tmp_path, files), multiline_separator=";"
    ).lines()
    expected = []
    for name, text in files.items():
        lines = text.split("\n")[:-1]
        reader = csv.reader(lines, delimiter=";")
        spans = enumerate(itertools.pairwise([0, *(reader.line_num for _ in reader)]))
        expected += [
            (name, n, "\n".join(lines[start:end])) for n, (start, end) in spans
        ]
    assert_rows_equal(records_df.select("file_name", "position", "line_text"), expected)


# Maximum length in characters of each string field, keyed by file stem and header.
MAX_LENGTHS = {
    ("Fct_banners_show", "placement"): 20,
    ("Fct_banners_show", "device_type"): 20,
    ("Fct_banners_show", "os"): 10,
    ("Fct_banners_show", "geo"): 100,
    ("Fct_actions", "actions"): 50,
    ("Installs", "user_id;install_timestamp;source"): 20,
    ("CD_user", "segment"): 20,
    ("CD_user", "tariff"): 20,
    ("CD_banner", "creative_type"): 20,
    ("CD_banner", "message"): 50,
    ("CD_banner", "size"): 20,
    ("CD_banner", "target_audience_segment"): 20,
}


def test_strings_are_loaded_at_max_length_and_rejected_above_it(spark, tmp_path):
    files, expected = {}, []
    for index, ((stem, header), max_length) in enumerate(MAX_LENGTHS.items()):
        required_values = "7;2025-02-01;" if stem == "Installs" else ""
        for length, status in [(max_length, "loaded"), (max_length + 1, "rejected")]:
            files[f"{index}-{length}/{stem}.csv"] = (
                f"{header}\n{required_values}{'🙂' * length}"
            )
            expected.append((f"{index}-{length}", stem, status))
    inbox = write_text_files(tmp_path / "inbox", files)
    report = load_staging(spark, inbox, str(tmp_path / "staging"), LOAD_TS)
    assert_rows_equal(
        report.filter("status != 'missing'").select("folder", "feed", "status"),
        expected,
    )
