"""Tests for ingesting files into the source table. All input lines, including malformed ones, are synthetic."""

import gzip

import pytest

from starload.operators.fingerprints import compute_file_fingerprints
from starload.plans import inbox as inbox_plan
from starload.plans import ingest
from starload.sources.files import read_csv, read_lines, read_whole_files, write_csv
from starload.sources.tables import VersionedTable
from tests.helpers import (
    HEADER,
    list_data_files,
    feed,
    line,
    reopen_warehouse,
    collect_row_counts,
    override_conf,
    simulate_crash,
    table,
)

MIXED_VALIDITY_LINES = [HEADER, line(revenue=1), line(revenue="many"), "", "too,short"]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    texts = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2_000)]
    (tmp_path / "large.csv").write_bytes("\r\n".join(texts).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    with override_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = read_lines(spark, [str(tmp_path)])

    actual = sorted(
        (path.rpartition("/")[2], line_no, text)
        for path, line_no, text in lines_df.collect()
    )
    large_file_rows = [
        ("large.csv", line_no, text) for line_no, text in enumerate(texts, start=1)
    ]
    assert actual == [
        *large_file_rows,
        ("packed.csv.gz", 1, "one"),
        ("packed.csv.gz", 2, "two"),
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = {"text": "string", "number": "bigint", "ratio": "double"}
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "\\N",
        "#c",
        "null",
        "\U0001f697",
    ]
    rows = [(text, -(2**63), 0.1 + 0.2) for text in texts] + [
        (None, None, None),
        ("x" * 100_000, 0, 1e-300),
    ]
    write_csv(table(spark, schema, rows), str(tmp_path / "export"))
    assert collect_row_counts(
        read_csv(spark, str(tmp_path / "export"), schema)
    ) == dict.fromkeys(rows, 1)


@pytest.mark.parametrize(
    ("load", "revenues", "rejected_lines"),
    [
        (ingest.load_lines, {1: 1, 2: 1}, {3: 1, 5: 1}),
        (ingest.load_lines_leniently, {1: 1, None: 1, 2: 1}, {5: 1}),
        (ingest.load_clean_files, {2: 1}, {3: 1, 5: 1}),
    ],
)
def test_malformed_line_handling_by_load_mode(
    spark, warehouse, load, revenues, rejected_lines
):
    load(
        warehouse,
        feed(spark, mixed=MIXED_VALIDITY_LINES, clean=[HEADER, line(revenue=2)]),
    )
    assert collect_row_counts(warehouse.source.read(), "revenue") == revenues
    assert (
        collect_row_counts(
            ingest.quarantine(warehouse).read().filter("file_name = 'mixed'"),
            "position",
        )
        == rejected_lines
    )


def test_atomic_load_fails_entire_batch_on_one_malformed_line(spark, warehouse):
    with pytest.raises(ValueError, match="bad_number in line 3 of mixed"):
        ingest.load_lines_atomically(
            warehouse,
            feed(spark, mixed=MIXED_VALIDITY_LINES[:3], clean=[HEADER, line()]),
        )
    assert (
        warehouse.source.read().count(),
        ingest.quarantine(warehouse).read().count(),
    ) == (0, 1)


def test_load_number_increments_unless_batch_name_is_reused(spark, warehouse):
    for batch_name in (None, None, "friday", "friday"):
        ingest.load_lines(
            warehouse, feed(spark, mixed=MIXED_VALIDITY_LINES), batch_name
        )
    assert collect_row_counts(warehouse.source.read(), "load_no") == {1: 1, 2: 1, 3: 1}


def test_append_does_not_read_older_batches_and_empty_batch_consumes_no_load_number(
    spark, warehouse
):
    for lines in (MIXED_VALIDITY_LINES, MIXED_VALIDITY_LINES, [HEADER]):
        ingest.load_lines(warehouse, feed(spark, file=lines))
    for file in list_data_files(f"{warehouse.source.path}/slice=delivery-1"):
        file.write_bytes(b"damaged on purpose, so that reading it would fail")
    assert collect_row_counts(
        ingest.load_lines(
            reopen_warehouse(warehouse), feed(spark, file=MIXED_VALIDITY_LINES)
        ).loaded,
        "load_no",
    ) == {3: 1}


@pytest.mark.parametrize(
    "load", [ingest.load_lines, ingest.load_lines_leniently, ingest.load_new_files]
)
def test_each_file_is_parsed_with_its_own_header_across_splits(
    spark, warehouse, tmp_path, load
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    swapped_header = HEADER.replace("Revenue,Units_Sold", "UNITS_SOLD,Revenue")
    swapped_lines = [line(revenue=2, units_sold=500) + ",x"] * 200
    (inbox / "swapped.csv").write_text(
        "\n".join(["", f"{swapped_header},Note", *swapped_lines])
    )
    (inbox / "plain.csv").write_text(f"\ufeff{HEADER}\r\n{line()}", "utf-8")
    (inbox / "headless.csv").write_text(f"{line()}\n{line()}")
    with override_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = ingest.read_delivered_lines(spark, [str(inbox)])

    result = load(warehouse, lines_df)
    assert collect_row_counts(result.loaded, "revenue", "units_sold") == {
        (500, 2): 200,
        (100, 1): 1,
    }
    assert collect_row_counts(result.rejected, "position", "reason") == {
        (1, "bad_header"): 1,
        (2, "bad_header"): 1,
    }


def test_retry_after_crash_does_not_duplicate_quarantined_rows(spark, warehouse):
    with simulate_crash(ingest, "next_load_no"):
        ingest.load_lines(warehouse, feed(spark, mixed=MIXED_VALIDITY_LINES))
    ingest.load_lines(
        reopen_warehouse(warehouse), feed(spark, mixed=MIXED_VALIDITY_LINES)
    )
    assert collect_row_counts(ingest.quarantine(warehouse).read(), "reason") == {
        "bad_number": 1,
        "bad_shape": 1,
    }
    assert warehouse.source.read().count() == 1


def test_load_whole_files_maps_columns_by_header_and_quarantines_invalid_input(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    multiline_record = line(branch_name='"North\nGate"')
    (inbox / "good.csv").write_text(
        f"\ufeffNote,{HEADER.lower()}\nx,{multiline_record}\nx,{line(sale_day='?')}\n",
        "utf-8",
    )
    (inbox / "other.csv").write_text("Colour\nred\n")

    result = ingest.load_whole_files(warehouse, read_whole_files(spark, [str(inbox)]))
    assert collect_row_counts(result.loaded, "branch_id", "branch_name") == {
        ("B1", "North\nGate"): 1
    }
    rejected_counts = collect_row_counts(
        result.rejected, "position", "reason", "bad_column"
    )
    assert rejected_counts == {
        (2, "bad_number", "sale_day"): 1,
        (0, "bad_header", None): 1,
    }


def test_fingerprints_distinguish_line_order_duplicates_and_long_line_suffixes(spark):
    long_prefix = "x" * 50_000
    contents = [
        ["a", "b"],
        ["b", "a"],
        ["ab"],
        ["a", "b", ""],
        ["a", "a"],
        ["b", "b"],
        [long_prefix + "1"],
        [long_prefix + "2"],
    ]
    files = {
        f"{copy}{i}": lines
        for i, lines in enumerate(contents)
        for copy in ("first", "second")
    }
    assert list(
        collect_row_counts(
            compute_file_fingerprints(feed(spark, **files)), "fingerprint"
        ).values()
    ) == [2] * len(contents)


def test_files_are_deduplicated_by_content_regardless_of_name(spark, warehouse):
    first_lines = [HEADER, line(revenue=1), line(revenue=1)]
    second_lines = [HEADER, line(revenue=2)]
    ingest.load_new_files(warehouse, feed(spark, monday=first_lines))
    ingest.load_new_files(
        warehouse, feed(spark, again=first_lines, monday=second_lines)
    )
    assert (
        ingest.load_new_files(warehouse, feed(spark, monday=first_lines)).loaded.count()
        == 0
    )

    assert collect_row_counts(warehouse.source.read(), "revenue", "load_no") == {
        (1, 1): 2,
        (2, 2): 1,
    }
    registry_counts = collect_row_counts(
        ingest.file_register(warehouse).read(), "file_name", "original_file", "loaded"
    )
    assert registry_counts == {
        ("monday", "monday", True): 2,
        ("again", "monday", False): 1,
    }


@pytest.mark.parametrize("registered", [False, True])
def test_file_is_loaded_exactly_once_after_crash_before_or_after_registration(
    spark, warehouse, registered
):
    lines_df = feed(spark, monday=[HEADER, line()])
    with simulate_crash(VersionedTable, "publish", after=registered):
        ingest.load_new_files(warehouse, lines_df)
    ingest.load_new_files(reopen_warehouse(warehouse), lines_df)
    assert warehouse.source.read().count() == 1


def test_load_inbox_reports_each_file_exactly_once_after_crash(warehouse, tmp_path):
    files = {
        "feed/a b+[1]%41.csv": "\n".join(MIXED_VALIDITY_LINES),
        "feed/empty.csv": "",
        "upload/no header %41.csv": f"{line()}\n{line()}",
        "upload/later.csv": f"{HEADER}\n" + line(branch_name='"North\nGate"'),
    }
    for i, (name, text) in enumerate(files.items()):
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(text)
        if i == 0:
            with simulate_crash(inbox_plan, "deliver", after=True):
                inbox_plan.load_inbox(warehouse, str(tmp_path / "inbox"))
        else:
            file_stats_df = inbox_plan.load_inbox(warehouse, str(tmp_path / "inbox"))

    assert collect_row_counts(file_stats_df.drop("origin", "units_sold")) == {
        ("a b+[1]%41.csv", True, 1, 2, 1, "DT00001"): 1,
        ("empty.csv", False, 0, 0, 0, None): 1,
        ("no header %41.csv", False, 0, 2, 0, None): 1,
        ("later.csv", True, 1, 0, 100, "DT00001"): 1,
    }
    assert (
        warehouse.source.read().count(),
        ingest.quarantine(warehouse).read().count(),
    ) == (2, 4)
