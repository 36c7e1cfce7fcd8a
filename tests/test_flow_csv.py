"""Tests for reading CSV folders. All lines, including the malformed ones, are synthetic."""

import random

import pytest

from flowlens.functions.paths import ALL_FILES, TCP_FILES
from flowlens.sources import text_files
from tests import made_up
from tests.made_up import HEADER, format_csv_line, write_csv
from tests.support import assert_rows_equal, to_tuples

FLOW = made_up.make_flow(random.Random(1))
VALID_LINE = format_csv_line(FLOW)

NUMERIC_VALUES = [
    *"7 +7 -7 007 7. 7.0 7.000 .0 -0 7.5 7.0000000000000000000001 1e3 1.5E+03 15e-1 150e-1".split(),
    *"0e999 1e999 1e-999 1e19 9223372036854775807 9223372036854775808 -9223372036854775808".split(),
    *"9223372036854775807.0 9.223372036854775807e18 1234567890123456789012".split(),
    *"NaN inf Infinity 1d 1f 0x1p3 1_000 . e5 - N/A n/a ７".split(),
    *("", " ", " 7 ", "\t7", "37 k", '"7"', '" 7.0 "', '"12,480"', '"""7"""', '""'),
]
TEXT_VALUES = [
    "",
    "N/A",
    '"N/A"',
    " a ",
    '"a, ""b"""',
    '"a"b',
    'a"b',
    '"a',
    '""""',
    ' "a"',
    "a\rb",
    "é",
]
LINES = [
    *(format_csv_line(FLOW, bytes=number) for number in NUMERIC_VALUES),
    *(format_csv_line(FLOW, duration=number) for number in NUMERIC_VALUES),
    *(format_csv_line(FLOW, address_a=text, address_b=text) for text in TEXT_VALUES),
    format_csv_line(FLOW, rel_start="x", bytes_ba="x", port_b="x"),
    *(
        "",
        "   ",
        " \r",
        "\t",
        HEADER,
        VALID_LINE + "\r",
        VALID_LINE + "\r\r",
        VALID_LINE + ",",
        VALID_LINE + VALID_LINE,
    ),
    *(VALID_LINE.rsplit(",", n_dropped)[0] for n_dropped in (1, 4, 5)),
    *('"' + 'junk "" ' * 5000 + '"', "," * 5000, "\ufeff" + VALID_LINE),
]
HEADERS = {
    "plain": HEADER,
    "marked": "\ufeff" + HEADER + "\r",
    "quoted": ",".join(f'"{name}"' for name in HEADER.split(",")),
    "reversed": ",".join(reversed(HEADER.split(","))),
    "swapped": HEADER.replace("Packets,Bytes,", "Bytes,Packets,"),
    "extra": HEADER + ",Port A",
    "ascii": HEADER.replace("→", "->"),
    "broken": HEADER + ',"',
    "blank": "",
}


@pytest.fixture
def delivery(tmp_path):
    write_csv(
        tmp_path,
        "Benign/ok_TCP.csv",
        [VALID_LINE, "", format_csv_line(FLOW, duration="N/A", address_a="x")],
    )
    write_csv(tmp_path, "Benign/mixed_UDP.csv", [VALID_LINE, "junk"])
    write_csv(tmp_path, "Benign/idle_TCP.csv", [" "])
    write_csv(tmp_path, "Benign/renamed.csv", [VALID_LINE], HEADERS["blank"])
    for path in ("top.csv", "Benign/deep/x.csv", "Benign/.hidden.csv", "Benign/x.CSV"):
        write_csv(tmp_path, path, [VALID_LINE])
    (tmp_path / "Benign/empty.csv").touch()
    return str(tmp_path)


def test_line_counts_include_empty_files(spark, delivery):
    counts_df = text_files.count_lines(spark, delivery, [ALL_FILES, TCP_FILES])
    counts_by_file = {
        "ok_TCP.csv": 2,
        "idle_TCP.csv": 0,
        "mixed_UDP.csv": 2,
        "renamed.csv": 1,
        "empty.csv": 0,
    }
    expected = [("*/*.csv", *entry) for entry in counts_by_file.items()]
    expected += [("*/*_TCP.csv", "ok_TCP.csv", 2), ("*/*_TCP.csv", "idle_TCP.csv", 0)]
    assert_rows_equal(counts_df.select("pattern", "file_name", "n_lines"), expected)
