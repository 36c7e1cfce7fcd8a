import ipaddress
import math
import random
from datetime import UTC, date, datetime

from flowlens.functions.addresses import parse_address
from flowlens.functions.labels import binary_label
from flowlens.functions.paths import (
    ALL_FILES,
    TCP_FILES,
    app_from_path,
    malware_from_path,
)
from flowlens.functions.utc import is_on_utc_day, utc_day, utc_hour
from flowlens.runtime import create_local_dataframe
from tests import brute_force as slow
from tests import made_up
from tests.support import configured, to_tuples

# Synthetic addresses, both valid and malformed.
ADDRESSES = [
    *made_up.EDGE_CASE_ADDRESSES,
    *"0.0.0.0 255.255.255.255 10.0.2.15 256.1.1.1 1.2.3 1.2.3.4.5".split(),
    *"1.2.3.4:80 1.2.3.4%a \u0661.2.3.4".split(),
    *":: ::1 1:: ::ffff:10.0.2.15 ::1.2.3.4 1:2:3:4:5:6:1.2.3.4 1:2:3:4:5:6:7:1.2.3.4".split(),
    *"1:2:3:4:5:6:7:: ::2:3:4:5:6:7:8 1:2:3:4::5:6:7:8 1::2::3 ::: :1:: 12345:: [::1]".split(),
    *"::1% ::1%a%b ::1%a/b ::1%a.b:c ::1.2.3.04 ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff".split(),
    *("8000:0:0:400::", "8000:0:0:400::1", "1.2.3.4\n", "::1%lan0 ", "::1 "),
]


def test_parse_address_matches_standard_library(spark):
    rng, texts = random.Random(0), list(ADDRESSES)
    for _ in range(2000):
        groups = [rng.choice((0, 0, rng.getrandbits(16))) for _ in range(8)]
        address = ipaddress.IPv6Address(":".join(f"{group:x}" for group in groups))
        text = rng.choice(
            (address.compressed, address.exploded.upper(), rng.choice(ADDRESSES[5:]))
        )
        pos = rng.randrange(len(text))
        texts += [
            text,
            text[:pos] + rng.choice(("", ":", ".", "0", "g", "::")) + text[pos + 1 :],
        ]
    df = create_local_dataframe(spark, zip(texts), "text string").select(
        "text", parse_address("text")
    )
    for text, parsed in to_tuples(df):
        if slow.address_to_number(text) is None:
            assert parsed is None, text
        else:
            address = ipaddress.ip_address(text)
            number = int(address)
            assert list(parsed.values()) == [
                address.version,
                f"{number:032x}",
                float(number),
            ], text


def test_path_filters_and_labels_match_reference(spark):
    paths = [*made_up.PATHS, "", "/a.csv", "a/.csv", ".a/b.csv", "a//b.csv"]
    paths += ["a/b.csv\n", "a\n/b.csv"]
    paths += ["BenMalware/ign/x.csv", "mirror/x_TCP.csv_UDP.csv", "M/x_TCP_TCP.csv.csv"]
    df = create_local_dataframe(spark, zip(paths), "source_file string").select(
        "*",
        ALL_FILES.matches(),
        TCP_FILES.matches(),
        malware_from_path(),
        app_from_path(),
    )
    for path, matches_all, matches_tcp, *labels in to_tuples(df):
        assert (
            matches_all == ALL_FILES.selects(path) == slow.path_matches(path, ".csv")
        ), path
        assert (
            matches_tcp
            == TCP_FILES.selects(path)
            == slow.path_matches(path, "_TCP.csv")
        ), path
        assert labels == list(slow.path_labels(path).values())


def test_only_zero_is_benign(spark):
    verdicts = [0.0, -0.0, 1.0, 0.5, -1.0, math.inf, math.nan, None]
    df = create_local_dataframe(spark, zip(verdicts), "verdict double").select(
        binary_label("verdict")
    )
    assert [label for (label,) in to_tuples(df)] == [0, 0, 1, 1, 1, 1, 1, 1]


def test_utc_buckets_ignore_session_time_zone(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        df = create_local_dataframe(spark, [(timestamp,)], "at timestamp")
        actual = to_tuples(
            df.select(
                utc_day("at"), utc_hour("at"), is_on_utc_day("at", timestamp.date())
            )
        )
    assert actual == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC), True)
    ]
