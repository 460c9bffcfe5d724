"""Test log line parsing and validation. All corrupted lines and bytes are synthetic."""

import re
from datetime import datetime, timedelta, timezone
from random import Random

import pytest

from logweir.functions.log_format import COMBINED_LOG_PATTERN
from logweir.operators.parsing import (
    clean_lines,
    clean_messages,
    decode_messages,
    parse_lines,
)
from logweir.operators.validation import classify_lines, dead_letters
from logweir.session import unless_set
from tests.builders import at, make_lines_df, log_line, make_message, make_messages_df
from tests.compare import records, rows

BASE_REQUEST = {
    "ip_address": "192.0.2.1",
    "request_time": at(0),
    "http_method": "GET",
    "endpoint": "/items/7",
    "protocol": "HTTP/1.1",
    "status_code": 200,
    "response_size_bytes": 512,
    "referer": "https://example.com/?q=1",
    "user_agent": "probe/8.5",
}
VALID_CASES = [
    (log_line(), {}),
    (log_line() + ' "-" 0.003', {}),
    (f"\t {log_line()}\u3000\r", {}),
    (log_line(time="05/mAR/2024:05:30:00 +0530"), {}),
    (log_line(time="04/Mar/2024:23:30:00 -0030"), {}),
    (log_line(time="5/Mar/2024:00:00:00 +0000"), {"request_time": None}),
    (log_line(time="30/Feb/2024:00:00:00 +0000"), {"request_time": None}),
    (log_line(time="05/Mrz/2024:00:00:00 +0000"), {"request_time": None}),
    (log_line(time='é "x" [y'), {"request_time": None}),
    (log_line(size="-"), {"response_size_bytes": 0}),
    (log_line(size="2147483648"), {"response_size_bytes": None}),
    (log_line(size="9" * 20), {"response_size_bytes": None}),
    (log_line(status="000"), {"status_code": 0}),
    (log_line(target="?b=1"), {"endpoint": ""}),
    (log_line(target="/A%20b#top?c?d"), {"endpoint": "/A%20b#top"}),
    (log_line(client='höst"[1]'), {"ip_address": 'höst"[1]'}),
    (log_line(method="PROPFIND"), {"http_method": "PROPFIND"}),
    (log_line(referer="", agent=""), {"referer": "", "user_agent": ""}),
    (log_line(agent='a \\"b\\" c'), {"user_agent": "a \\"}),
    (log_line(agent="x" * 200_000), {"user_agent": "x" * 200_000}),
]
INVALID_LINES = [
    log_line(method="get"),
    log_line(target="/a b"),
    log_line(protocol="SPDY/3"),
    log_line(status="20"),
    log_line(size="-5"),
    log_line().partition(' "https')[0],
    log_line()[:-1],
    " \t",
    "",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_lines_parses_valid_lines_and_drops_invalid_lines(spark, ansi):
    lines_df = make_lines_df(spark, [line for line, _ in VALID_CASES] + INVALID_LINES)
    with unless_set(spark, {"spark.sql.ansi.enabled": ansi}):
        cleaned = records(clean_lines(lines_df))
    assert cleaned == [
        {"line_id": n} | BASE_REQUEST | overrides
        for n, (_, overrides) in enumerate(VALID_CASES, 1)
    ]


def corrupt_text(rng: Random, text: str, alphabet: str) -> str:
    characters = list(text)
    for _ in range(rng.randint(1, 3)):
        index = rng.randrange(len(characters))
        characters[index : index + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(characters)


def test_parse_lines_matches_regex_groups_on_corrupted_input(spark):
    rng = Random(1)
    lines = [
        corrupt_text(rng, log_line(), '" []-/\\\t9Aaé\U0001f98a') for _ in range(5_000)
    ]
    matches = [re.match(COMBINED_LOG_PATTERN, line, re.ASCII) for line in lines]
    expected = [
        (n, bool(match), *(match.groups() if match else [""] * 9))
        for n, match in enumerate(matches, 1)
    ]
    assert 1_000 < sum(map(bool, matches)) < 4_000
    assert rows(parse_lines(make_lines_df(spark, lines))) == expected


def strict_time(text: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    formatted = (
        f"{parsed:%d/%b}/{parsed.year:04}:{parsed:%H:%M:%S} " + f"{parsed:%z}"[:5]
    )
    if formatted.lower() != text.lower().replace("-0000", "+0000") or abs(
        parsed.utcoffset()
    ) > timedelta(hours=18):
        return None
    return parsed.astimezone(timezone.utc).replace(tzinfo=None)


def test_timestamp_parsing_matches_standard_library_on_corrupted_input(spark):
    rng = Random(2)
    valid_times = [
        "29/Feb/2024:23:59:59 -1800",
        "31/Dec/1999:10:00:50 +0545",
        "10/Oct/1582:00:00:00 +0000",
    ]
    corrupted_times = [
        corrupt_text(rng, rng.choice(valid_times), "0123456789" * 4 + "+-: aJN")
        for _ in range(8_000)
    ]
    cleaned_df = clean_lines(
        make_lines_df(spark, [log_line(time=time) for time in corrupted_times])
    )
    assert rows(cleaned_df.select("line_id", "request_time")) == list(
        enumerate(map(strict_time, corrupted_times), 1)
    )


def test_invalid_utf8_decodes_to_unicode_replacement_characters(spark):
    rng = Random(3)
    edge_case_bytes = b"a \x80\x8f\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xf5\xff"
    payloads = [
        bytes(rng.choices(edge_case_bytes, k=rng.randint(0, 6))) for _ in range(3_000)
    ]
    decoded_df = decode_messages(
        make_messages_df(
            spark, [make_message(payload, n) for n, payload in enumerate(payloads)]
        )
    )
    expected = [
        (n, payload.decode(errors="replace")) for n, payload in enumerate(payloads)
    ]
    assert rows(decoded_df.select("msg_offset", "line")) == expected


def test_every_message_is_parsed_or_dead_lettered(spark):
    payloads = [log_line(), None, " \t", b"\xff\xfe", f" {log_line()}", "junk"]
    messages_df = make_messages_df(
        spark, [make_message(payload, n) for n, payload in enumerate(payloads)]
    )
    assert rows(clean_messages(messages_df).select("msg_offset")) == [(0,)]
    reasons = ["no_payload", "blank", "undecodable", "padded", "unparsed"]
    assert rows(dead_letters(messages_df).select("msg_offset", "reason")) == list(
        enumerate(reasons, 1)
    )


def test_classify_lines_assigns_first_matching_outcome(spark):
    expected = {
        " ": "blank",
        "junk": "unparsed",
        log_line(time="never", size="9" * 12, client="host", method="BREW"): "bad_time",
        log_line(size="9" * 12, client="host", method="BREW"): "bad_size",
        log_line(client="host", method="BREW"): "bad_address",
        log_line(method="BREW"): "bad_method",
        f" {log_line(client='2001:db8::1')} ": "valid",
    }
    assert (
        dict(
            rows(
                classify_lines(make_lines_df(spark, list(expected))).select(
                    "line", "outcome"
                )
            )
        )
        == expected
    )
