import ipaddress
from random import Random

import pytest
from pyspark.sql import functions as F

from logweir.functions.addresses import is_ip_address
from logweir.functions.times import TimeRange
from logweir.operators.filters import (
    filter_addresses,
    filter_fields,
    in_time_range,
    only_errors,
    search_words,
)
from tests.builders import at, request, make_requests_df
from tests.compare import sorted_column_values, rows


def parsed_address(text: str):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def test_ip_address_validation_matches_standard_library(spark):
    rng = Random(1)
    hextets = ["0", "1", "Ab", "ffff", "db8"] * 3 + [
        "",
        "",
        "12345",
        "g",
        "1.2.3.4",
        "01.2.3.4",
    ]
    octets = ["0", "9", "10", "199", "249", "255"] * 2 + ["256", "00", "", "1 "]
    candidates = {
        ":".join(rng.choices(hextets, k=rng.randint(2, 9))) for _ in range(5_000)
    }
    candidates |= {
        ".".join(rng.choices(octets, k=rng.randint(3, 5))) for _ in range(1_000)
    }
    valid_df = make_requests_df(spark, [request(ip=ip) for ip in candidates]).filter(
        is_ip_address(F.col("ip_address"))
    )
    assert sorted_column_values(valid_df, "ip_address") == sorted(
        filter(parsed_address, candidates)
    )


@pytest.mark.parametrize(
    "subnet",
    ["0.0.0.0/0", "128.0.0.0/1", "10.0.0.0/8", "10.64.0.0/10", "10.64.0.128/25"],
)
def test_subnet_bounds_are_inclusive(spark, subnet):
    network = ipaddress.ip_network(subnet)
    boundary_ips = {
        ipaddress.ip_address((int(network[i]) + delta) % 2**32)
        for i in (0, -1)
        for delta in (-1, 0, 1)
    }
    invalid_ipv4 = [
        None,
        "",
        f"0{network[0]}",
        f"{network[0]}:80",
        f"{network[0]}.1",
        "::1",
    ]
    filtered_df = filter_addresses(
        make_requests_df(
            spark, [request(ip=ip) for ip in [*map(str, boundary_ips), *invalid_ipv4]]
        ),
        [subnet],
    )
    assert sorted_column_values(filtered_df, "ip_address") == sorted(
        str(ip) for ip in boundary_ips if ip in network
    )


@pytest.mark.parametrize(
    "subnet",
    ["10.0.0.1/8", "10.0.0.0/33", "10.0/16", "2001:db8::/32", "host.example", ""],
)
def test_invalid_subnet_is_rejected(spark, subnet):
    with pytest.raises(ValueError):
        filter_addresses(make_requests_df(spark, []), [subnet])


def test_time_range_bounds_are_inclusive(spark):
    requests_df = make_requests_df(
        spark, [request(second) for second in (None, -1e-6, 0, 60, 60.000001)]
    )
    filtered_df = in_time_range(
        requests_df, "request_time", TimeRange.of("2024-03-05T02:00:00+02:00", at(60))
    )
    assert sorted_column_values(filtered_df, "request_time") == [at(0), at(60)]


def test_time_range_rejects_start_after_end():
    with pytest.raises(ValueError):
        TimeRange.of(at(1), at(0))


def test_field_ranges_can_be_unbounded_and_exclude_nulls(spark):
    status_rows = [request(status_code=status) for status in (None, 399, 400, 999)]
    requests_df = make_requests_df(
        spark, [*status_rows, request(status_code=200, http_method="get")]
    )
    filtered_df = filter_fields(
        requests_df, {"http_method": "GET"}, {"status_code": (None, 400)}
    )
    assert sorted_column_values(filtered_df, "status_code") == [399, 400]
    assert sorted_column_values(only_errors(requests_df), "status_code") == [400, 999]
    assert sorted_column_values(only_errors(requests_df, 500), "status_code") == [999]


def test_search_matches_whole_words_case_insensitively(spark):
    user_agents = [
        "Orbit-Bot/2.1",
        "SeekwellBot",
        "kit.js",
        "ÜBER bot. BOT",
        "bot_net",
        None,
    ]
    requests_df = make_requests_df(
        spark, [request(user_agent=agent) for agent in user_agents]
    )
    matches_df = search_words(requests_df, ["BOT", "kit", "über"]).select(
        "user_agent", "terms_matched"
    )
    assert rows(matches_df) == [("Orbit-Bot/2.1", 1), ("ÜBER bot. BOT", 2)]
