"""Small synthetic edge-case dataset with malformed text, nulls, duplicates, hot keys and boundary values."""

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.builders import (
    START,
    make_alert,
    at,
    log_line,
    make_message,
    with_sequential_ids,
    request,
)

HOUR, DAY = 3_600, 86_400
HOT_IP = "10.64.0.1"
ADDRESSES = [
    *(
        HOT_IP,
        "10.64.0.2",
        "10.63.255.255",
        "10.127.255.255",
        "10.128.0.0",
        "10.191.255.255",
        "100.95.255.255",
    ),
    *(
        "192.0.2.10",
        "192.0.2.11",
        "0.0.0.0",
        "255.255.255.255",
        "2001:db8:1::a",
        "2001:DB8:1::A",
        "::",
    ),
    *(
        "::ffff:10.0.2.3",
        "1:2:3:4:5:6:7::",
        "1:2:3:4:5:6:7:8:9",
        "1::2::3",
        "fe80::1%eth0",
        "010.64.0.1",
    ),
    *(
        "10.64.0.256",
        "10.64.0",
        "10.64.0.1:80",
        "10.64.0.١",
        "host.example",
        "-",
        "\uff5e",
        "\U0001f98a",
    ),
]
ENDPOINTS = [
    *(
        "/",
        "/a",
        "/b",
        "/c",
        "/A",
        "",
        "*",
        "//7//",
        "/p/1",
        "/p/22/3",
        "/p/1x",
        "/p/1?x=/2",
        "7",
        "/p/٣",
    ),
    *("/caf\u00e9", "/cafe\u0301", "/\uff5e", "/\U0001f98a", "/a,b", "/x" * 900),
]
REFERRERS = [
    *(
        "-",
        "",
        "https://shop.example/",
        "https://shop.example/a?x#y",
        "https://shop.example/b#x?y",
    ),
    *(
        "https://shop.example/c",
        "https://shop.example",
        "https://shop.example.evil.test/a",
        "android-app://x",
    ),
    *(
        "HTTP://u:p@x@WWW.Shop.Example:8080/",
        "https://www.www.a.test:",
        "https:///a",
        "http://www./",
        "http://[::1]",
    ),
    *("https://B\u00dcCHER.test?a@b", "http://a.test:1:2", "http://a.test:80\n"),
]
AGENTS = [
    *(
        "Viewer/5.0",
        "  VIEWER/5 ",
        "\tviewer/5",
        "Orbit-Bot/2.1",
        "SeekwellBot",
        "fetchkit.js",
        "fetchkit..js bot.",
    ),
    *(
        "\u00dcBER BOT FetchKit",
        "u\u0308ber",
        "bot_x",
        "\u017fpider",
        " - ",
        " ",
        "",
        "a." * 3_000 + "bot",
    ),
]
# Start and end timestamps of the jobs' time ranges, in seconds after START.
BOUNDARY_SECONDS = [
    (datetime.fromisoformat(text) - START).total_seconds()
    for text in (
        *(
            "2024-02-15 06:30",
            "2024-03-15 18:00",
            "2024-03-05 09:30",
            "2024-03-09 18:00",
            "2024-03-03 22:05",
        ),
        *(
            "2024-03-10 12:04:59",
            "2024-03-11",
            "2024-03-17 23:59:59",
            "2024-03-17 23:44:59",
            "2024-03-10 05:30",
        ),
    )
]
CSV_HEADER = "ip,time,method,target,status"
STATUSES = [
    0,
    99,
    199,
    200,
    200,
    302,
    399,
    400,
    404,
    410,
    499,
    500,
    599,
    600,
    999,
    1000,
    -1,
]
BOUNDARY_OFFSETS_SECONDS = (-1, -1e-6, 0, 0, 1e-6, 1)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    requests = _generate_requests(rng)
    return {
        "stored_requests": with_sequential_ids(requests, "record_id"),
        "stored_alerts": with_sequential_ids(_alerts(rng), "alert_id"),
        "access_lines": _generate_archive(
            rng, _lines(rng), ["a.log", "B.log", "007", "x y=%2F:\u00e9.log", "_hidden"]
        ),
        "topic_messages": _generate_messages(rng),
        "source_csv_lines": _generate_archive(
            rng, _generate_csv_lines(rng, requests), ["1.csv", "2.csv"], CSV_HEADER
        ),
        "request_documents": with_sequential_ids(
            [{"body": body} for body in _documents(rng)], "document_id"
        ),
        "address_reviews": with_sequential_ids(_generate_labels(rng), "review_id"),
        "network_blocks": with_sequential_ids(_generate_cidr_blocks(rng), "block_id"),
    }


def _generate_requests(rng: Random) -> list[dict]:
    def make_random_request(seconds, ip):
        row = request(
            seconds,
            ip,
            http_method=rng.choice(
                ["GET", "GET", "POST", "PUT", "DELETE", "get", "PROPFIND", "GET ", ""]
            ),
            endpoint=rng.choice([*ENDPOINTS, "/p/5\n"]),
            protocol=rng.choice(["HTTP/1.1", "HTTP/2.0", "http/1.1"]),
            status_code=rng.choice(STATUSES),
            response_size_bytes=rng.choice(
                [0, 99, 100, -5, 65_535, 65_536, 2**31 - 1, rng.randrange(10**6)]
            ),
            referer=rng.choice(REFERRERS),
            user_agent=rng.choice(AGENTS),
        )
        optional_fields = [
            name for name in row if name not in ("ip_address", "request_time")
        ]
        return row | {name: None for name in optional_fields if rng.random() < 0.05}

    addresses = [*ADDRESSES, "", " 10.64.0.1", "10.64.0.1\n", None]
    rows = [
        make_random_request(rng.randrange(12 * DAY), rng.choice(addresses))
        for _ in range(1_500)
    ]
    rows += [make_random_request(None, rng.choice(addresses)) for _ in range(40)]
    rows += [
        make_random_request(boundary + offset, HOT_IP)
        for boundary in BOUNDARY_SECONDS
        for offset in BOUNDARY_OFFSETS_SECONDS[:-1]
        for _ in range(8)
    ]
    for burst_size, step in (
        (100, 0),
        (101, 0),
        (120, 0.1),
        (150, 0.099),
        (210, 0.05),
        (600, 0.07),
    ):
        for start_offset in (0, 595, DAY - 5):
            start, ip = DAY * rng.randint(0, 3) + start_offset, rng.choice(
                ADDRESSES[:4]
            )
            rows += [
                make_random_request(start + step * i, ip) for i in range(burst_size)
            ]
    for num_clients in (1, 2, 9, 10, 50):
        start, burst_size = 10 * rng.randrange(DAY), rng.choice([101, 130])
        rows += [
            request(start + n % 10, f"10.9.9.{n % num_clients}", endpoint="/hit")
            for n in range(burst_size)
        ]
    for ip in ADDRESSES[:6]:
        event_time = DAY * rng.randint(1, 9) - 2 * HOUR
        for _ in range(150):
            event_time += rng.choice([0, 5, 1_799, 1_800, 1_800, 1_800, 1_800.000001])
            rows.append(make_random_request(event_time, ip))
        start = DAY * rng.randint(1, 9)
        for _ in range(60):
            event_time = (
                start + 60 * rng.randint(-8, 8) + rng.choice(BOUNDARY_OFFSETS_SECONDS)
            )
            status = rng.choice([401, 403, 200, 399, 429, None])
            rows.append(
                request(
                    event_time,
                    ip,
                    http_method="POST",
                    endpoint="/login",
                    status_code=status,
                )
            )
        num_probes = rng.randint(9, 11)
        rows += [
            request(start + 5 * HOUR + n, ip, endpoint=f"/m{n}", status_code=404)
            for n in range(num_probes)
        ]
        rows += [request(start + 5 * HOUR, ip)] * rng.randint(9, 11)
        rows += [request(start + 9 * HOUR, ip, status_code=503)] * rng.randint(4, 40)
        rows += [
            make_random_request(DAY * day + 70 + offset, ip)
            for day in range(5)
            for offset in BOUNDARY_OFFSETS_SECONDS
        ]
    rng.shuffle(rows)
    return rows


def _alerts(rng: Random) -> list[dict]:
    starts = [DAY * day + start for day in range(4) for start in (0, 0, 590, 595, 600)]
    rows = [
        make_alert(start, rng.choice(ADDRESSES[:4]), rng.choice([101, 150]))
        for start in starts
    ]
    rows += [
        make_alert(boundary + offset, HOT_IP)
        for boundary in BOUNDARY_SECONDS
        for offset in BOUNDARY_OFFSETS_SECONDS
    ]
    for ip in ADDRESSES[:5]:
        event_time = DAY * rng.choice([-17, -16, 14, 15]) - 1_500
        for _ in range(90):
            event_time += rng.choice([0, 10, 10, 60, 60, 60.000001, 70, 300])
            rows.append(make_alert(event_time, ip, rng.randint(101, 2**33)))
    for _ in range(45):
        event_time = DAY * rng.randint(-60, -50) + 10 * rng.randrange(3)
        rows += [
            make_alert(event_time, ip)
            for ip in rng.sample(ADDRESSES, rng.choice([1, 2, 2, 3, 4]))
        ]
    rows += [make_alert(-70 * DAY, ip) for ip in ADDRESSES]
    rng.shuffle(rows)
    return rows


def _generate_malformed_lines(seconds: float) -> list[str]:
    times = (
        *(
            "5/Mar/2024:00:00:00 +0000",
            "30/Feb/2024:00:00:00 +0000",
            "05/mAR/2024:00:00:00 -1800",
            "no clock",
        ),
        *(
            "05/Mar/2024:00:00:00 +1801",
            "05/Mar/2024:24:00:00 +0000",
            "05/Mar/2024:00:00:60 +0000",
            'a "b" [c',
        ),
        *(
            "05/Mar/2024:00:00:00 +00:00",
            "05/March/2024:00:00:00 +0000",
            "05/Mar/2024:00:00:00 +0000 ",
        ),
    )
    valid_line = log_line(seconds)
    return [
        *[log_line(time=time) for time in times],
        *[
            log_line(seconds, size=size)
            for size in ("-", "-5", "007", "2147483647", "2147483648", "9" * 30, "١")
        ],
        *[log_line(seconds, status=status) for status in ("000", "999", "20", "2000")],
        *[
            log_line(seconds, method=method)
            for method in ("get", "PROPFIND", "M-SEARCH")
        ],
        *[
            log_line(seconds, target=target)
            for target in ("?a", "/a?b?c", "/a b", "/A%20#t", "/$1\\", "/\t")
        ],
        *[
            log_line(seconds, client=client)
            for client in (*ADDRESSES, 'a"b', "a\u00a0b", "a\x0bb", "[x]")
        ],
        *[
            log_line(seconds, agent=agent, referer="")
            for agent in ("", 'a \\"b\\" c', "a\u2028b\x85", "x" * 20_000)
        ],
        *(
            valid_line + ' "-" 7',
            valid_line + valid_line,
            valid_line[:60],
            f"\t{valid_line}",
            f"\u3000\x1c{valid_line}\u00a0\r",
            f"\u200b{valid_line}",
        ),
        *("", " ", "\u2003\x1f\r", "junk"),
    ]


def _generate_log_line(rng: Random, seconds: int, client: str) -> str:
    tz = timezone(timedelta(minutes=rng.choice([0, 330, -480])))
    local_time = at(seconds).replace(tzinfo=timezone.utc).astimezone(tz)
    return log_line(
        client=client,
        time=f"{local_time:%d/%b/%Y:%H:%M:%S %z}",
        status=rng.choice(["200", "404", "500"]),
    )


def _lines(rng: Random) -> list[str]:
    lines = _generate_malformed_lines(0) * 2 + [
        log_line(time=f"01/Jan/{year}:00:00:00 +0530") for year in (1500, 1970)
    ]
    bursts = [(200 + 20 * n, rng.choice([101, 102])) for n in range(12)]
    for start, burst_size in [(100, 100), *bursts, (930, 101), (940, 101)]:
        client = rng.choice(ADDRESSES)
        lines += [
            _generate_log_line(rng, start + n % 10, client) for n in range(burst_size)
        ]
    return [*lines, log_line(1_000)]


def _generate_archive(
    rng: Random, lines: list[str], file_names: list[str], header: str | None = None
) -> list[dict]:
    files = {name: [header] if header else [] for name in file_names}
    for line in rng.sample(lines, len(lines)):
        files[rng.choice(file_names)].append(line)
    rows = [
        {"file_name": name, "line_no": n, "line": line}
        for name in file_names
        for n, line in enumerate(files[name], 1)
    ]
    return with_sequential_ids(rows, "line_id")


def _generate_messages(rng: Random) -> list[dict]:
    base_time = 13 * DAY
    messages = [(base_time + 5, line) for line in _generate_malformed_lines(base_time)]
    messages += [
        (base_time, payload)
        for payload in (
            None,
            b"",
            b"\xff\x00 frame",
            log_line(base_time, agent="a\nb").encode(),
        )
    ]
    messages.append(
        (
            base_time + 1,
            log_line(base_time, agent="@").encode().replace(b"@", b"\xfe\xff"),
        )
    )
    for _ in range(600):
        arrival = base_time + 30 * rng.randrange(4 * DAY // 30 - 10)
        lag_seconds = rng.choice([0, 0, 0, 9, 10, 70, 310, 4_000, 100_000, -60])
        messages.append(
            (
                arrival,
                _generate_log_line(
                    rng, arrival - lag_seconds, rng.choice(ADDRESSES[:6])
                ),
            )
        )
    for day in range(1, 5):
        midnight = base_time + day * DAY
        messages.append((midnight - 1, log_line(midnight - 10)))
        for start in (midnight - 80, midnight - 70, midnight - 20):
            client = rng.choice(ADDRESSES[:3])
            arrivals = [midnight - 1] * rng.choice([60, 101]) + [midnight] * 41 * (
                day < 4
            )
            messages += [
                (arrival, _generate_log_line(rng, start + n % 10, client))
                for n, arrival in enumerate(arrivals)
            ]
    messages.append((base_time + 2 * DAY - 2, log_line(base_time + 3 * DAY + 100)))
    messages += [
        (base_time + step, log_line(base_time + step, client="10.8.8.8"))
        for step in (0, 1_800, 3_600, 5_401)
    ]
    messages += [
        (
            base_time + 4 * DAY - 1,
            log_line(base_time + 4 * DAY - 1_870 + n, client=f"10.7.7.{n}"),
        )
        for n in (0, 1)
    ]
    offsets = [0, 2**22 - 300, 2**40]
    rows = []
    for arrival, payload in sorted(messages, key=lambda pair: pair[0]):
        partition = rng.randrange(3)
        offsets[partition] += rng.choices(
            [1, 2, 5, 64, 130, 2**23], [200, 5, 3, 1, 1, 0.3]
        )[0]
        rows += [
            make_message(payload, offsets[partition], arrival, partition)
        ] * rng.choices([1, 2, 30], [200, 3, 1])[0]
    return rows


def _generate_csv_lines(rng: Random, requests: list[dict]) -> list[str]:
    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        return f'"{text}"' if "," in text or rng.random() < 0.02 else text

    lines = []
    for row in requests:
        time = row["request_time"] and f"{row['request_time']:%Y-%m-%dT%H:%M:%SZ}"
        target = f"{row['endpoint'] or ''}{rng.choice(['', '', '?a=1', '?a,b'])}"
        values = (
            row["ip_address"],
            time,
            row["http_method"],
            target,
            row["status_code"],
        )
        lines += [",".join(map(format_field, values))] * rng.choices(
            [0, 1, 2], [1, 20, 1]
        )[0]
    valid_prefix = "10.1.1.1,2024-03-05T00:00:00Z,GET"
    return lines + [
        *(
            "",
            " \t ",
            "note",
            "#note",
            ",",
            ",,,,",
            CSV_HEADER,
            f"{valid_prefix},/a",
            f"{valid_prefix},/a,200,",
        ),
        *(
            f"{valid_prefix},/a,200,x",
            f"{valid_prefix},/a,007",
            f"{valid_prefix},/a,+20",
            f"{valid_prefix},/a, 200",
            f'{valid_prefix},"/a""b,c",200',
        ),
        *(
            f'{valid_prefix},"",200',
            f"{valid_prefix},/a\\,200",
            f"{valid_prefix},?a,200",
            "10.1.1.1,2024-02-30T00:00:00Z,GET,/a,200",
        ),
        *(
            "10.1.1.1,2024-03-05T24:00:00Z,GET,/a,200",
            "10.1.1.1,2024-03-05 00:00:00,GET,/a,200",
        ),
    ]


def _documents(rng: Random) -> list[str]:
    valid_doc = request() | {"timestamp": "2024-03-05T00:00:00Z"}
    del valid_doc["request_time"]
    valid_json = json.dumps(valid_doc)
    times = (
        *(
            "2024-03-05T00:00:00.1+05:30",
            "2024-03-05T00:00:00.123456-18:00",
            "2024-03-05T00:00:00.1234567Z",
        ),
        *(
            "2024-03-05T00:00:00+18:01",
            "2024-03-05T00:00:00",
            "2024-02-30T00:00:00Z",
            "2024-03-05T00:00:00Z\n",
        ),
        *(
            "2024-03-05T00:00:60Z",
            "2024-03-05t00:00:00z",
            "2024-03-05T00:00:00+0530",
            "1500-03-05T00:00:00Z",
        ),
    )
    values = (
        None,
        "",
        "200",
        200,
        -(2**31),
        2**31,
        10**40,
        200.0,
        1e22,
        True,
        [],
        {"a": 1},
        'q"\\\t\u00e9\U0001f98a',
    )
    suffixes = (
        *(
            ',"status_code":null}',
            ',"status_code":7}',
            ',"status_code":2e2}',
            ',"status_code":-0}',
            ",}",
            "",
        ),
        *(
            ',"x":{"status_code":"a","y":1,"y":2}}',
            ',"x":NaN}',
            ',"x":01}',
            ',"end":1}',
        ),
        *(',"referer":{"y":1,"y":2}}', ',"x":"\t"}', ',"x":"\\q"}'),
    )
    return [
        *[json.dumps(valid_doc | {"timestamp": time}) for time in times],
        *[
            json.dumps(valid_doc | {key: value}, ensure_ascii=rng.random() < 0.5)
            for key in valid_doc
            for value in values
        ],
        *[
            json.dumps(
                {
                    name.upper() if name == key else name: valid_doc[name]
                    for name in valid_doc
                }
            )
            for key in valid_doc
        ],
        *[valid_json[:-1] + suffix for suffix in suffixes],
        *[
            valid_json + trailing
            for trailing in (
                " \n",
                "x",
                "]",
                ",1",
                valid_json,
                f",{valid_json}",
                ',{"end":1}]',
            )
        ],
        *("", " ", "null", "1", '""', '"x"', "{}", "[]", f"[{valid_json}]"),
        *(valid_json.replace('"', "'"), '{"referer":1,' + valid_json[1:]),
    ]


def _generate_labels(rng: Random) -> list[dict]:
    return [
        {
            "ip_address": ip,
            "reviewed_at": at(DAY * rng.randint(15, 25)),
            "abusive": rng.choice([0, 1, None]),
        }
        for ip in ADDRESSES * 2
    ]


def _generate_cidr_blocks(rng: Random) -> list[dict]:
    cidrs = [
        *(
            "10.0.0.0/8",
            "10.64.0.0/10",
            "10.64.0.9/24",
            "10.64.0.0/24",
            "10.64.0.2/32",
            "128.0.0.0/1",
            "10.9.9.0/29",
        ),
        *(
            "10.64.0.1/032",
            "10.64.0.1/33",
            "10.64.0.1",
            "010.64.0.1/32",
            "10.64/16",
            "10.64.0.1/32/32",
            "",
            "a/b",
        ),
        *rng.choice([(), ("9.9.9.9/0",)]),
    ]
    names = ["north", "North", "south", "east", "unmatched"]
    return [
        {"cidr": cidr, "network_name": rng.choice(names)}
        for cidr in rng.sample(cidrs, len(cidrs))
    ]
