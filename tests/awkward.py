"""Small edge-case tables with ties, nulls, NaN, duplicates, hot keys and malformed text.

All rows are synthetic, including the corrupted log lines and the stack trace.
"""

import random
from datetime import date, datetime, timedelta

NAN = float("nan")
MB = 1024 * 1024

# This local time falls in the DST gap in New York, the session time zone used to read these tables.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

MODELS = [
    "sales_baseline",
    "sales_optimized",
    "sales",
    "sales_optimized_v2",
    "sales_baseline_optimized",
    "x_base_optimizedline",
    "größe_optimized",
    "Zeta",
    "zeta ",
    "\U0001f600",
    "～",
    "",
]


def transactions(
    seed: int = 1, count: int = 400, days: tuple[int, ...] = (9, 11, 14, 23, 24, 27, 28)
) -> list[tuple]:
    rng = random.Random(seed)
    customer_ids = [0] * 8 + [
        None,
        None,
        -1,
        -12,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        11,
        200,
        5_000_000_001,
    ]
    amounts = [None, -5.5, -0.0, 0.0, 19.99, 20.0, 45.25, 99.99, 100.0, 30_000.01]
    rows = []
    for _ in range(count):
        day = datetime(2025, 2, rng.choice(days))
        typical_ts = day - timedelta(
            days=rng.choice([0, 0, 0, 1, -1]), seconds=-rng.choice([0, 21_600, 86_399])
        )
        event_ts = rng.choice(
            [typical_ts] * 12
            + [
                None,
                datetime(1970, 1, 1),
                datetime(1969, 12, 31, 23, 30),
                DST_GAP_TIMESTAMP,
            ]
        )
        rows.append(
            (
                rng.randrange(-2, 20),
                rng.choice(customer_ids),
                rng.choice(amounts),
                event_ts,
                day.date(),
            )
        )
    first_day = date(2025, 2, days[0])
    rows += [(1, 7, NAN, datetime(2025, 2, days[0], 9), first_day)] * 2
    rows += [(2, 0, 1.5, datetime(2025, 2, 14, 12), first_day)] * (count // 2)
    return rows + rows[:20] + [(*row[:4], first_day) for row in rows[20:30]]


def customers() -> list[tuple]:
    early, late = date(2021, 5, 1), date(2025, 6, 1)
    return [
        (0, "VIP", early),
        (0, "STD", early),
        (1, "VIP", late),
        (1, "VIP", late),
        (2, "vip", None),
        (2, None, early),
        (3, "STD ", late),
        (3, None, late),
        (4, "", early),
        (5, None, None),
        (7, "STD", early),
        (-12, None, early),
        (99, "STD", early),
        (None, "VIP", early),
        (None, None, None),
    ]


def job_runs(seed: int = 2, count: int = 600) -> list[tuple]:
    rng = random.Random(seed)
    statuses = ["SUCCESS"] * 12 + [
        "SUCCESS_WITH_WARNINGS",
        "success",
        " SUCCESS",
        "FAIL",
        "FAIL:",
        "FAILED",
    ]
    statuses += ["FAIL:KeyError", "FAIL:KeyError", "FAIL:a:b", "fail:x"]
    rows = []
    for i in range(count):
        start = datetime(2025, 2, 10) + timedelta(
            hours=6 * rng.randrange(100), microseconds=rng.choice([0, 0, 7])
        )
        end = start + timedelta(minutes=rng.choice([-3, 0, 10, 59, 360, 720]))
        duration_seconds = rng.choice(
            [None, NAN, 0.0, -4.0, 2400.0, 2400.5, 60.0, 60.0]
            + [rng.uniform(20, 200)] * 8
        )
        cost = rng.choice([None, NAN, 0.0, -0.5, rng.random(), rng.random()])
        model = rng.choice(MODELS + MODELS[:1] * 6)
        rows.append(
            (
                model,
                f"run-{i * 7919 % 10007}",
                start,
                end,
                duration_seconds,
                rng.choice(statuses),
                cost,
            )
        )
    dst_end_ts = DST_GAP_TIMESTAMP + timedelta(hours=1)
    rows += [
        ("steady", f"s{n:02}", DST_GAP_TIMESTAMP, dst_end_ts, 8.0, "SUCCESS", 1.0)
        for n in range(25)
    ]
    monday = datetime(2025, 2, 17)
    return rows + [
        ("untimed_baseline", "u1", monday, monday, None, "SUCCESS", None),
        ("untimed_optimized", "u2", monday, monday, 3.0, "SUCCESS", 0.1),
        ("free_baseline", "z1", monday, monday, 0.0, "SUCCESS", 0.0),
        ("free_optimized", "z2", monday, monday, 1.0, "SUCCESS", 1.0),
        ("doomed", "d1", monday, monday, 1.0, "FAIL:OSError", 1.0),
        (
            "doomed",
            "d2",
            monday + timedelta(3),
            monday + timedelta(3),
            1.0,
            "FAIL:OSError",
            1.0,
        ),
        ("undecided", "n1", monday, monday, 1.0, "RUNNING", 1.0),
    ]


def run_log_lines() -> list[tuple]:
    valid_fields = [
        "sales",
        "new",
        "2025-03-09T02:30:00+00:00",
        "2025-03-01T00:00:00.123456-00:30",
        "1.5",
        "SUCCESS",
        "0.1",
    ]
    timestamps = [
        "2025-03-01T23:59:59.5+05:30",
        "2024-02-29T00:00:00-23:59",
        "2025-02-29T00:00:00+00:00",
        "2025-03-01T24:00:00+00:00",
        "2025-03-01T10:00:60+00:00",
        "2025-03-01T10:00:00.1234567+00:00",
        "2025-03-01T10:00:00.+00:00",
        "2025-03-01T10:00:00+00:60",
        "2025-03-01T10:00:00Z",
        "2025-03-01 10:00:00+00:00",
        "2025-03-01T10:00:00",
        "",
    ]
    numbers = [
        "-3",
        "+4.",
        ".5",
        "1e-05",
        "2.5E+3",
        "NaN",
        "inf",
        "1d",
        "0x10",
        " 1",
        "1\n",
        "1,5",
        "٣",
        ".",
        "",
    ]
    overrides = [
        (0, ""),
        (0, " Größe "),
        (0, "model_name"),
        (1, ""),
        (5, ""),
        (5, "FAIL:x\ny"),
    ]
    overrides += [
        (field_index, timestamp) for field_index in (2, 3) for timestamp in timestamps
    ]
    overrides += [(field_index, number) for field_index in (4, 6) for number in numbers]
    lines = []
    for i, (field_index, value) in enumerate(overrides):
        fields = [valid_fields[0], f"new-{i}", *valid_fields[2:]]
        fields[field_index] = value
        lines.append(",".join(fields))
    lines += [
        None,
        "",
        " ",
        ",,,,,,",
        "model_name,run_id,start_ts,end_ts,duration_seconds,status,cost_eur",
        "job_name,start_time,end_time,duration_sec,status",
        "Traceback: " + "step(1) <- " * 500,
        ",".join(valid_fields) + ",".join(valid_fields),
        ",".join(valid_fields[:5]),
        "old,2025-03-09 02:30:00.5,2025-03-09 03:00:00,190,success",
        "old,2025-03-01 04:05:06,2025-03-01 04:05:07,-1e1,failed",
        "old,2025-02-30 04:05:06,2025-03-01 04:05:07,1,failed",
        "old,2025-03-01T04:05:06,2025-03-01 04:05:07,1,failed",
        "old,2025-03-01 04:05:06,2025-03-01 04:05:07,1,",
    ]
    replayed_prefix = ",".join(["renamed", "d1", *valid_fields[2:6]])
    corrections = [
        ("b.csv", 10, f"{replayed_prefix},"),
        ("b.csv", 9, f"{replayed_prefix},2"),
        ("B.csv", 99, f"{replayed_prefix},3"),
    ]
    return [
        ("a.csv", line_number, line) for line_number, line in enumerate(lines, start=1)
    ] + corrections


def model_lineage(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    events = [(model, "write", f"out/{model}") for model in MODELS]
    events += [
        (downstream, "read", f"out/{rng.choice(MODELS[:i])}")
        for i, downstream in enumerate(MODELS)
        if i
        for _ in "ab"
    ]
    events += [
        ("sales", "read", "out/sales"),
        ("Zeta", "READ", "out/～"),
        (None, "write", "out/sales"),
    ]
    events += [(f"ring{n}", "read", f"ring/{n}") for n in range(3)]
    events += [(f"ring{n}", "write", f"ring/{(n + 1) % 3}") for n in range(3)]
    events += [
        ("below_ring", "read", "ring/1"),
        ("ring0", "read", "out/sales"),
        ("loner", "read", "raw/feed"),
    ]
    events += [
        ("doomed", "write", "out/sales"),
        ("doomed", "read", "raw/feed"),
        (None, "write", "scratch area/x"),
    ]
    events += [
        (model, "write", "hub")
        for model in [*MODELS[:4], "doomed", *(f"feeder{n}" for n in range(6))]
    ]
    events += [(model, "read", "hub") for model in [*MODELS[3:], "consumer"]]
    rows = [
        (
            datetime(2025, 2, 10) + timedelta(minutes=30 * rng.randrange(8)),
            action,
            model,
            path,
            version,
        )
        for model, action, path in events
        for version in rng.choices([None, "1.0", "2.0"], k=3)
    ]
    return rows + rows[:10]


def models_registry() -> list[tuple]:
    return [
        (
            "sales_baseline",
            " team a ",
            'Has, "quotes"\nand lines',
            " b; a;;b ",
            "out/sales_baseline;",
            " Daily ",
            "t1",
        ),
        ("sales_baseline", "team a", None, "A; ;hub", None, "Daily", " T1"),
        ("sales_optimized", "b", "", None, "hub", "daily", "T2"),
        ("sales_optimized", "B", "other", "", ";", "0 1 * * *", "gold"),
        ("sales", "  ", None, "out/sales", "out/sales", "DAILY", "T2"),
        ("sales", None, None, None, None, None, ""),
        ("Zeta", "\t", None, "a b; c", None, "daily", "T1"),
        ("Zeta", "\t", None, "a b; c", None, "daily", "T1"),
        ("doomed", "ops", None, None, None, "daily", "t2"),
        ("undecided", "ops", None, None, None, "daily", "T2"),
        ("steady", "ops", None, None, None, "weekly", "T3"),
        ("retired", None, None, None, None, "daily", None),
        (None, "nobody", None, "a", "b", "daily", "T1"),
    ]


def storage_files() -> list[tuple]:
    sizes = {
        "top.parquet": 0,
        "x=1.parquet": 5,
        "parquet": 1,
        "/rooted.parquet": 1,
        "day=2025-02-01/a.parquet": 1023,
        "t/day=2025-02-01/a.parquet": 47_360,
        "t/day=2025-02-02/hour=01/a.parquet": 8 * MB,
        "t/day=2025-02-02/hour=02/day=x/a.parquet": 8 * MB - 1,
        "t/event_date=2025-02-02/b.orc": 128 * MB,
        "t/day=2025-02-05/a.parquet": 1024 * MB + 1,
        "t/day=2025-02-05/_temporary/a.parquet": 1024 * MB,
        "t/day=2025-02-05/.a.parquet.crc": 8,
        "t/day=2025-02-06/_SUCCESS": 0,
        "t/day=2025-02-30/a.parquet": MB - 1,
        "t/day=2025-2-7/a.parquet": 1024**6,
        "t/day=/a.parquet": 1024**4,
        "t/day=a=b/k=v.parquet": 512 * MB,
        "t/Day=2025-02-08/a.parquet": 3,
        "t/today=1/a.PARQUET": 3,
        "t/day=file.parquet": 3,
        "u.v/region=eu/day=2025-02-01/a.csv": 32 * MB,
        "u.v/region=us/plain/a.json": 128 * MB + 1,
        "u.v/=odd/line\nbreak.json": 1,
        "_hidden/day=2025-02-01/a.parquet": 1,
        "flat/only.parquet": 10,
    }
    sizes |= {f"halves/day=2025-03-08/{n}.parquet": 102 + (n < 9) for n in range(20)}
    sizes |= {f"storm/part-{n:03}.parquet": n * 104_729 % (8 * MB) for n in range(150)}
    deadline = datetime(2025, 2, 2, 1)
    late_arrivals = {
        "t/event_date=2025-02-02/b.orc": deadline + timedelta(days=1, microseconds=1)
    }
    return [
        (path, size, late_arrivals.get(path, deadline)) for path, size in sizes.items()
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    raw_transactions = transactions()
    return {
        "raw_transactions": raw_transactions,
        "resent_transactions": [
            row for row in raw_transactions[:200] if row[4].day == 14
        ]
        + transactions(4, 10, (11, 20)),
        "raw_customers": customers(),
        "job_runs": job_runs(),
        "run_log_lines": run_log_lines(),
        "model_lineage": model_lineage(),
        "models_registry": models_registry(),
        "storage_files": storage_files(),
    }
