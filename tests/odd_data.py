"""Edge-case test data for a small retail chain. The malformed lines are synthetic."""

from itertools import count
from pathlib import Path
from random import Random

from tests.building import (
    DIMENSION_FILES,
    HEADER,
    STORE_IDS,
    STORE_ROWS,
    UNLISTED_STORE,
    make_cancel,
    csv_line,
    file_name,
    make_refund,
    sale,
    write_tables,
)

SECOND = 1 / 3600

EDGE_CASES = [
    sale(-(2**63), at=48.5),
    sale(2**63 - 1, at=48 - SECOND / 1000, quantity=2**31 - 1),
    make_cancel(-1, of=2**63 - 1, at=48.01),
    sale(1000, at=47.99, file=70),
    make_cancel(1001, of=1000, at=47.99, file=47),
    make_cancel(1002, of=1000, at=47.99 + 20 * SECOND),
    make_cancel(1003, of=1000, at=47.99 + 300 * SECOND),
    make_cancel(1004, of=1000, at=47.99 + 300.001 * SECOND),
    make_cancel(1005, of=1000, at=47.99 - SECOND / 1000),
    make_cancel(1006, of=1006),
    sale(1010, at=2, price_paid_kop=2**50),
    make_cancel(1011, of=1010, at=2.01, file=60),
    sale(1020, at=-100, file=0),
    make_cancel(1021, of=1020, at=-100, file=0),
    make_refund(1030, of=1020, at=200, file=71),
]


def random_feed_with_collisions(rng: Random, size: int = 300) -> list[dict]:
    """Generate rows with colliding IDs and random references. Duplicates differ across files."""
    rows = {}
    for _ in range(size):
        event_id, file_hour = rng.randrange(size), rng.randrange(0, 72, 4)
        operation_type = rng.choice(
            ["SALE"] * 8 + ["CANCEL", "CANCEL", "RETURN", "sale"]
        )
        has_reference = rng.random() < (0.05 if operation_type == "SALE" else 0.9)
        rows[event_id, file_hour] = sale(
            event_id,
            at=file_hour + rng.random() - rng.choice([0, 0, 0, 0, 1, 5, 6, 30, -1]),
            file=file_hour,
            receipt_id=event_id // 5,
            line_no=rng.randrange(2),
            store_id=rng.choice(STORE_IDS * 3 + [UNLISTED_STORE]),
            product_id=rng.choice([*range(100, 109), None]),
            category_id=rng.choice([10, 10, 11, 12]),
            customer_id=rng.choice([None, 1, 2, 3]),
            is_loyalty=rng.random() < 0.5,
            operation_type=operation_type,
            quantity=rng.randrange(-1, 4),
            price_regular_kop=rng.choice([0, 1000, 1001]),
            price_paid_kop=rng.choice([-5, 0, 333, 333, 999, 1000, 1000, 1005]),
            payment_method=rng.choice(["BONUS", "CARD", "CASH", "cash", "SBP", "СБП"]),
            ref_event_id=rng.randrange(size) if has_reference else None,
        )
    feed = [row for row in rows.values() for _ in range(rng.choice([1] * 9 + [2]))]
    feed += [sale(event_id, at=event_id % 72) for event_id in range(5000, 5040, 4)]
    rng.shuffle(feed)
    return feed


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all input tables of the edge-case dataset and return their directory."""
    rng = Random(7)
    corrections = [
        row
        for row in random_feed_with_collisions(rng)
        if row["file_hour"].hour in (8, 20)
    ]
    dimension_lines = [
        (name, line) for name, lines in DIMENSION_FILES.items() for line in lines
    ]
    return write_tables(
        data_dir,
        till_operations=random_feed_with_collisions(rng) + EDGE_CASES,
        till_corrections=[*corrections, sale(2000, at=33)],
        till_export_lines=_export_lines(random_feed_with_collisions(rng)),
        dim_export_lines=[
            {"line_id": line_id, "source_file": name, "line_text": line}
            for line_id, (name, line) in enumerate(dimension_lines)
        ],
        stores=[*STORE_ROWS, {"store_id": 5, "store_name": "Never open"}],
        categories=[{"category_id": 10, "group_name": "Drinks"}, {"category_id": 11}],
        products=[
            {
                "product_id": product_id,
                "product_name": "Tea " * 400,
                "category_id": category_id,
            }
            for product_id, category_id in zip(
                count(100), [10, 10, 10, 10, 11, 11, 11, None]
            )
        ],
        store_targets=[
            {"store_id": store_id, "plan_rub": target}
            for store_id, target in [
                (1, 50.0),
                (1, 50.0),
                (2, 0.0),
                (3, None),
                (5, 1.0),
                (77, 2.0),
            ]
        ],
    )


def _export_lines(feed: list[dict]) -> list[dict]:
    files = {(file_name(hour), 1): [] for hour in (*range(0, 72, 4), 14)}
    for row in feed:
        files[f"sales_{row['file_hour']:%Y-%m-%dT%H}.csv", 1].append(csv_line(row))
    invalid_overrides = [
        {"event_id": "x"},
        {"event_id": 2**63},
        {"event_ts": "2026-09-31 10:00:00.000"},
        {"event_ts": "2026-09-04 10:00:00"},
        {"line_no": 2**31},
        {"quantity": "1.5"},
        {"store_id": " 1"},
        {"store_id": "1\t"},
        {"receipt_id": "٣"},
        {"is_loyalty": "yes"},
    ]
    files[file_name(14), 1] = [csv_line(sale(3000))]
    files[file_name(14), 3] = [
        *(
            csv_line(sale(3001 + i) | override)
            for i, override in enumerate(invalid_overrides)
        ),
        csv_line(
            sale(3020, is_loyalty="TRUE", quantity="+02", payment_method=' "CARD')
        ),
        csv_line(sale(3021, price_paid_kop=1)),
        csv_line(sale(3021, price_paid_kop=2)),
        csv_line(sale(3022)) + ",surplus",
        csv_line(sale(3023))[:40],
        "",
        "   ",
    ]
    files[file_name(8), 2] = []
    for name in (f"{file_name(9)}.tmp", "sales_2026-09-31T10.csv", file_name(100)):
        files[name, 1] = [csv_line(sale(3030))]
    line_ids = count()
    return [
        {
            "line_id": next(line_ids),
            "source_file": name,
            "delivery": delivery,
            "line_text": line,
        }
        for (name, delivery), lines in files.items()
        for line in (HEADER, *lines)
    ]
