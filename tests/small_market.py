"""Hand-written marketplace tables for tests. All data is synthetic."""

from __future__ import annotations

from datetime import datetime
from math import inf, nan


def at(text: str) -> datetime:
    """Parse 'MM-DD' or 'MM-DD HH:MM' as a timestamp in 2018."""
    return datetime.fromisoformat(f"2018-{text}")


def order(
    order_id,
    customer_id,
    status,
    purchased_at,
    approved_at,
    delivered_at,
    estimated_delivery,
) -> tuple:
    timestamps = (purchased_at, approved_at, None, delivered_at, estimated_delivery)
    return order_id, customer_id, status, *(ts and at(ts) for ts in timestamps)


BASE_TABLES = {
    "market_orders": [
        order(
            "o1",
            "c1",
            "delivered",
            "01-01 10:00",
            "01-01 12:00",
            "01-06 12:00",
            "01-11",
        ),
        order("o2", "c2", "delivered", "01-07 23:00", "01-08", "01-18 12:00", "01-18"),
        order("o3", "c3", "delivered", "02-01 08:00", None, "02-20", "02-10"),
        order("o4", "c4", "delivered", "03-01", "03-01", "03-05", "03-05"),
        order("o5", "c1", "shipped", "04-01", "04-01", None, "04-20"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", at("01-03 12:00"), 100, 10),
        ("o1", 2, "p1", "s1", at("01-03 12:00"), 100, 10),
        ("o1", 3, "p2", "s2", at("01-02 12:00"), 50, 5),
        ("o2", 1, "p3", "s1", at("01-10"), 40, 8),
        ("o2", 2, "p2", "s2", at("01-10"), 60, 12),
        ("o3", 1, "p9", "s2", at("02-05"), 30, 5),
        ("o5", 1, "p1", "s1", at("04-05"), 100, 10),
    ],
    "order_payments": [
        ("o1", 1, 3, 200),
        ("o1", 3, 1, 75),
        ("o2", 1, 10, 120),
        ("o3", 1, 1, 35),
        ("o5", 1, 2, 110),
    ],
    "order_reviews": [
        {"order_id": order_id, "review_score": score}
        for order_id, score in [("o1", 2), ("o1", 5), ("o2", 1), ("o4", 4), ("o5", 3)]
    ],
    "customers": [("c1", "SP"), ("c2", "RJ"), ("c3", "SP")],
    "sellers": [("s1", "SP"), ("s2", "MG")],
    "products": [("p1", "brinquedos", 200), ("p2", "audio", None), ("p3", None, None)],
    "category_translation": [("brinquedos", "toys"), ("audio", "audio")],
}

_EDGE_CASE_ROWS = {
    "market_orders": [
        # Approved during New York's DST gap (skipped hour) and delivered during its DST overlap (repeated hour).
        order(
            "d1",
            "c5",
            "delivered",
            "03-11 02:10",
            "03-11 02:30",
            "11-04 01:30",
            "11-04",
        ),
        order("d2", None, "delivered", None, "05-02", "05-01", "05-09"),
        order(
            "d3", "c6", "delivered", "05-01", "05-01", "05-09 00:00:00.000001", "05-09"
        ),
        order("d4", "c7", "delivered", "01-06", "01-06 12:00", "01-20", "01-13"),
        order("", "c5", "delivered", "06-01", "06-02", "06-04", "06-11"),
        order("dé'\\📦", "c2", "delivered", "07-01", "07-02", "07-30", "07-11"),
        order("x1", "c1", "Delivered", "05-01", "05-01", "05-03", "05-09"),
        order("x2", "c1", "delivered ", "05-01", "05-01", "05-03", "05-09"),
        order("x3", "c1", "delivered", "05-01", "05-01", "05-03", None),
        order("x4", "c1", None, None, None, None, None),
        order("u1", "c9", "invoiced", None, "08-01 23:59", None, None),
        order("u2", "c5", "processing", "08-01", "08-02", None, "08-03"),
    ],
    "order_items": [
        ("d1", 1, "p4", None, None, nan, None),
        ("d1", 2, "p5", "s3", at("03-01"), 10, nan),
        ("d1", 2, "p5", "s1", at("03-20"), 12, 1),
        ("d1", 2, "p5", "s1", at("03-20"), 12, 1),
        ("d2", 1, None, "s1", None, None, None),
        ("d3", 1, "p6", None, None, 0, 0),
        ("d4", 1, "p7", "s1", at("01-09"), 25, 2),
        ("d4", 2, "p6", "s9", at("01-09"), 25, 2),
        ("", 1, "p7", "s3", at("06-03"), 5, 1),
        ("dé'\\📦", 1, "p8", "s4", at("07-05"), 70, 9),
        ("x1", 1, "p1", "s1", None, 999, 99),
        ("u1", 1, "p4", "s8", None, 15, 3),
        ("u2", 1, "p2", None, None, nan, 3),
        ("nowhere", 1, "p1", "s1", None, 999, 99),
    ],
    "order_payments": [
        ("d1", None, None, nan),
        ("d2", 2, 0, 0),
        ("d4", 1, 24, 54),
        ("d4", 1, 24, 54),
        ("nowhere", 1, 7, 9),
    ],
    "order_reviews": [
        {"order_id": order_id, "review_score": score}
        for order_id, score in [
            ("d1", None),
            ("d3", 2),
            ("d3", 2),
            ("d4", 9),
            ("", 0),
            ("nowhere", 1),
        ]
    ],
    "customers": [("c5", "sp"), ("c6", None), ("c7", "SP ")],
    "sellers": [("s3", "sp"), ("s4", None)],
    "products": [
        ("p4", "jogos", inf),
        ("p5", "BRINQUEDOS", nan),
        ("p6", "sem_nome", 0),
        ("p7", "luzes", 50),
        ("p8", "doces", 75),
    ],
    "category_translation": [
        ("jogos", "toys"),
        ("sem_nome", None),
        ("luzes", "Zebra"),
        ("doces", "éclair"),
    ],
}

EDGE_CASE_TABLES = {
    name: rows + _EDGE_CASE_ROWS[name] for name, rows in BASE_TABLES.items()
}
