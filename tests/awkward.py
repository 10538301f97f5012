"""Small synthetic tables with a high rate of edge cases and invalid values.

Keys are drawn from narrow ranges to force collisions, and the first value of each list accounts
for over a third of the rows, so that every table has a hot key.
"""

import random
from datetime import date, datetime, timedelta

DAYS = [date(2024, 6, 29), date(2024, 6, 30), date(2024, 1, 14), date(2023, 12, 31)]
WEIGHTS = [15, 0.01, 5, 16, 20, 35, 49.99, 50, 80, 100, 0, -7.25, 999999.99, -1000000]
COLLECTORS = [1, -2, 0, 2, 3, 4, 5, 6, 99]
CLIENTS = [3, 3, 3, None, 0, -1, 32768, 32769, 2**40]
COLLECTIONS = [7, *range(-6, 70)]
# Intentional spelling, whitespace and Unicode variants.
CITIES = ["Ashby", "ashby", "Ashby ", "Café", "Café", ""]
TERMS = [
    "PLASTIC",
    "PAPER",
    "GLASS",
    "METAL",
    "PLASTICS",
    "PLASTIC_1",
    "PLASTIC ",
    "plastic",
    "",
]
EDGE_CASE_STRINGS = ["\U0001f5d1" * 21, "～" * 20 + "   ", "PLASTIC\n", "x" * 51]
STATEMENTS = [
    "UPDATE collection_a SET",
    "--\nUPDATE collection\na",
    "update collection_a",
    None,
]
# Timestamps derived from this span the daylight saving transition in much of Europe.
CAPTURED_AT = datetime(2024, 3, 31, 3, 30)


class _RandomDataGenerator(random.Random):
    def skewed(self, choices):
        return choices[0] if self.random() < 0.35 else self.choice(choices)

    def maybe(self, choices):
        return None if self.random() < 0.08 else self.skewed(choices)

    def redelivered(self, rows):
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 8) + [rows[3]] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return (
        _generate_central_tables(rng)
        | _generate_node_tables(rng)
        | _generate_graph_tables(rng)
        | _generate_session_tables(rng)
        | _generate_ledger_tables(rng)
    )


def _generate_central_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    prices = [
        10.005,
        2.675,
        -0.005,
        99999999.994,
        99999999.995,
        float("nan"),
        float("inf"),
        None,
    ]
    return {
        "collector": [
            {
                "collector_id": key,
                "full_name": rng.choice(["Ada", "Bo"]),
                "area_zone": rng.choice(["North", "north"]),
                "vehicle_no": f"V{key % 6}",
                "vehicle_capacity": capacity,
                "parent_id": parent_id,
            }
            for key, capacity, parent_id in zip(
                COLLECTORS,
                [400, 100, None, 0, -5, 100, 50, 1e6],
                [None, 1, -2, 3, 2, 4, 77, 0],
            )
        ],
        "client": [
            {"client_id": key, "city": rng.skewed(CITIES), "category": rng.choice("RC")}
            for key in range(12)
        ],
        "waste_type": [
            {
                "type_id": key,
                "type_name": name,
                "recyclable": key != 2,
                "unit_cost": cost,
            }
            for key, (name, cost) in enumerate(zip("aabcd", [0.5, 1.25, 0, -0.5, 3]))
        ],
        "processing_plant": [
            {"plant_id": key, "capacity": capacity}
            for key, capacity in enumerate([500, 100, 0, -1, 99999999.99, 15, 10])
        ],
        "waste_collection": [
            {
                "collection_id": key,
                "collector_id": rng.skewed(COLLECTORS[:6] + [99]),
                "client_id": rng.skewed(range(2, 13)),
                "type_id": rng.skewed([0, 1, 2, 3, 9]),
                "date_collected": rng.skewed(DAYS),
                "weight": rng.skewed(WEIGHTS[:-2]),
            }
            for key in range(-4, 40)
        ],
        "disposal": [
            {
                "disposal_id": key,
                "collection_id": rng.skewed(COLLECTIONS[:50]),
                "plant_id": rng.skewed([0, 1, 2, 3, 4, 5, 9]),
                "date_processed": rng.choice(DAYS),
                "output_material": rng.skewed(CITIES + EDGE_CASE_STRINGS),
                "status": rng.skewed(
                    ["Completed", "Pending", "Processing", "Failed", "failed"]
                ),
            }
            for key in range(120)
        ],
        "collection_change": rng.redelivered(
            [
                {
                    "change_id": key * 3 - 20,
                    "op": rng.skewed(
                        ["INSERT", "UPDATE", "UPDATE", "DELETE", "INSERT", "insert"]
                    ),
                    "collection_id": rng.maybe(COLLECTIONS + list(range(70, 140))),
                    "collector_id": rng.maybe(COLLECTORS),
                    "client_id": rng.maybe(range(13)),
                    "type_id": rng.maybe([0, 1, 2, 3, 4, 9]),
                    "date_collected": rng.maybe(DAYS),
                    "weight": rng.maybe(WEIGHTS),
                }
                for key in range(400)
            ]
        ),
        "orders": [
            {
                "o_orderkey": key - 3,
                "o_custkey": rng.maybe([5, -1, 2**40]),
                "o_orderstatus": rng.maybe(["O", "o", "F"]),
                "o_totalprice": price,
            }
            for key, price in enumerate(prices * 3)
        ],
    }


def _generate_node_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    return {
        "collection_fragment": [
            {
                "arrival_no": key * 2,
                "node": rng.choice("AAABBBa"),
                "collection_id": rng.maybe(COLLECTIONS + list(range(70, 140))),
                "client_id": CLIENTS[key % len(CLIENTS)],
                "collector_id": rng.maybe(COLLECTORS),
                "collection_date": rng.maybe(DAYS),
                "weight_kg": rng.maybe(WEIGHTS),
                "waste_type": rng.maybe(TERMS + EDGE_CASE_STRINGS),
                "status": rng.maybe(
                    ["SCHEDULED", "COMPLETED", "PENDING", "SCHEDULED ", "y" * 16]
                ),
            }
            for key in range(200)
        ],
        "disposal_log": rng.redelivered(
            [
                {
                    "log_id": key * 5,
                    "statement_id": rng.skewed([20, *range(-3, 60)]),
                    "op": rng.skewed(
                        ["INSERT", "UPDATE", "DELETE", "INSERT", "delete"]
                    ),
                    "changed_at": CAPTURED_AT - timedelta(seconds=key * 30.5),
                    "audited": rng.random() < 0.7,
                    "disposal_id": rng.maybe(range(80)),
                    "collection_id": rng.maybe(COLLECTIONS),
                    "disposal_date": rng.maybe(DAYS),
                    "disposal_method": rng.maybe(
                        ["COMPOST", "LANDFILL", "compost", *EDGE_CASE_STRINGS]
                    ),
                    "facility": rng.maybe(["Yard", "", *EDGE_CASE_STRINGS]),
                }
                for key in range(150)
            ]
        ),
    }


def _generate_graph_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    names = TERMS + [f"group {number}" for number in range(14)]
    edges = [(rng.maybe(names), rng.choice([None, *names])) for _ in range(36)]
    edges += [
        (None, "PLASTIC"),
        (None, "PLASTIC"),
        ("GLASS", "GLASS"),
        ("p", "q"),
        ("q", "p"),
    ]
    facts = [(rng.choice([None, *names]), rng.maybe(names)) for _ in range(36)] + edges[
        -3:
    ]
    return {
        "category_hier": [
            {"parent_id": parent, "child_id": child} for parent, child in edges
        ],
        "material_triple": [
            {"s": s, "p": rng.maybe(["isA"] * 6 + ["isa"]), "o": o}
            for s, o in facts + facts[:5]
        ],
    }


def _generate_session_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_lock():
        return {
            "locktype": rng.maybe(["relation"]),
            "relation_name": rng.skewed([None, "local_transactions", "collection_a"]),
            "transactionid": rng.skewed([None, 1, 2]),
            "is_granted": rng.maybe([True, False, False]),
        }

    return {
        "session_snapshot": [
            {
                "snapshot_id": snapshot_id,
                "pid": pid,
                "captured_at": CAPTURED_AT,
                "usename": rng.maybe(["ada", "bo"]),
                "session_state": rng.maybe(
                    ["active", "idle", "idle in transaction", "Idle"]
                ),
                "query_text": rng.choice(STATEMENTS),
                "query_start": rng.maybe(
                    [CAPTURED_AT - timedelta(seconds=rng.uniform(-9, 9000))]
                ),
                "lock_list": rng.maybe(
                    [[rng.maybe([generate_lock()]) for _ in range(rng.randrange(4))]]
                ),
            }
            for snapshot_id in range(30)
            for pid in range(60 if snapshot_id == 0 else rng.randrange(1, 8))
        ]
    }


def _generate_ledger_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_transaction(txn_id):
        amount = rng.maybe([5, 0, -5, 99999999.99])
        return {"txn_id": txn_id, "description": rng.maybe(CITIES), "amount": amount}

    local = [generate_transaction(key) for key in range(-10, 90)] + [
        {"txn_id": 200},
        {"txn_id": 201},
    ]
    remote = [
        rng.choice([row, generate_transaction(row["txn_id"])]) for row in local[15:-2]
    ]
    return {
        "local_ledger": local,
        "remote_ledger": [generate_transaction(300), local[-1], *remote],
    }
