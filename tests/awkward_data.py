"""A small synthetic dataset in which nearly every row is an edge case. Much of it is intentionally malformed."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from freightmart.schemas import FEED_CELLS, INCOMING_TABLES, STANDARD_CELLS, STAR_TABLES
from tests.builders import make_arrow_table

_WAREHOUSES = [
    "North",
    "north",
    "North ",
    "Süd",
    "Süd",
    "📦 Hub",
    "￮ Hub",
    'The "Old", Yard',
]
_CARRIERS = ["Swift", "Slow & Sons, Ltd", "Éclair", "NA"]
_CITIES = [
    "Aton",
    "aton",
    "Beeton, East",
    'Sea "View"',
    "Two\nLines",
    "Back\\slash",
    "📦" * 20,
    " ",
    None,
    "N/A",
]

# Values that the row-level rules can handle, followed by values that fail a strict load.
_VALID_VALUES = {
    "order_id": [None, "NULL", *(f"O{number}" for number in range(400))],
    "customer_id": ["C1"] * 6 + ["C2", "c2", " ", "x" * 20, None, "#N/A N/A"],
    "shipment_date": [
        *(f"2026-07-{day:02}" for day in range(1, 10)),
        *(
            "2025-01-01",
            "2026-12-31 23:59:59",
            "2026-03-08T02:30:00",
            "2026-03-29 02:30:00",
            None,
            "None",
        ),
    ],
    "warehouse": [*_WAREHOUSES, *["North"] * 8, "Nroth", " NORTH ", "Far Away", None],
    "origin_city": _CITIES,
    "destination_city": _CITIES,
    "carrier": [*_CARRIERS, *["Swift"] * 8, "swift", "Eclair", "Newcomer", None],
    "vehicle_type": ["Van", "Bike", None],
    "weight_kg": [
        "0",
        "-0",
        "0.004",
        "-0.004",
        "1.005",
        "007",
        "12.5",
        "3.141592",
        "99999999.994",
        "-1",
        None,
        "nan",
    ],
    "distance_km": [
        "0",
        "0.499999",
        "0.5",
        "10",
        "20",
        "30",
        "100000.4",
        "100000.5",
        "-5",
        "far",
        None,
    ],
    "shipping_cost": [
        "100.27",
        "1000",
        "-100",
        "0",
        "0.125",
        "-0.125",
        "0.004",
        "131",
        "290.005",
        "9259259259",
        None,
    ],
    "status": ["Delivered"] * 4 + ["delivered", "Delivered ", "Lost", None, "null"],
    "currency_code": [None, None, "NA", "INR", "inr", "USD", "eur", "GBP", " ", "é"],
    "exception_flag": [None, "True", "FALSE", "true ", "yes", "n/a"],
    "remarks": [
        None,
        None,
        "",
        "a,b",
        'say "hi"',
        "first\r\nsecond",
        " padded ",
        "x" * 10_000,
    ],
}
_INVALID_VALUES = {
    "customer_id": ["x" * 21],
    "shipment_date": [
        "2024-12-31",
        "2027-01-01",
        "2026-02-30",
        "2026-7-1",
        "2026-07-01 24:00:00",
        "2026-07-01\n",
    ],
    "destination_city": ["📦" * 21],
    "vehicle_type": ["Van" + " " * 18],
    "weight_kg": [
        "99999999.995",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1.1234567",
        "1\n",
        " 1",
        "١",
        "9" * 15,
        "9" * 16,
    ],
    "shipping_cost": [
        "9999999999.994",
        "9999999999.995",
        "-9999999999.995",
        "1,000",
        "Infinity",
        "9" * 15,
    ],
    "currency_code": ["EURO", " USD"],
}


def write_dataset(data_dir: Path, tables: dict[str, list]) -> str:
    """Write a dataset to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in (INCOMING_TABLES | STAR_TABLES).items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(span_days: int = 40) -> date:
        return date(2026, 6, 10) + timedelta(days=rng.randrange(span_days))

    def random_timestamp(span_days: int = 40) -> datetime:
        return datetime.combine(
            random_date(span_days), datetime.min.time()
        ) + timedelta(hours=choice([0, 23]))

    valid_files = [
        "shipments_.csv",
        "shipments_a b+%20[1]'.csv",
        "shipments_b.csv.csv",
        "shipments_c.csv",
    ]
    resent_files = ["shipments_d.csv", "shipments_e.csv"]
    invalid_files = [
        "shipments_f.csv",
        "shipments_g.csv",
        f"shipments_{'h' * 41}.csv",
        "shipments_é.csv",
    ]
    headers = dict.fromkeys(
        [*valid_files, *resent_files, *invalid_files], ",".join(FEED_CELLS)
    )
    headers |= dict.fromkeys(
        ["Shipments_i.csv", "shipments_j.CSV", "_shipments_k.csv"], ",".join(FEED_CELLS)
    )
    headers["shipments_c.csv"] = ",".join(
        ["extra", *reversed(FEED_CELLS), "status", "extra"]
    )
    headers["shipments_l.csv"] = (
        ",".join(FEED_CELLS)
        .replace("carrier", "Carrier")
        .replace(",status", ", status")
    )
    feed = []
    for name in [*headers, "shipments_unlisted.csv", "shipments_unlisted_too.csv"]:
        for line_no in rng.sample(range(-5, 10**6), 120):
            row = {column: choice(values) for column, values in _VALID_VALUES.items()}
            if name in valid_files:
                row["shipment_id"] = f"N{valid_files.index(name)}-{rng.randrange(150)}"
            else:
                row["shipment_id"] = choice(
                    [None, "NA", "y" * 31, *(f"S{number}" for number in range(150))]
                )
                row |= {
                    column: choice(values)
                    for column, values in _INVALID_VALUES.items()
                    if rng.random() < 0.06
                }
            feed.append({"source_file": name, "line_no": line_no, **row})
    headers |= {
        "shipments_0_no_rows.csv": ",".join(STANDARD_CELLS),
        "shipments_1_empty.csv": None,
    }

    processed_files = [
        *resent_files,
        *(f"shipments_old_{number}.csv" for number in range(4)),
    ]
    amounts = [
        None,
        *map(
            Decimal, ["0", "1000", "1000", "12.71", "100.27", "-100", "9999999999.99"]
        ),
    ]
    facts = [
        {
            "shipment_id": f"S{number}",
            "warehouse_key": choice([None, 99, 1, 1, 1, *range(1, 15)]),
            "carrier_key": choice([None, -1, 1, 1, 1, *range(1, 11)]),
            "date_key": choice(
                [
                    None,
                    date(2024, 12, 31),
                    date(2025, 6, 30),
                    date(2027, 1, 1),
                    *[random_date(8)] * 8,
                    random_date(),
                ]
            ),
            "customer_id": choice(["C1"] * 8 + ["c1", "", "NA", "📦", "￮", None]),
            "destination_code": choice(["Aton"] * 6 + ["aton", None]),
            "service_level": choice(["Van", "Bike", None]),
            "weight_kg": choice([None, Decimal(0), Decimal(-1), *[Decimal("2.5")] * 6]),
            "freight_cost_local": choice(amounts),
            "currency_code": choice(["INR"] * 5 + ["USD", "eur", "GBP", "XXX", None]),
            "freight_cost_usd": choice(amounts),
            "exception_flag": rng.random() < 0.3,
            "ship_timestamp": choice([None, random_timestamp()]),
            "source_file": choice(
                [*processed_files, "shipments_c.csv", "shipments_abandoned.csv", None]
            ),
            "load_batch_id": choice([None, "batch"]),
        }
        for number in range(80, 900)
    ]
    fact_counts = {
        name: sum(fact["source_file"] == name for fact in facts)
        for name in processed_files
    }
    audit_rows = [
        (
            run_id,
            choice([None, "elsewhere.csv", *resent_files]),
            choice([None, *[random_timestamp()] * 6]),
            choice([None, 0, 9, 90]),
        )
        + tuple(choice([None, 0, 0, 1, 1, 3, 9]) for _ in range(4))
        for run_id in range(1, 300, 3)
    ]
    for offset, name in enumerate(processed_files[2:4]):
        audit_rows.append(
            (
                300 + offset,
                name,
                None,
                fact_counts[name] + offset,
                fact_counts[name],
                0,
                0,
                0,
            )
        )

    def make_dimension_rows(
        count: int, names: list[str], attributes: list[str]
    ) -> list[tuple]:
        return [
            (
                key,
                f"ID{rng.randrange(4)}",
                choice(names),
                choice(attributes),
                random_date(25),
                choice([None, random_date()]),
                key % 3 > 0,
            )
            for key in range(2, count + 1)
        ] + [(1, "ID0", names[0], attributes[0], date(2025, 1, 1), None, True)]

    def make_master_rows(
        entity: str, attribute: str, names: list[str], attributes: list[str]
    ) -> list[dict]:
        files = [
            f"{entity}_master{suffix}.csv"
            for suffix in ("", "_update", "_update_2", "_old")
        ]
        return [
            {
                "source_file": name,
                "line_no": line_no,
                f"{entity}_id": choice(
                    [None, "z" * 21, *(f"ID{number}" for number in range(7))]
                ),
                f"{entity}_name": choice([*[names[0]] * 8, *names, None]),
                attribute: choice([*attributes * 5, "z" * 21, "z" * 51, "n/a"]),
                "valid_from": choice(
                    [
                        None,
                        "soon",
                        *[str(random_date())] * 6,
                        f"{random_date()} 12:00:00",
                    ]
                ),
                "valid_to": (
                    choice([None, "NA", "open", str(random_date())])
                    if "history" in name
                    else None
                ),
                "is_current": choice([None, "True", "False", "FALSE", "false ", "no"]),
            }
            for name in [*files, f"{entity}_history.csv"]
            for line_no in rng.sample(range(1, 200), 60)
        ]

    def make_raw_row() -> str | None:
        fields = {
            column: choice(_VALID_VALUES[column])
            for column in ("warehouse", "carrier", "status")
            if rng.random() < 0.9
        }
        return choice(
            [
                *[json.dumps(fields)] * 12,
                None,
                "",
                "[]",
                "null",
                '"text"',
                "{}",
                "{} x",
                "{}]",
                "{'a': 'b'}",
            ]
        )

    return {
        "landing_files": [
            (name, header, random_timestamp()) for name, header in headers.items()
        ],
        "shipment_feed": rng.sample(feed, len(feed)),
        "carrier_master": make_master_rows(
            "carrier", "service_tier", [*_CARRIERS, "Newcomer"], ["Gold", "Tin"]
        ),
        "warehouse_master": make_master_rows(
            "warehouse", "region", [*_WAREHOUSES, "Far Away"], ["East", "West"]
        ),
        "exchange_rates": [
            (
                choice(["INR", "inr", "USD", "EUR", "EURO", " US"]),
                choice([None, "Name", "name", "Other"]),
                random_date(30) + timedelta(days=2),
                choice(
                    [
                        None,
                        *map(
                            Decimal,
                            [
                                "0",
                                "-1",
                                "0.000001",
                                "0.8",
                                "83.123456",
                                "999999999999.999999",
                            ],
                        ),
                    ]
                ),
                random_timestamp(2),
            )
            for _ in range(150)
        ],
        "fact_shipment": facts,
        "dim_carrier": make_dimension_rows(10, _CARRIERS, ["Gold", "Tin"]),
        "dim_warehouse": make_dimension_rows(14, _WAREHOUSES, ["East", "West"]),
        "processed_files": [
            *((name, random_timestamp(), count) for name, count in fact_counts.items()),
            ("gone.csv", None, None),
        ],
        "dq_run_summary": audit_rows,
        "shipment_quarantine": [
            (
                choice([None, f"Q{rng.randrange(80)}"]),
                "old",
                make_raw_row(),
                choice([None, *processed_files]),
                choice([None, random_timestamp(2)]),
            )
            for _ in range(300)
        ],
    }
