"""Small input tables for tests. All rows are synthetic, including the corrupted ones."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atrium.sources import schemas

SCHEMAS = {
    "shops": schemas.SHOPS,
    "visits": schemas.VISITS,
    "requests": schemas.REQUESTS,
    "shop_lines": schemas.LINES,
    "visit_lines": schemas.LINES,
    "request_lines": schemas.LINES,
}

_FIVE_READINGS = "b_5|-80|false;b_2|-41|true;b_4|-70|false;b_1|-55|false;b_3|-65|false"

# s_3 and s_4 have the same coordinates, s_4 has no visits, m_2 has one shop and m_9 is an unknown mall.
EXAMPLE_TABLES = {
    "shops": [
        ("s_1", "c_1", 0.0, 0.0, 40.0, "m_1"),
        ("s_2", "c_1", 3.0, 0.0, 50.0, "m_1"),
        ("s_3", "c_2", 0.0, 4.0, 60.0, "m_1"),
        ("s_4", "c_2", 0.0, 4.0, 45.0, "m_1"),
        ("s_10", "c_1", 10.0, 10.0, 55.0, "m_2"),
    ],
    "visits": [
        ("u_1", "s_1", "2017-08-01 09:00", 0.5, 0.0, "b_1|-40|true;b_2|-60|false"),
        ("u_2", "s_1", "2017-08-06 10:10", 0.0, 0.5, "b_2|-50|false;b_1|-50|false"),
        ("u_3", "s_2", "2017-08-17 23:59", 3.0, 0.5, "b_2|-45|true;b_3|-70|true"),
        ("u_4", "s_10", "2017-08-10 02:00", 10.0, 10.0, "b_9|-30|false"),
        (
            "u_1",
            "s_3",
            "2017-08-18 00:00",
            0.0,
            3.5,
            "b_3|-35|false;b_1|-60|false;b_3|-90|false",
        ),
        ("u_5", "s_10", "2017-08-24 23:59", 10.0, 10.5, "b_9|-33|TRUE"),
        ("u_2", "s_2", "2017-08-25 00:00", 2.5, 0.0, _FIVE_READINGS),
        ("u_6", "s_2", "2017-08-31 21:30", 1.0, 0.0, "b_7|-44|true"),
    ],
    "requests": [
        (
            100,
            "u_1",
            "m_1",
            "2017-09-01 12:00",
            0.0,
            4.0,
            "b_3|-38|false;b_8|-77|false",
        ),
        (101, "u_9", "m_2", "2017-09-02 18:20", 10.0, 10.0, "b_9|-31|true"),
        (102, "u_9", "m_9", "2017-09-03 08:00", 50.0, 50.0, "b_6|-50|false"),
    ],
}

EDGE_CASE_TIMES = [
    "0001-01-01 00:00",
    "1582-10-10 12:00",
    "2016-02-29 23:59",
    "2017-03-12 02:30",
    "9999-12-31 23:59",
]
INVALID_TIMES = [
    *(
        None,
        "",
        "0000-01-01 00:00",
        "2017-02-29 10:00",
        "2017-13-01 10:00",
        "2017-08-01 24:00",
    ),
    *("2017-08-01 10:60", "2017-8-1 10:00", "2017-08-01T10:00", "2017-08-01 10:00:00"),
    *("2017-08-01 10:00\n", " 2017-08-01 10:00", "２017-08-01 10:00"),
]
EDGE_CASE_SCANS = [
    *(
        "UK|-1|true",
        "a|-0|;b|0|",
        "a|007|true ;b|999|TRUE",
        " a|-999|true\n",
        "x\ny|-5|true;true|-4|",
    ),
    *("😀|-50|true;～|-50|true", "a|-30|true;b|-40|false;a|-90|false", "a,b|-50|'"),
    ";".join(f"far_{i % 700}|-{30 + i % 61}|false" for i in range(1500)),
]
INVALID_SCANS = [
    *(
        None,
        "",
        ";",
        "a|-40",
        "a|x|true",
        "a|-40|true|x",
        "a|-40|true;",
        ";a|-40|true",
        "|-40|true",
    ),
    *(
        "a|+40|true",
        "a|-1000|true",
        "a|-4.0|true",
        "a| -40|true",
        "a|-４0|true",
        "a||true",
    ),
]
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (float("nan"), 1.0),
    (180.5, 1.0),
    (1.0, -90.5),
    (float("inf"), 1.0),
]


def create_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows with the given Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows with a ``StructType`` or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a directory as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def build_file_lines(
    file_name: str, schema: StructType, records: list[tuple | str]
) -> list[tuple]:
    """Build the numbered lines of a CSV input file, including the header. String records are used verbatim."""

    def format_field(value: object) -> str:
        if value is None:
            return ""
        return f'"{value}"' if "," in str(value) or len(str(value)) % 2 else str(value)

    lines = (
        record if isinstance(record, str) else ",".join(map(format_field, record))
        for record in records
    )
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate([",".join(schema.names), *lines], 1)
    ]


def _generate_edge_case_shops(rng: random.Random) -> list[tuple]:
    # A coarse grid produces distance ties, and the first mall has more shops than the per-shop neighbour limit.
    mall_sizes = {
        "m_big": 236,
        "m_1": 9,
        "": 4,
        "m/é=%, 2": 5,
        "m_lone": 1,
        "m_quiet": 3,
    }
    prices = [None, float("nan"), float("inf"), -3.0, 20.0, 35.5, 80.0]
    shops = []
    for mall_idx, (mall_id, n_shops) in enumerate(mall_sizes.items()):
        for _ in range(n_shops):
            shop_id = f"s_{len(shops)}{rng.choice(['', '', '😀', '～', ', x'])}"
            position = (
                100 + mall_idx + rng.randrange(12) / 4096,
                30 + rng.randrange(12) / 4096,
            )
            shops.append(
                (
                    shop_id,
                    rng.choice(["c_1", "c_10", "c_2", "", None]),
                    *position,
                    rng.choice(prices),
                    mall_id,
                )
            )
    return shops


def _generate_edge_case_report(
    rng: random.Random, shop: tuple, month: str, bssid_prefixes: str = "b"
) -> tuple:
    """Generate a timestamp, position and Wi-Fi scan for a shop, occasionally with an edge-case or invalid value."""
    shop_number = int("".join(filter(str.isdigit, shop[0])))
    timestamp = f"{month}-{rng.choice([1, 9, 17, 18, 24, 25, 30]):02} {rng.choice([0, 10, 11, 23]):02}"
    timestamp += f":{rng.choice([0, 1, 30, 31, 59]):02}"
    position = (
        shop[2] + rng.randrange(-3, 4) / 8192,
        shop[3] + rng.randrange(-3, 4) / 8192,
    )
    bssids = [
        f"{rng.choice(bssid_prefixes)}_{shop_number + rng.randrange(4)}"
        for _ in range(rng.randint(1, 6))
    ]
    bssids += rng.choices(["hotspot", f"lobby_{int(shop[2])}"], k=rng.randrange(2))
    scan = ";".join(
        f"{bssid}|{rng.randrange(-110, -30, 10)}|{rng.choice(['true', 'false', ''])}"
        for bssid in bssids
    )
    match rng.randrange(16):
        case 0:
            timestamp = rng.choice(EDGE_CASE_TIMES + INVALID_TIMES)
        case 1:
            position = rng.choice(
                [*INVALID_POSITIONS, (0.0, 0.0), (180.0, 90.0), (-180.0, -90.0)]
            )
        case 2:
            scan = rng.choice(EDGE_CASE_SCANS[:-1] + INVALID_SCANS)
    return timestamp, *position, scan


def _generate_edge_case_lines(
    table_name: str, schema: StructType, records: list[tuple]
) -> list[tuple]:
    header = ",".join(schema.names)
    sample_line = build_file_lines("", schema, records[:1])[1][2]
    malformed_lines = [
        "",
        header,
        f"{sample_line},",
        sample_line[:9],
        f'x"{sample_line}',
        f" {sample_line}",
        "," * (len(schema) - 1),
    ]
    malformed_lines += [
        ",".join([number] * len(schema))
        for number in ("1e5", "1.", '""', '"7"', "-7", "1" * 19)
    ]
    split_idx = len(records) // 3
    return [
        *build_file_lines(
            f"{table_name}_2.csv", schema, [*records[:split_idx], *malformed_lines]
        ),
        *build_file_lines(f"{table_name}_10.csv", schema, records[split_idx:]),
        *build_file_lines(f"{table_name}_3.csv", schema, records[::5]),
        *build_file_lines(f"{table_name}_only_header.csv", schema, []),
        *build_file_lines(f"{table_name}_no_header.csv", schema, records[:4])[1:],
        *build_file_lines(
            f"{table_name}_swapped.csv", StructType(schema.fields[::-1]), records[:4]
        ),
    ]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate all six input tables with edge cases. About a third of the visits are duplicates of one row."""
    rng = random.Random(seed)
    shops = _generate_edge_case_shops(rng)
    visited_shops = shops[:24] + shops[236:-3]
    users = [None, "", "guest", "guest", "u_1", "u_2", "U_1"]

    def generate_visit() -> tuple:
        shop = rng.choice(visited_shops)
        shop_id = rng.choice([shop[0]] * 30 + [None, "s_nowhere", "s_bad_0"])
        return (
            rng.choice(users),
            shop_id,
            *_generate_edge_case_report(rng, shop, "2017-08"),
        )

    def generate_request(row_id: int) -> tuple:
        shop = rng.choice(shops[:40] + shops[236:])
        mall_id = rng.choice([shop[5]] * 12 + [None, "m_nowhere"])
        return (
            row_id,
            rng.choice(users),
            mall_id,
            *_generate_edge_case_report(rng, shop, "2017-09", "bbn"),
        )

    def generate_shop_update() -> tuple:
        shop = rng.choice(shops[230:])
        other_shop = rng.choice(shops[225:])
        updates = [
            shop,
            (shop[0], *other_shop[1:]),
            (f"new_{shop[0]}", *shop[1:]),
            (*shop[:5], None),
        ]
        return rng.choice([*updates, (*shop[:4], None, shop[5])])

    hot_visit = (
        "guest",
        shops[237][0],
        "2017-08-24 23:59",
        *shops[237][2:4],
        "b_237|-40|true;hotspot|-50|",
    )
    visits = [generate_visit() for _ in range(700)] + [hot_visit] * 350
    visits += [
        (*hot_visit[:2], timestamp, *hot_visit[3:])
        for timestamp in EDGE_CASE_TIMES + INVALID_TIMES
    ]
    visits += [(*hot_visit[:5], scan) for scan in EDGE_CASE_SCANS + INVALID_SCANS]
    requests = [
        generate_request(row_id) for row_id in (*range(-2, 300), 2**40, 2**63 - 1)
    ]
    requests += [
        (500 + i, "u_1", "m_1", *hot_visit[2:5], scan)
        for i, scan in enumerate(EDGE_CASE_SCANS + INVALID_SCANS)
    ]
    rng.shuffle(visits)
    invalid_shops = [
        (f"s_bad_{i}", "c_9", *position, 1.0, "m_nowhere")
        for i, position in enumerate(INVALID_POSITIONS)
    ]
    request_updates = [generate_request(rng.randrange(270, 340)) for _ in range(90)]
    return {
        "shops": [*shops, *invalid_shops, ("s_homeless", "c_9", 1.0, 1.0, 1.0, None)],
        "visits": visits,
        "requests": requests,
        "shop_lines": _generate_edge_case_lines(
            "shops", schemas.SHOPS, [generate_shop_update() for _ in range(45)]
        ),
        "visit_lines": _generate_edge_case_lines(
            "visits",
            schemas.VISITS,
            [hot_visit, *(generate_visit() for _ in range(120))],
        ),
        "request_lines": _generate_edge_case_lines(
            "requests", schemas.REQUESTS, request_updates
        ),
    }
