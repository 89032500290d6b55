"""A small synthetic shop dataset for testing edge cases.

Each column is sampled from a pool of edge-case values, and one hot key covers about a third of each large table.
"""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

INT_MAX = 2**31 - 1

CATEGORIES = [
    "Gaming",
    "Gaming",
    "Gaming",
    "gaming",
    " Gaming",
    "Gamng",
    "Electrónicos",
    "Electro\u0301nicos",
]
CATEGORIES += [
    "Accesorios",
    "Accesorios",
    "Baño/Spa 50%",
    "",
    None,
    "c" * 51,
    "\uffff",
    "📦",
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        "0.00 -5.00 1.01 1.02 9.99 10.00 10.00 10.01 12.50 999.99 1000.00 99999999.99".split(),
    ),
]
STOCKS = [None, -INT_MAX - 1, -20, 0, 1, 5, 49, 50, 51, INT_MAX]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 5, 1),
    datetime(2024, 6, 14, 23, 59, 59, 999999),
    datetime(2024, 6, 15),
    # This local time falls in a DST gap in America/Santiago.
    datetime(2024, 9, 8, 0, 30),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 0, 1),
    datetime(2025, 4, 2, 12),
    datetime(2025, 6, 15),
    datetime(2031, 1, 1),
]
NAMES = [
    "Ana Soto",
    "ana  SOTO",
    "Soto, Ana",
    "Ana Sota",
    "Ana María Soto",
    "Ana Mari\u0301a Soto",
    "Ana Maria Soto",
]
NAMES += [
    "Mayorista D'Urvelo",
    "???",
    "",
    "a",
    "a b",
    "𠀀𠀁 𠀂",
    "📦" * 100,
    "ñ" * 101,
    'dos\n"líneas" ',
]
EMAILS = ["a@x.test"] * 5 + [
    "A@X.TEST",
    " a@x.test",
    "b@x.test",
    "Ñ@x.test",
    "ñ@x.test ",
    "",
    " ",
    None,
    "e" * 101,
]

# Deliberately malformed or edge-case JSON, written as literals because json.dumps would normalize it.
BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"x"',
        "[]",
        '[{"categoria": "Gaming"}]',
        "{}",
        " { \n} ",
        "{}{}",
        "{} x",
        "{}]",
    ),
    *(
        '{"categoria": "Gaming"},{}',
        '{"categoria": "Gaming",}',
        "{'categoria': 'Gaming'}",
        '{categoria: "Gaming"}',
    ),
    *(
        '{"categoria": "a\tb"}',
        '{"categoria": "Gaming", "x": NaN}',
        '{"categoria": "Gaming"} // note',
        '{"": 0}',
    ),
    *(
        '{"Categoria": "Gaming"}',
        '{"a": {"categoria": "Gaming"}}',
        '{"stock": null}',
        '{"categori\\u0061": "Gaming"}',
    ),
    *(
        '{"categoria": "Gaming", "categoria": "Accesorios"}',
        '{"categoria": {"a": 1, "a": 2}}',
    ),
    *(
        f'{{"categoria": {category}}}'
        for category in ("null", "7", '["Gaming"]', '"Electr\\u00f3nicos"', '""')
    ),
    *(
        f'{{"categoria": "Accesorios", "stock": {stock}}}'
        for stock in (
            *(
                "5",
                "-20",
                "80",
                "12.35",
                "12.37",
                "2e1",
                "-1e30",
                "1" + "0" * 40,
                "true",
                "false",
                "null",
                '"5"',
            ),
            *(
                "[5]",
                '{"a": 1, "a": 2}',
                "05",
                "+5",
                ".5",
                "5.",
                "Infinity",
                'null, "stock": 1',
                '1, "stock": null',
            ),
        )
    ),
]
PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "{}",
    "[null]",
    "[1]",
    "[[]]",
    "[{}]",
    '[{"name": "x"}',
    '[{"name": "x"}] x',
]
PAYLOADS += [
    '{"name": "x"}',
    '[{"name": "x"}, "y"]',
    '[{"name": "x"},]',
    "[{'name': 'x'}]",
    '[{"name": "x"}]]',
]
JSON_VALUES = [
    "null",
    "true",
    '""',
    '"7"',
    "[]",
    "{}",
    "0",
    "-0",
    "7",
    "7.0",
    "7e0",
    "1.005",
    "-1.005",
    "1e400",
]
JSON_VALUES += [
    "99999999.994",
    "99999999.995",
    *map(str, (INT_MAX, INT_MAX + 1, 2**63 - 1, 2**63)),
]
JSON_VALUES += [json.dumps("📦" * n) for n in (20, 21, 50, 51, 100, 101, 200, 201)]
VALID_OBJECTS = {
    "categories": {"name": "Nueva", "description": "d", "active": False},
    "products": {
        "name": "Nuevo",
        "category": "Gaming",
        "price": 1.5,
        "stock": 2,
        "description": "d",
    },
    "shop_customers": {
        "name": "Nuevo",
        "email": "n@x.test",
        "phone": "1",
        "address": "a",
        "active": False,
    },
    "street_nodes": {
        "id": 900,
        "lat": 1.5,
        "lon": 2,
        "kind": "depot",
        "name": "n",
        "district": "d",
    },
    "street_edges": dict(
        src=1, dst=7, distance_m=1, max_speed=3, street="s", road_type="r", minutes=1
    ),
}

RAW_QUANTITIES = [
    None,
    "",
    " ",
    " +3 ",
    "-0",
    "007",
    "1.0",
    "1e1",
    "3\n",
    "\t3",
    "٣",
    *map(str, (INT_MAX, 2**31)),
]
RAW_AMOUNTS = [
    None,
    "",
    ".5",
    "5.",
    "1,5",
    "1e2",
    "NaN",
    " -1.005 ",
    "99999999.994999",
    "-99999999.995",
    "9" * 60,
]
RAW_AMOUNTS += [
    "0." + "0" * 60 + "1",
    "0" * 60 + "1.00499999999999999999999999999999999999999",
]
RAW_TIMES = [
    None,
    "",
    " DEFAULT ",
    "default",
    "2024-02-29 23:59:59",
    "2025-02-29 00:00:00",
    "2025-01-01 24:00:00",
]
RAW_TIMES += [
    "2025-01-01 00:00:60",
    "2025-01-01T00:00:00",
    "2025-01-01",
    "0000-01-01 00:00:00",
    "2025-1-1 0:00:00",
]
RAW_TIMES += ["1582-10-10 00:00:00", "2024-09-08 00:30:00"]


def tables(seed=0):
    rng = random.Random(seed)
    choice = rng.choice
    random_time = lambda: rng.choice(TIMES[1:])
    product_ids = [-1, 0, *range(1, 58), 2**40]

    def random_product_id():
        return choice([1, choice(product_ids), choice([None, 999, *product_ids[:12]])])

    sales = [
        (
            id,
            random_product_id(),
            choice([-2, 0, 1, 1, 1, 3, INT_MAX]),
            *map(choice, (AMOUNTS, AMOUNTS, TIMES, NAMES, EMAILS)),
        )
        for id in range(1, 600)
    ]
    changed_columns = [
        None,
        [],
        ["price"],
        ["price"],
        ["Price", None],
        ["stock", "name"],
        ["category", "price", "stock"],
    ]
    updates = [
        (
            id,
            random_product_id(),
            random_time(),
            *map(choice, (changed_columns, CATEGORIES, AMOUNTS, STOCKS)),
        )
        for id in range(200)
    ]
    nodes, edges = _make_street_map(rng)
    return {
        "categories": [
            (id, name, choice([None, "d"]), choice([None, True, False]))
            for id, name in enumerate(
                [
                    "Gaming",
                    "GAMING!",
                    "Electrónicos",
                    "Accesorios",
                    "Hogar",
                    "-",
                    "h" * 51,
                ],
                3,
            )
        ],
        "products": [
            (
                id,
                *map(
                    choice,
                    (
                        NAMES,
                        CATEGORIES,
                        AMOUNTS,
                        STOCKS,
                        [None, "", "a\\b\r\n\u2028", "larga " * 6000],
                    ),
                ),
            )
            + (choice(TIMES), choice(TIMES))
            for id in product_ids
        ]
        + [(500, "Sin datos", "Sin datos")],
        "shop_customers": [
            (
                id,
                *map(
                    choice,
                    (
                        NAMES,
                        EMAILS,
                        [None, "1 ", "9" * 21],
                        [None, "O'Hara\n1"],
                        TIMES,
                        [None, True, False],
                    ),
                ),
            )
            for id in range(5, 45)
        ],
        "shop_sales": sales
        + [(1000 + id, *choice(sales[:5])[1:]) for id in range(20)]
        + [(2000, 500, 1)],
        "street_nodes": nodes,
        "street_edges": edges,
        "insert_batches": _add_duplicates(
            [(id, random_time(), *batch) for id, batch in enumerate(_make_batches())],
            rng,
        ),
        "sale_inserts": _add_duplicates(
            [
                (id, random_time(), *values)
                for id, values in enumerate(_make_sale_inserts())
            ],
            rng,
        ),
        "product_updates": _add_duplicates(updates, rng),
        "price_requests": [
            (id, random_time() + timedelta(minutes=id % 2 * 30), body)
            for id, body in enumerate(BODIES)
        ],
        "product_vectors": list(
            zip([*product_ids, *range(100, 200)], _make_vectors(rng, 90))
        ),
        "product_searches": [
            (
                id,
                choice([None, "soto", *NAMES]),
                choice([None, None, "Nada", *CATEGORIES[:8]]),
                vector,
            )
            for id, vector in enumerate(_make_vectors(rng, 24))
        ],
    }


def _add_duplicates(rows, rng):
    rows = rows + rng.sample(rows, 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_batches():
    for target, valid in VALID_OBJECTS.items():
        conflicting = {**valid, "name": "Gaming", "email": "a@x.test", "id": 1}
        yield target, json.dumps(
            [
                valid,
                conflicting,
                {**valid, "id": 901, "created_at": 1, "extra": []},
                valid,
            ]
        )
        yield from ((target, payload) for payload in PAYLOADS)
        for key_index, key in enumerate(valid):
            for value_index, value in enumerate([None, *JSON_VALUES]):
                unique_id = 1000 + 100 * key_index + value_index
                record = {
                    **valid,
                    "name": f"n{unique_id}",
                    "email": f"{unique_id}@x.test",
                    "id": unique_id,
                }
                if value is None:
                    yield target, json.dumps(
                        [{name: record[name] for name in record if name != key}]
                    )
                else:
                    yield target, f'[{json.dumps(record)[:-1]}, "{key}": {value}}}]'
    yield from (
        (target, '[{"name": "x"}]') for target in (None, "Products", "shop_sales")
    )


def _make_sale_inserts():
    valid = (1, "2", "1.50", "3", "2025-06-01 10:00:00", "Ana Soto", "a@x.test")
    pools = (
        [1, None, 999],
        RAW_QUANTITIES,
        RAW_AMOUNTS,
        RAW_AMOUNTS,
        RAW_TIMES,
        NAMES,
        EMAILS,
    )
    for index, pool in enumerate(pools):
        yield from ((*valid[:index], value, *valid[index + 1 :]) for value in pool)
    yield 999, None, "x", "9" * 9, "x", " " * 101, None


def _make_street_map(rng):
    kinds = [
        None,
        "intersection",
        "intersection",
        "intersection",
        "Depot",
        "depot",
        "hub",
    ]
    coordinates = [
        (-33.4 + rng.randrange(200) / 1e4, -70.6 + rng.randrange(200) / 1e4)
        for _ in range(40)
    ]
    coordinates += [
        (0.001, 179.9995),
        (0.0, -179.9995),
        (89.9999, 10.0),
        (89.9998, -160.0),
        (33.4, 109.4),
    ]
    coordinates += [(91.0, 0.0), (0.0, 181.0), (math.nan, 0.0), (0.0, math.inf)]
    nodes = [
        (id, *lat_lon, rng.choice(kinds), rng.choice([None] * 9 + ["n" * 201]), "d")
        for id, lat_lon in enumerate(coordinates + coordinates[::-1])
    ]
    endpoints = [None, 999, *range(0, len(nodes), 2)]
    weights = [
        None,
        -1.0,
        math.nan,
        math.inf,
        0.0,
        0.0,
        0.1,
        0.2,
        0.3,
        0.3,
        2.5,
        5.0,
        10.0,
    ]
    edges = [
        (
            id,
            rng.choice([2, *rng.sample(endpoints, 2)]),
            *map(rng.choice, (endpoints, weights, [None, -1, 0, 30])),
        )
        + (rng.choice([None, "s", "s" * 201]), "street", rng.choice(weights))
        for id in range(170)
    ]
    return nodes, [*edges, (200, 3, 3), (201, 5, 999)]


def _make_vectors(rng, n):
    base_vector = [1.0, -0.5] * 16
    invalid = [None, [], base_vector[:31], [*base_vector, 1.0], [0.0] * 32]
    invalid += [
        [*base_vector[:31], value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    vectors = (
        invalid
        + [base_vector] * (n // 3)
        + [[value * scale for value in base_vector] for scale in (2.0**100, 2.0**-100)]
    )
    vectors += [
        [rng.randrange(-256, 257) / 256 for _ in range(32)]
        for _ in range(n - len(vectors))
    ]
    rng.shuffle(vectors)
    return vectors
