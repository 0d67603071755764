"""Generate small tables of dirty test data. All values, including the malformed text, are synthetic.

Values are drawn from small domains so that ties, nulls, zeros and boundary values are common. Each table is skewed,
with one hot key holding about a third of the rows, contains many duplicates, and is in random order.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tallyhouse.web.reports import BEST_SELLER

ACCENTED = ["caf\N{LATIN SMALL LETTER E WITH ACUTE}", "cafe\N{COMBINING ACUTE ACCENT}"]
EDGE_CASE_STRINGS = [
    "a",
    "A",
    "a ",
    "",
    *ACCENTED,
    "\N{FULLWIDTH TILDE}",
    "\U0001f6b2",
    'x, "y"\\',
    None,
]
AMOUNTS = [
    Decimal(text) for text in ("0", "-4.5", "1.0001", "10", "19.99", "250.1234")
] + [None]
COUNTERS = ("visits", "pageviews", "transactions", "bounces")
SECONDS_PER_DAY = 86_400


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lookups = _generate_sales_lookups(rng)
    facts = {
        **_generate_sales_facts(rng),
        "sessions": _generate_sessions(rng),
        **_generate_epidemic_tables(rng),
    }
    for rows in facts.values():
        rows += rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 12
        rng.shuffle(rows)
    return {**lookups, **facts}


def _random_skewed_key(rng: random.Random, num_keys: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(1, num_keys)


def _random_timestamp(rng: random.Random) -> datetime:
    year = rng.choice([2011, 2011, 2013, 2014, 2014])
    if rng.random() < 0.1:
        return datetime(year + rng.randint(0, 1), 1, 1) - timedelta(
            microseconds=rng.randint(0, 1)
        )
    return datetime(
        year,
        rng.choice([1, 2, 3, 6, 10, 11, 12]),
        rng.choice([1, 16, 28]),
        rng.choice([0, 23]),
    )


def _generate_sales_lookups(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    raw_ids = [
        "1",
        "2",
        "2.0",
        "02",
        " 3 ",
        "3",
        "4",
        "5",
        "6",
        "2.5",
        "n/a",
        "",
        "99",
        "9" * 25,
        None,
    ]
    offer_types = [
        "Seasonal Discount",
        "Late Seasonal Discount!",
        "seasonal discount",
        "Seasonal Discount",
        None,
        "Bulk",
    ]
    return {
        "subcategory": [
            {
                "productsubcategoryid": key,
                "name": choice(EDGE_CASE_STRINGS),
                "productcategoryid": choice([1, 2, None]),
            }
            for key in range(1, 8)
        ],
        "product": [
            {
                "productid": key,
                "name": choice(EDGE_CASE_STRINGS),
                "productsubcategoryid": choice(raw_ids),
            }
            for key in range(1, 28)
        ],
        "special_offer": [
            {
                "specialofferid": key,
                "type": offer_types[key % len(offer_types)],
                "discountpct": choice(
                    [Decimal("0"), Decimal("0.1333"), Decimal("0.5"), None]
                ),
                "startdate": choice(
                    [None, _random_timestamp(rng), _random_timestamp(rng)]
                ),
                "enddate": choice(
                    [None, _random_timestamp(rng), _random_timestamp(rng)]
                ),
            }
            for key in range(10)
        ],
        "order_header": [
            {
                "salesorderid": key * 3_000,
                "customerid": (
                    None if rng.random() < 0.15 else _random_skewed_key(rng, 25)
                ),
                "territoryid": choice([1, 2, 3, 4, 5, None]),
                "status": choice([5, 5, 5, 5, 1, None]),
                "modifieddate": _random_timestamp(rng),
                "orderdate": _random_timestamp(rng),
                "subtotal": choice(AMOUNTS),
            }
            for key in range(-5, 95)
        ],
    }


def _generate_sales_facts(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    revisions = {
        (_random_skewed_key(rng, 40) * 5_000, rng.randint(0, 200)) for _ in range(120)
    }
    return {
        "order_detail": [
            {
                "salesorderdetailid": key,
                "salesorderid": _random_skewed_key(rng, 100) * 3_000,
                "productid": _random_skewed_key(rng, 30),
                "specialofferid": choice([0, 0, 1, 2, 3, 4, 5, 77, None]),
                "orderqty": choice([-2, 0, 1, 1, 2, 7]),
                "unitprice": choice(AMOUNTS),
                "linetotal": choice(AMOUNTS),
                "modifieddate": _random_timestamp(rng),
            }
            for key in range(800)
        ],
        "work_order": [
            {
                "workorderid": key,
                "productid": _random_skewed_key(rng, 34),
                "stockedqty": choice([None, -1, 0, 3, 8, 20]),
                "modifieddate": _random_timestamp(rng),
            }
            for key in range(150)
        ],
        "purchase_order": [
            {
                "purchaseorderid": order_id,
                "revisionnumber": revision,
                "vendorid": choice([1, 2, 3, 4, 100_000, None]),
                "status": choice([1, 1, 2, None]),
                "totaldue": choice([*AMOUNTS, None, None]),
                "modifieddate": _random_timestamp(rng),
            }
            for order_id, revision in sorted(revisions)
        ],
    }


def _generate_sessions(rng: random.Random) -> list[dict]:
    choice = rng.choice

    def maybe_null(value: object) -> object:
        return value if rng.random() < 0.92 else None

    def generate_item() -> dict:
        return {
            "productsku": choice(["s1", "s1", "S1", "s2", "", None]),
            "v2productname": choice([BEST_SELLER, BEST_SELLER, *EDGE_CASE_STRINGS]),
            "productquantity": choice([None, -3, 0, 1, 2]),
            "productrevenue": choice([None] * 14 + [0, 1, -500_000, 19_990_000]),
            "productprice": choice([None, 0, 2_500_000]),
        }

    def generate_hit() -> dict:
        return {
            "time": maybe_null(choice([0, 0, 999, 1_800_000, 1_800_001, 3_600_001])),
            "type": choice(["PAGE", "PAGE", "page", "EVENT", None]),
            "page": maybe_null(
                {
                    "pagepath": choice(
                        ["/", "/a", "/a/", "/a?b=1?c", "?x", "", "/A\n", None]
                    )
                }
            ),
            "ecommerceaction": maybe_null(
                {"action_type": choice(["0", "2", "2", "3", "3", "6", "6", " 2", None])}
            ),
            "product": maybe_null([generate_item() for _ in range(rng.randint(0, 3))]),
        }

    base_ts = int(datetime(2016, 12, 31, 23, 30, tzinfo=timezone.utc).timestamp())
    day_offsets = [0, 1, 7, 8, 30, 37, 60, 90, 151, 152, 158, 181, 182, 189, 211, 212]
    session_keys = {
        (
            _random_skewed_key(rng, 60),
            base_ts
            + choice(day_offsets) * SECONDS_PER_DAY
            + choice([0, 0, 1, 1_800, 1_801, 7_200]),
        )
        for _ in range(330)
    }
    return [
        {
            "fullvisitorid": {2: "", 3: "1", 4: "9" * 21}.get(
                visitor_id, f"{visitor_id:03d}"
            ),
            "visitstarttime": start_ts,
            "visitnumber": choice([None, -1, 1, 2, 500]),
            "date": datetime.fromtimestamp(
                start_ts - choice([0, 0, 3_600]), timezone.utc
            ).strftime("%Y%m%d"),
            "trafficsource": maybe_null(
                {
                    "source": choice(["(direct)"] * 6 + ["won", *EDGE_CASE_STRINGS]),
                    "medium": choice(EDGE_CASE_STRINGS),
                }
            ),
            "device": maybe_null({"devicecategory": choice(EDGE_CASE_STRINGS)}),
            "totals": maybe_null({name: choice([None, 0, 1, 2]) for name in COUNTERS}),
            "hits": maybe_null([generate_hit() for _ in range(rng.randint(0, 7))]),
            "exportedat": datetime(1970, 1, 1)
            + timedelta(
                seconds=start_ts + choice([0, 1, 2, 40]) * SECONDS_PER_DAY,
                microseconds=7,
            ),
        }
        for visitor_id, start_ts in sorted(session_keys)
    ]


def _generate_epidemic_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    locations = [
        "Upper States",
        "Estates",
        "Côte d'Or, East",
        ' "Isle" ',
        "",
        "two\r\nlines\\",
        "World",
        "Flatland",
    ]

    def generate_reports(location: str) -> list[dict]:
        day_offsets = range(rng.randint(0, 9), 100)
        days = [
            date(2021, 2, 10) + timedelta(offset)
            for offset in day_offsets
            if rng.random() < 0.93
        ]
        return [
            {
                "location": location,
                "date": day,
                "reportedat": datetime(2021, 6, 1)
                + timedelta(hours=hour, microseconds=1),
            }
            for day in days
            for hour in rng.sample(
                range(500), 4 if location == locations[0] else choice([1, 1, 1, 2])
            )
        ]

    cases = [
        {
            **report,
            "continent": (
                None
                if location == "World"
                else choice(["North"] * 9 + ["South", "", None])
            ),
            "population": choice([10_000] * 30 + [20_000, 0, -1, None]),
            "total_cases": choice([None, 0, 5, 10, 16_000]),
            "new_cases": (
                3
                if location == "Flatland"
                else choice([None, -5, 0, 1, 2, 5, 5, 5, 10])
            ),
            "total_deaths": choice([None, 0, 1, 4]),
            "new_deaths": choice([0, 1, 2, 7] * 3 + [-1, None]),
        }
        for location in locations
        for report in generate_reports(location)
    ]
    vaccinations = [
        {**report, "new_vaccinations": choice([None, None, -150, 0, 100, 500, 1_000])}
        for location in [*locations[:-1], "FLATLAND"]
        for report in generate_reports(location)
    ]
    return {"cases": cases, "vaccinations": vaccinations}
