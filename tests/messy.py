"""Generate small test tables with a wide range of data quality issues and frequent key collisions.

All people, addresses and corrupted values are synthetic.
"""

from datetime import UTC, date, datetime, timedelta
from random import Random

from drawhouse.sources.feeds import FEEDS, Feed
from tests.support import correction, epoch

# Timestamps cluster at boundaries: calendar start, month and year ends, DST and a leap day.
BASE_TIMESTAMPS = [
    "2018-01-01 12:00:00",
    "2018-12-31 23:59:59",
    "2019-02-28 23:45:00",
    "2019-03-10 02:30:00",
    "2019-06-30 23:40:00",
    "2019-12-31 23:50:00",
    "2020-02-29 00:00:00",
]
OFFSETS = [
    0,
    0,
    -1,
    1,
    900,
    1800,
    1801,
    3600,
    3601,
    6 * 86400,
    7 * 86400,
    29 * 86400,
    30 * 86400,
]
DELAYS = [0, 1, 1, 1, 2, 7, 8, 200, -3]

EDGE_CASE_TIMES = [
    "2019-02-30 10:00:00.0000000",
    "2019-03-05 24:00:00",
    "2019-03-05 10:00:60",
    "2019-03-05T10:00:00",
    "2019-3-5 10:00:00.000000",
    "05.03.2019 10:00",
    "2019-03-05 10",
    " 2019-03-05 10:00:00",
    "2019-03-05 10:00:00+02:00",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "1969-12-31 23:59:59.9999999",
    "2041-03-09 23:18:28.4648746",
    "9999-12-01 23:59:59",
    "２０１９-03-05 10:00:00",
    "",
]
EDGE_CASE_EPOCHS = [
    "1551787200",
    "1.55178E+12",
    "unknown",
    "-1551787200000",
    "9" * 14,
    "9" * 15,
    "0",
    "",
]
EDGE_CASE_NUMBERS = [
    "0003",
    "guest",
    "3.0",
    "+3",
    "-3",
    " 3",
    "3\n",
    "٣",
    "9" * 18,
    "9" * 19,
    "0",
    "",
]
SITES = ["siteAlder", "siteAlder", "siteBirch", "siteElm"]
EDGE_CASE_SITES = ["sitealder", "siteAlder ", "409", "", "ｓite", "😀", "a|b"]
EDGE_CASE_GAMES = ["MÖVRIN", "Mövrin", "PICK_6 ", "Demo ΩΩΩ", ""]
EDGE_CASE_CENTS = ["-250", "-0", "0", "2.5", "1e2", " 250", "9" * 12, "9" * 13, "free"]
EDGE_CASE_EUROS = [
    "-0.50",
    "-0.00",
    "2,50",
    "2.",
    ".5",
    "2.505",
    "9999999999.99",
    "1" * 11,
    "1\n",
]
EDGE_CASE_EMAILS = [
    "Ada@example.com",
    "a@example.com",
    "ada@mail.example.com",
    "ada+1@example.com",
    "ada@example.info",
    "ada@example.com\n",
    "adä@example.com",
    "ada@exämple.com",
]
EDGE_CASE_BIRTH_DATES = [
    "17/05/1990",
    "1990-02-30",
    "0000-01-01",
    "1990-5-17",
    "2019-03-01",
    "0001-01-01",
    "",
]
DISCOUNTS = [
    '{"discountInMinor":120,"type":"welcome"}',
    ' { "type":"loyalty", "discountInMinor":-5, "terms":{"type":7,"a":[1,null]} } ',
    '{"discountInMinor":999999999,"type":"b\\u00fcndle \\"x\\""}',
    '{"discountInMinor":0,"type":""}',
    '{"discountInMinor":1000000000,"type":"welcome"}',
    '{"discountInMinor":120.0,"type":"welcome"}',
    '{"discountInMinor":1e2,"type":"welcome"}',
    '{"discountInMinor":012,"type":"welcome"}',
    '{"discountInMinor":"120","type":"welcome"}',
    '{"discountInMinor":120,"type":7}',
    '{"discountInMinor":120,"type":null}',
    '{"discountinminor":120,"Type":"welcome"}',
    '{"terms":{"discountInMinor":120,"type":"welcome"}}',
    '[{"discountInMinor":120,"type":"welcome"}]',
    '{"discountInMinor":120,"type":"welcome",}',
    '{"discountInMinor":120,"type":"welcome","x":NaN}',
    '{"discountInMinor":120,"type":"welcome"} and more',
    '{"discountInMinor":120,"type":"welcome"}]',
    '{"discountInMinor":120,"type":"welcome"},{"seal":"x"}',
    "{'discountInMinor':120,'type':'welcome'}",
    '{"discountInMinor":120,"type":"',
    "{}",
    "null",
    "",
    None,
]


class _MessyDataGenerator(Random):
    def value(self, typical: list, edge_cases: list = ()):
        p = self.random()
        return (
            None
            if p < 0.04
            else self.choice(edge_cases if edge_cases and p < 0.16 else typical)
        )

    def event(self, customers: int) -> dict:
        epoch_seconds = epoch(self.choice(BASE_TIMESTAMPS)) + self.choice(OFFSETS)
        event_time = datetime.fromtimestamp(epoch_seconds, UTC)
        site = self.value(SITES, EDGE_CASE_SITES)
        return {
            "timestamp": self.value(
                [f"{event_time:%F %T}.{self.randrange(10**7):07d}"], EDGE_CASE_TIMES
            ),
            "timestampunix": self.value(
                [f"{epoch_seconds}{self.randrange(1000):03d}"], EDGE_CASE_EPOCHS
            ),
            "site": site,
            "sitetid": site,
            "customernumber": self.value(
                ["1", str(self.randrange(customers))], EDGE_CASE_NUMBERS
            ),
            "currency": self.value(["eur"], ["EUR", "usd"]),
            "load_date": event_time.date() + timedelta(self.choice(DELAYS)),
        }

    def registration(self) -> dict:
        return self.event(customers=90) | {
            "customeremail": self.value(
                [f"ada.{self.randrange(900)}@example.com"], EDGE_CASE_EMAILS
            ),
            "dateofbirth": self.value(
                ["1990-05-17 00:00:00.0000000", "2004-02-29"], EDGE_CASE_BIRTH_DATES
            ),
            "familyname": self.value(
                ["Quill", "Qüill", "Quil", "Qulil", "Thorne"], ["😀ill", ""]
            ),
            "givennames": self.value(["Ada", "ADA", "Adda", "Ида", "Bram"], [" Ada"]),
            "primaryaddress_addressline": self.value(
                ["Fir Row 1"], ['Fir; Row "2"', "x" * 3000]
            ),
            "primaryaddress_city": self.value(["Orwick"], ["ORWICK"]),
            "primaryaddress_federalstate": self.value(["Vale", "Mark"]),
            "primaryaddress_postalcode": self.value(["01234"], ["1234"]),
            "primaryaddress_sovereignstate": self.value(["Pelland"], ["pelland"]),
            "primaryaddress_street": self.value(["Fir Row"]),
        }

    def purchase(self) -> dict:
        """Generate a purchase with the columns of both purchase feeds so it can appear in both."""
        ticket_id = f"{self.randrange(250):03d}"
        split_index = self.randrange(4)
        return self.event(customers=14) | {
            "ticketid": self.value([ticket_id], [ticket_id.lstrip("0")]),
            "ticketexternalid": self.value([ticket_id[:split_index]], ["1|"]),
            "aggregationkey": self.value([ticket_id[split_index:]], ["|1"]),
            "game": self.value(["PICK_6", "Pick_6", "QUINDRA"], EDGE_CASE_GAMES),
            "gamename": self.value(
                ["Wheel", "Dice", "Vault", "Quindra"], EDGE_CASE_GAMES
            ),
            "amountincents": self.value(["100", "250", "007"], EDGE_CASE_CENTS),
            "feeamountincents": self.value(["10", "25"], EDGE_CASE_CENTS),
            "paymentamountincents": self.value([None], EDGE_CASE_CENTS),
            "priceineur": self.value(["1", "2.5", "0.07"], EDGE_CASE_EUROS),
            "feeineur": self.value(["0.10", "0.25"], EDGE_CASE_EUROS),
            "winningsineur": self.value([None, "0", "5.00"], EDGE_CASE_EUROS),
            "orderidentifier": self.value([f"order-{self.randrange(60)}"]),
            "betindex": self.value(["1", "14"]),
            "discount": self.choice(DISCOUNTS),
        }

    def correction(self, number: int, feed: Feed, row: dict) -> dict:
        """Generate a correction that may fill blanks, edit valid values, add errors or be malformed."""
        new_values = self.registration() | self.purchase()
        update_columns = (
            name for name in feed.columns if not row.get(name) or self.random() < 0.4
        )
        changes = {name: new_values.get(name) for name in update_columns}
        well_formed = correction(
            number, feed, row, date(2020, 4, 1 + self.randrange(3)), **changes
        )
        invalid_overrides = [
            {"feed": None},
            {"feed": feed.name.upper()},
            {"original": None},
            {"corrected": []},
        ]
        invalid_overrides += [{"corrected": [*well_formed["corrected"], "more"]}]
        return (
            well_formed | self.choice(invalid_overrides)
            if self.random() < 0.1
            else well_formed
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        duplicates = self.choices(rows, k=len(rows) // 8)
        late_rows = [row | {"load_date": date(2020, 3, 31)} for row in duplicates[::2]]
        return self.sample(
            rows + duplicates + late_rows, len(rows + duplicates + late_rows)
        )

    def file(self, path: str, header: list[str], rows: list[dict]) -> list[dict]:
        lines = [*self.choice([[], ["", "  "]]), ";".join(header)]
        for row in rows:
            values = [(row.get(name) or "").replace("\n", "\r") for name in header]
            fields = [
                f'"{value}"' if self.random() < 0.1 else value for value in values
            ]
            malformed = [
                fields[:-2],
                [*fields, ""],
                [" "],
                ["\t"],
                header,
                ['"', *fields],
                ['"a;b"'],
            ]
            lines.append(
                ";".join(self.choice(malformed) if self.random() < 0.15 else fields)
            )
        line_ending = self.choice(["", "\r"])
        return [
            {"file_path": path, "line_no": number, "line_text": line + line_ending}
            for number, line in enumerate(lines, start=1)
        ]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _MessyDataGenerator(seed)
    purchases = [gen.purchase() for _ in range(600)]
    tables = {
        "customer_logins": gen.with_repeats(
            [gen.event(customers=14) for _ in range(500)]
        ),
        "customer_registrations": gen.with_repeats(
            [gen.registration() for _ in range(250)]
        ),
        "lottery_purchases": gen.with_repeats(purchases[:350]),
        "instant_purchases": gen.with_repeats(purchases[200:]),
    }

    lines = [
        {"file_path": "blank/customerlogins.csv", "line_no": 1, "line_text": " \r"}
    ]
    for feed in FEEDS:
        name = feed.file_pattern.replace("*", "0 1%")
        columns = list(feed.columns)
        headers = {
            f"a/{name}": columns,
            f"_b/../{name}": columns[::-1],
            name: ["channel", *columns[:-1], columns[0]],
            f"a/{name}.bak": columns,
            f"a/{name.upper()}": columns,
        }
        for path, header in headers.items():
            lines += gen.file(path, header, gen.sample(tables[feed.table], 60))
        lines += gen.file(f"header_only/{name}", columns, [])

    originals = [
        (feed, row) for feed in FEEDS for row in gen.choices(tables[feed.table], k=500)
    ]
    return tables | {
        "feed_corrections": [
            gen.correction(2**33 - n, *pair) for n, pair in enumerate(originals)
        ],
        "feed_lines": gen.sample(lines, len(lines)),
        "stored_websites": [
            {"id": 2**33, "name": "siteAlder"},
            {"id": 4, "name": "retired"},
        ],
        "stored_products": [
            {"id": 9, "name": "quindra", "type": "instant_game"},
            {"id": 3, "name": "retired", "type": "lottery_game"},
        ],
    }
