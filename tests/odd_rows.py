"""A small edge-case archive with nulls, duplicates, ties, hot keys and boundary values.

All texts, addresses and phone numbers are synthetic, and malformed values are intentional.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import at, log_xml

NAN = float("nan")
TEXTS = [
    None,
    "",
    " \t\n",
    "good",
    "not GOOD at all",
    "good! (good) goodness feel-good",
    "so\N{NO-BREAK SPACE}good, the end  ",
    '  The "great" film,\r\nGood\vplot\fand\\ bad cast',
    "boring bad the, THE 映画 \N{POPCORN}",
    "a great and good and moving story",
]
CIDS = [
    None,
    "1",
    "1",
    "1",
    "1",
    "2",
    "3",
    "4",
    "5",
    "6",
    "40000000000",
    "2.0",
    " 2",
    "guest",
    "0",
]
CUSTOMERS = [
    None,
    NAN,
    1.0,
    1.0,
    1.0,
    1.9,
    2.0,
    3.0,
    4.0,
    7.0,
    4e10,
    -0.5,
    -3.0,
    2.0**63,
    1e30,
]
MALFORMED_LOGS = [
    None,
    "",
    "plain text",
    "<r><log>",
    "<r><log></r></log>",
    "<r><log>&</log></r>",
]
UNUSUAL_LOGS = [
    "<log><device>root</device></log>",
    "<r><log><device/><device>B</device></log><log><os><![CDATA[a<b]]></os></log></r>",
    '<r><!-- note --><log v="1"><os>pre<b>in</b>post</os><client><os>deep</os></client></log></r>',
    log_xml(location="A &amp; B"),
]
DATES = [
    "03-14-2021",
    "03-15-2021",
    "03-21-2021",
    "11-07-2021",
    "07-01-2022",
    "12-31-1969",
] * 3
BAD_DATES = [None, "", "02-30-2021", "4-5-2021", "03-14-2021 "]
LOCATIONS = [
    None,
    " ",
    "Aldmere",
    "Aldmere",
    "aldmere ",
    "Bré",
    "Bre\N{COMBINING ACUTE ACCENT}",
]
# The epoch, times that daylight saving skips or repeats, and delivery cutoffs.
BOUNDARY_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 1, 30),
    datetime(2022, 1, 1),
    datetime(2022, 7, 1),
    datetime(2022, 10, 1),
]
TICK = timedelta(microseconds=1)
TIME_OFFSETS = [
    timedelta(hours=h) + TICK * t for h in (0, 0, 2, 168, -168) for t in (0, 0, 1, -1)
]
PURCHASE_HEADER = "Invoice,Product,Wording,Units,Time,Price,Customer,Country"
FILES = [
    (
        "movie_reviews",
        '\ufeffa,b,c\r\n1,2,"x ""y"",\r\n\r\nz\\"\r\n\r\n1,2\r\n,"", \r\n1,2,3,4',
    ),
    ("movie_reviews", "cid,id_review,review_str\n"),
    ("movie_reviews", ""),
    (
        "log_reviews",
        'id_review,log\n7,"<a b=""c"">\n</a>"\n7,<broken\n7,<broken\n8\n#9,\n',
    ),
    (
        "user_purchase",
        f"{PURCHASE_HEADER}\n"
        '1,A,"big, red",+2,2021-03-14 02:30:00,3.41666666667,12.9,X\n'
        "1,A,,,,,,\n"
        "1,A,d,2147483648,2021-01-01 00:00:00,1,1,X\n"
        "1,A,d,1.5,2021-01-01 00:00:00,1,1,X\n"
        "1,A,d,1,2021-02-30 00:00:00,1,1,X\n"
        "1,A,d,1,2021-01-01,1,1,X\n"
        "1,A,d,1,2021-01-01 00:00:00,1d,1,X\n"
        "1,A,d,-1,2021-01-01 00:00:00,-0.5,99999999999999999999,X\n"
        "1,A,d,1,2021-01-01 00:00:00,1,1\n",
    ),
    ("user_purchase", f"{PURCHASE_HEADER}\r\n2,B,d,1,2021-01-01 00:00:00,1,1,X"),
    ("unknown_feed", "a\n1\n"),
]


def tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for each table."""
    rng = Random(7)
    feeds = {
        "movie_reviews": [_random_review(rng) for _ in range(240)],
        "log_reviews": [_random_log(rng) for _ in range(240)],
        "user_purchase": [_random_purchase(rng) for _ in range(1500)],
    }
    return {name: _add_duplicates(rng, rows) for name, rows in feeds.items()} | {
        "raw_files": [(2**40 + index, *file) for index, file in enumerate(FILES)],
        "review_labels": [
            (str(review_id), rng.choice([0, 1, 1, 2])) for review_id in range(0, 90, 2)
        ],
        "stop_words": [("the",), ("The",), ("not",), ("AND",), ("a",)],
    }


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    late_duplicates = [
        (*row[:-1], row[-1] + timedelta(days=200)) for row in rng.sample(rows, 20)
    ]
    return rows + rng.sample(rows, 20) + late_duplicates


def _random_review_id(rng: Random) -> str | None:
    return rng.choice([None, "1", "1", " 1", "01", *[str(rng.randrange(80))] * 12])


def _random_landed_at(rng: Random) -> datetime:
    return rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(TIME_OFFSETS)


def _random_review(rng: Random) -> tuple:
    return (
        rng.choice(CIDS),
        _random_review_id(rng),
        rng.choice(TEXTS),
        _random_landed_at(rng),
    )


def _random_log(rng: Random) -> tuple:
    standard_log = log_xml(
        rng.choice(DATES + BAD_DATES),
        rng.choice(
            [None, "Mobile", "Mobile", "Mobile", "MOBILE", "Ｍ", "\N{TELEVISION}"]
        ),
        rng.choice(LOCATIONS),
        rng.choice(["", "Lumen", "Lumen", "Lumen", "Quill"]),
        ipAddress=rng.choice([None, "10.0.0.1", "10.0.0.2", "555"]),
        phoneNumber=rng.choice([None, "555", "556"]),
    )
    document = (
        standard_log
        if rng.random() < 0.85
        else rng.choice(MALFORMED_LOGS + UNUSUAL_LOGS)
    )
    return (_random_review_id(rng), document, _random_landed_at(rng))


def _random_purchase(rng: Random) -> tuple:
    landed_at = _random_landed_at(rng)
    invoice_dates = [
        None,
        datetime(2036, 1, 1),
        at(rng.randrange(720)),
        landed_at - rng.choice(TIME_OFFSETS),
    ]
    return (
        rng.choice([None, "R1", "1", *[str(rng.randrange(30))] * 8]),
        rng.choice([None, "A", "A", "a", "B", "C", "D", "É"]),
        rng.choice([None, "", " padded ", 'a "b", c\\', "two\r\nlines\n", "#1"]),
        rng.choice([None, -2, 0, 1, 1, 2, 3, 4000]),
        rng.choices(invoice_dates, [1, 1, 8, 8])[0],
        rng.choice([None, NAN, 0.0, -1.25, 2.55, 3.41666666667, 19.99]),
        rng.choice(CUSTOMERS),
        rng.choice([None, "Albrenia", "Albrenia", "Côte, Nord"]),
        landed_at,
    )
