"""A small shop dataset of edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan

A1, A2, A3, A4, A5, A6, A7, A8 = (f"A00000000{i}" for i in range(1, 9))
ZEROS, UNLISTED = "0000000042", "X000000009"
HEADER = "review_id,reviewer_id,asin,overall,summary,unix_review_time"

PRODUCTS = [
    (
        A1,
        "Red Ring",
        10.0,
        [["Books", "Fiction"], ["Books", "Fiction", "Crime"], ["Gifts"]],
        [("Books", 5)],
        [("also_viewed", [A2, A2, A3, UNLISTED, None, A1]), ("also_bought", [A3])],
    ),
    (A1, "Red ring", 12.5, [["Gifts"]], [("Books", 3)], [("also_viewed", [A4, A2])]),
    (A2, "", 19.99, [["Books"]], [("Toys", 9), ("Books", 1)], [("also_viewed", [])]),
    (A2, "", 19.99, [["Books"]], [("Toys", 9), ("Books", 1)], [("also_viewed", [])]),
    (
        A3,
        None,
        50.0,
        [[""], ["Books"]],
        [],
        [("also_bought", [A1]), ("also_viewed", None)],
    ),
    (A4, "unknown", None, [["Kids' Toys", None, "Lost"], None], None, None),
    (
        A5,
        "a  b ",
        0.0,
        None,
        [("Toys", None), ("Books", 2)],
        [("also_viewed", [A4, A1.lower()])],
    ),
    (
        A6,
        " ",
        nan,
        [[]],
        [("Toys", 9)],
        [("also_viewed", [A5, A7]), ("Also_Viewed", [A1])],
    ),
    (
        A7,
        "文房具",
        inf,
        [None, ["a > b", "c"], ["a", "b > c"]],
        [("", 1)],
        [("also_viewed", [A6])],
    ),
    (A8, "NA", None, [["books", "", "x"]], None, [("also_viewed", [UNLISTED, A8])]),
    (ZEROS, "Zeros", -0.0, [["😀"]], [("Toys", -1)], [("compared_with", [None, ""])]),
    ("", "No id", 7.0, [["\uff5e"]], None, []),
    (None, "Nameless", 3.0, [["Books"]], [("Books", 1)], [("also_viewed", [A1])]),
    (None, None, None, [], None, None),
]


def _make_review(
    review_id,
    reviewer_id,
    asin,
    overall,
    review_time,
    delay=timedelta(minutes=1),
    text=None,
):
    review_time = datetime.fromisoformat(review_time)
    return (
        review_id,
        reviewer_id,
        asin,
        overall,
        text and text[:5],
        text,
        review_time,
        review_time + delay,
    )


REVIEWS = [
    _make_review(1, "U1", A1, 5.0, "2023-01-01", text='She said "fine",\nthen C:\\'),
    _make_review(1, "U1", A1, 5.0, "2023-01-01", text='She said "fine",\nthen C:\\'),
    _make_review(2, "U2", A1, 3.0, "2023-03-11 12:00", timedelta(hours=24), "NA"),
    _make_review(3, "U1", A2, 2.0, "2023-03-31 23:59:30", text=""),
    _make_review(
        4, None, A2, None, "2023-05-01", timedelta(hours=24, microseconds=1), " "
    ),
    _make_review(5, "", A3, nan, "2023-11-05 12:00", timedelta(hours=-24), "none"),
    _make_review(6, "U3", A4, 4.0, "2024-01-01", timedelta(days=200)),
    _make_review(7, "U2", UNLISTED, 1.0, "2024-06-30 23:59"),
    _make_review(8, "U1", None, 4.5, "2024-03-10 02:30"),
    _make_review(9, None, "N/A", 10.0, "2024-08-01"),
    _make_review(10, "U4", A1 + " ", 0.0, "2024-08-01"),
    _make_review(11, "U1", A5, -inf, "2024-08-02"),
    _make_review(12, "U1", A1, 1.0, "2024-08-03"),
    _make_review(13, "U2", ZEROS, 2.0, "2024-08-03"),
    _make_review(14, "U2", "42", 2.0, "2024-12-31 23:59:59"),
    _make_review(15, "U5", "", 3.0, "2024-10-01"),
    _make_review(16, "U5", None, 3.0, "2024-10-01"),
    (17, "U6", A3, None, None, None, None, datetime(2024, 2, 29)),
]

PRODUCTS_CSV = [
    (
        A1,
        "Ring",
        "10.0",
        "[['Books', 'Fiction'], ['Gifts']]",
        "{'Books': 5}",
        f"{{'a': ['{A2}']}}",
    ),
    (
        A1,
        " pad ",
        " 1.25e1 ",
        " [ [ 'Books' ] , [ ] ] ",
        "{'b': 2, 'a': -1}",
        "{'a': []}",
        "None",
        "x\ny",
    ),
    (
        A2,
        '12" "x"',
        "$4.99",
        r"[['caf\xe9', 'a\\x41\n']]",
        "{'a': 1, 'a': 2}",
        f"{{'a': ['{A1}XY",
    ),
    (
        A3,
        "C:\\",
        "4,99",
        "[['café']]",
        "{'a': 01}",
        f"{{u'a': ['{UNLISTED}', '{UNLISTED}']}}",
    ),
    (
        A4,
        "#N/A",
        "NA",
        '[["Kids\' Toys"]]',
        "{'a': 2147483648}",
        r"{'a': [], '\x61': []}",
    ),
    (A5, "", "1e999", "[[None]]", "{}", "{}", "", "\r\n"),
    (A6, "none", ".5", "[['']]", "{'a': None}", "[]"),
    (A7, None, "+7.", "[]", "{'a': 1.0}", f"{{'a': ['{A7}', '{A3.lower()}']}}"),
    (ZEROS, "Zeros", "0", "[['a',]]", "{'a': 1,}", "{'a': 'b'}"),
    ("NULL", "No id", "Infinity", r"[['\u6587']]", "junk", "nan"),
    (None, None, "1d", r"[['\d']]"),
    (None,),
]

_LINES = {
    "first.csv": [
        HEADER,
        f"1,U1,{A1},5.0,Fine,1700000000",
        f"1,U1,{A1},5.0,Fine,1700000000",
        f'"2", U2 ,{ZEROS}," 4 ","A ""keeper"", really",+17',
        f'3.0,NA,"N/A",five,Fits my 12" shelf\\,{2**63}',
        ',,,,"",',
        "",
        None,
        '4,U4,A,1e0,"never closed,5',
        '5,U5,A,2,"closed" late,5',
        "6,U6,A",
        "7,U7,A,3,one,too,many",
        " ",
        HEADER,
    ],
    "50% a+b=c.csv": [
        '"review_id",reviewer_id,asin,overall,summary,unix_review_time',
        '"',
    ],
    "header only.csv": [HEADER],
    "": ["8,U8,A,1,No file name,9"],
}
REVIEW_LINES = [
    (100 * file_number + line_number, file_name, line)
    for file_number, (file_name, lines) in enumerate(_LINES.items())
    for line_number, line in enumerate(lines)
]


def _update(
    update_id, operation, changed_at, received_at, asin, price=None, also_viewed=None
):
    timestamps = [
        date_str and datetime.fromisoformat(date_str)
        for date_str in (changed_at, received_at)
    ]
    related = also_viewed and [("compared_with", []), ("also_viewed", also_viewed)]
    record = (
        asin,
        f"Edition {update_id}",
        price,
        [["New"]],
        [("z", 2), ("a", 1)],
        related,
    )
    return update_id, operation, *timestamps, *record


PRODUCT_UPDATES = [
    _update(1, "upsert", "2023-02-01", "2023-02-01", A1, 11.0, [A5, UNLISTED]),
    _update(1, "upsert", "2023-02-01", "2023-02-01", A1, 11.0, [A5, UNLISTED]),
    _update(2, "delete", "2023-03-01", "2023-03-01", A5),
    _update(3, "upsert", "2023-02-15", "2024-09-01", A5, 99.0),
    _update(5, "upsert", "2023-08-01", "2023-08-01", UNLISTED, 8.0, [A1]),
    _update(4, "delete", "2023-08-01", "2024-02-01", UNLISTED),
    _update(6, "delete", "2023-09-01", "2023-09-01", A3),
    _update(7, "upsert", "2024-01-01", "2024-01-01", A3, nan),
    _update(8, "UPSERT", "2024-03-01", "2024-03-01", A2, 1.0),
    _update(9, None, "2024-03-01", "2024-03-01", A2),
    _update(10, "delete", None, "2024-03-01", A2),
    _update(11, "delete", "2024-03-01", "2024-03-01", None),
    _update(12, "delete", "2024-03-01", "2024-03-01", "never listed"),
]

PRODUCTS_PROCESSED = [
    *[(f"P{i:03}", "Black STEEL  ring black", "Books") for i in range(105)],
    *[(f"Q{i:03}", "Éclat\tring ", "Books") for i in range(105)],
    (A1, "", ""),
    (A1, "twin classic", "books"),
    (None, "nothing known", "😀"),
    (None, "void", "\uff5e"),
    (A2, "ÉCLAT\u00a0ring", "Books "),
]


def _make_examples(first_id, n, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        features = [rng.randint(-3, 3) / 2 for _ in range(19)] + [1.0]
        rows.append(
            (features, float(min(5, max(1, int(3 + features[0] + rng.random())))))
        )
    valid_features = rows[0][0]
    rows += [
        rows[0],
        (valid_features, None),
        (valid_features, nan),
        (valid_features, inf),
        (None, 3.0),
        ([], 3.0),
    ]
    rows += [
        ([invalid_value, *valid_features[1:]], 2.0)
        for invalid_value in (None, nan, inf, -inf)
    ]
    rows += [(valid_features[1:], 4.0), ([*valid_features, 1.0], 4.0)]
    return [(first_id + offset, *row) for offset, row in enumerate(rows)]


def _make_word_vectors():
    rng = random.Random(5)
    words = [
        "black",
        "steel",
        "classic",
        "éclat\tring",
        "Black",
        *(f"word{i}" for i in range(9)),
    ]
    vectors = {word: [rng.uniform(-1, 1) for _ in range(16)] for word in words}
    vectors |= {"twin": vectors["black"], "another twin": vectors["black"]}
    return list((vectors | {"": [0.0] * 16, "void": [0.0] * 16}).items())


TABLES = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "products_csv": PRODUCTS_CSV,
    "review_lines": REVIEW_LINES,
    "product_updates": PRODUCT_UPDATES,
    "products_processed": PRODUCTS_PROCESSED,
    "rating_train": _make_examples(0, 60, seed=1),
    "rating_test": _make_examples(1000, 20, seed=2),
    "word_vectors": _make_word_vectors(),
}
