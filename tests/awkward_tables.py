"""A small synthetic dataset in which nearly every row is an edge case."""

from datetime import datetime, timedelta

from tests.helpers import write_table

JANUARY, MARCH, NOVEMBER = (datetime(2023, month, 15) for month in (1, 3, 11))
NEXT_YEAR = datetime(2024, 1, 10)
WEEK = timedelta(hours=168)
STORY = (
    "excerpt     Dorvane opens\r\ntext     The dorvane pelmith, pelmith don't re-file $1.3\r\n\r\n"
    "We'll see a|b well für 中文 𠮷𠮷 sagrel same line\r\ncomment     Bye\r\n"
)

STOPWORDS = ["the", "the", "of", "", "don't", "we'll", "BYE", "end ", "\\"]

NEWS_FILES = [
    ("76.txt", STORY, JANUARY),
    ("76 (copy).txt", STORY, NOVEMBER),
    ("a+b%20é.TXT", STORY.replace("\r\n", "\r").upper(), MARCH),
    (
        "1710.txt",
        "excerpt     x\ntext     echo echo echo echo echo echo echo\nsagrel\nend",
        MARCH,
    ),
    ("0.txt", "", JANUARY),
    ("00.txt", "", NOVEMBER),
    ("1.txt", "\n", JANUARY),
    ("2.txt", "the of the", MARCH),
    ("3.txt", "dorvane", NOVEMBER),
    ("4.txt", "dor'vane pelmith\ndorvane pelmith\n\n", NOVEMBER),
    (
        "5.txt",
        "excerpt     undorvane\n  \t\xa0\nＶｅｌ ｖｅｌ 𠮷𠮸 10:30 1,000 a,b",
        MARCH,
    ),
    ("𠮷.txt", "excerpt    short label\ntext\ncomment     ", JANUARY),
    ("ｖ.txt", " leading and trailing. ", JANUARY),
]

NEWS_CHANGES = [
    (1, "76.txt", "x\ntext     too old to count\ny", JANUARY - WEEK, NEXT_YEAR),
    (2, "2.txt", "x\ntext     ties with the file dorvane\ny", MARCH, NEXT_YEAR),
    (4, "3.txt", None, NEXT_YEAR, NEXT_YEAR),
    (3, "3.txt", "loses the tie to the removal sagrel", NEXT_YEAR, NEXT_YEAR + WEEK),
    (5, "never.txt", None, NEXT_YEAR, NEXT_YEAR),
    (6, "new.txt", "x\ntext     pelmith pelmith novel\ny\n", NEXT_YEAR, NEXT_YEAR),
    (6, "new.txt", "x\ntext     pelmith pelmith novel\ny\n", NEXT_YEAR, NEXT_YEAR),
    (7, "5.txt", "", NEXT_YEAR, NEXT_YEAR),
]

TOKEN_DOCS = [
    (-3, None),
    (1, []),
    (2, [None]),
    (5, ["", "two words", None, "Dorvane", "dorvane", "dorvane"]),
    (8, ["pelmith", "dorvane", "𠮷", "ｖ"]),
    (9, ["pelmith", "dorvane", "𠮷", "ｖ"]),
    (1 << 40, ["echo"] * 3 + [""]),
]

QUERY_FILES = list(
    enumerate(
        [
            "dorvane pelmith sagrel",
            "dorvane pelmith sagrel",
            "",
            "\ndorvane",
            "  echo\techo\xa0 \r\nsagrel",
            "Dorvane, the PELMITH",
            "echo echo echo",
            "the dorvan qqqqqq 𠮷",
        ]
    )
)


def make_review(
    review_id,
    asin,
    overall,
    reviewer_id,
    reviewed_at=JANUARY,
    delay=timedelta(),
    text=None,
):
    return {
        "review_id": review_id,
        "asin": asin,
        "overall": overall,
        "reviewer_id": reviewer_id,
        "review_text": text,
        "reviewed_at": reviewed_at,
        "loaded_at": (reviewed_at or JANUARY) + delay,
    }


DECEMBER = datetime(2022, 12, 31, 23, 59, 59)
REVIEWS = [
    make_review(1, "007", 5.0, "ann", text="Tunbrek, tunbrek!\nthe end"),
    make_review(1, "007", 5.0, "ann", text="Tunbrek, tunbrek!\nthe end"),
    make_review(2, "007", None, "bo", DECEMBER, text="vashnol"),
    make_review(3, "007", 10.0, "", delay=WEEK, text=""),
    make_review(4, "7", 0.0, "ann", delay=WEEK + timedelta(microseconds=1), text="end"),
    make_review(5, "7", 4.5, "bo", DECEMBER, -WEEK, "mirkem end"),
    make_review(6, "7", 1.0, "bo", DECEMBER),
    make_review(7, None, 2.0, "ann", text="end"),
    make_review(8, "free", None, None, None),
    make_review(
        9, "unpriced", 3.0, "ann", datetime(1970, 1, 1), 2600 * WEEK, "tunbrek"
    ),
    make_review(10, " 007", 3.0, "bo", MARCH),
]


def make_product(asin, price, categories=None, also_bought=None):
    related = also_bought and {"also_bought": also_bought}
    return {"asin": asin, "price": price, "categories": categories, "related": related}


PRODUCTS = [
    make_product(
        "007",
        9.5,
        [["Root", "Leaf"], ["Root", None], None, []],
        ["7", "7", "007", None],
    ),
    make_product("007", 9.5, [["Other"]], ["free", "unlisted"]),
    make_product("007", 3.0),
    make_product("7", 3.0, [], ["007"]),
    make_product("7", None, [["Root"]]),
    make_product("free", 0.0, [["Root", ""]]),
    make_product("unpriced", None, [["Root"]]),
    make_product("unreviewed", 100.0, [["Lonely"]]),
    make_product(None, 1.0, [["Root"]], ["007"]),
]

# Many of these lines are intentionally malformed.
REVIEW_LINES = [
    '{"asin": "007", "overall": 5, "unixReviewTime": 1, "reviewText": "caf\\u00e9\\n"}',
    '  {"overall": 2.5, "asin": "007", "variant": {"asin": "7", "overall": 1}}\t',
    '{"asin": "007", "overall": null, "unixReviewTime": 1.0, "reviewerID": null}',
    '{"asin": "7", "unixReviewTime": "1"}',
    '{"asin": "7", "overall": "5"}',
    '{"asin": "7", "overall": [5]}',
    '{"asin": null, "overall": true}',
    '{"variant": {"asin": "7"}}',
    '{"asin": "7", "overall": 5',
    '{"asin": "7"} trailing',
    '[{"asin": "7"}]',
    "{}",
    "null",
    " \xa0",
    "",
]
PRODUCT_LINES = [
    '{"asin": "007", "price": 4, "categories": [["a", "a"], []], "related": {"also_bought": []}}',
    '{"asin": "007", "price": 3.0, "categories": ["flat"], "related": ["odd"]}',
    '{"asin": "007", "price": "$1"}',
    '{"asin": "7", "price": 0, "categories": [], "related": {"also_bought": ["b", "a", "b"]}}',
    '{"asin": "free", "title": "\\"quoted\\""}',
    '{"asin": "unpriced", "price": null, "related": {"also_bought": "a"}}',
    '{"asin": "new", "price": 1e2}',
    '{"asin": "cut", "pri',
]


def _make_dump_rows(lines):
    return [(3 * index, f"{index % 2}.json", line) for index, line in enumerate(lines)]


TABLES = {
    "news_files": NEWS_FILES,
    "news_changes": NEWS_CHANGES,
    "news_labels": [
        ("76.txt", "courts"),
        ("1710.txt", "arts"),
        ("2.txt", None),
        ("gone", "sport"),
    ],
    "token_docs": TOKEN_DOCS,
    "query_files": QUERY_FILES,
    "stopwords": [(word,) for word in STOPWORDS],
    "judgments": [
        (0, "76.txt", 0),
        (0, "76.txt", 2),
        (0, "3.txt", 1),
        (0, "4.txt", None),
        (0, "gone", 2),
        (2, "0.txt", 0),
        (2, "00.txt", 1),
        (4, "ｖ.txt", 2),
        (99, "3.txt", 2),
    ],
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "review_lines": _make_dump_rows(REVIEW_LINES),
    "product_lines": _make_dump_rows(PRODUCT_LINES),
}


def write_all_tables(data_dir):
    for name, rows in TABLES.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
