"""Small input tables in which nearly every row is an edge case. All values and malformed lines are synthetic."""

import random

from starload.schema import HEADER_NAMES
from tests.helpers import HEADER, line, numbered, make_sale

# U+FF5E sorts before U+1F697 by code point, but after it in UTF-16.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "North",
    " north ",
    "NORTH",
    'Say "hi", ok',
    "Café",
    "Cafe\u0301",
    "\uff5e",
    "\U0001f697",
]
MULTI_LINE_NAME = "two\r\nlines\n\\N\r"

DATES_BY_LOAD = {
    1: ["DT00000", "DT00001", "DT00002", "DT00003", "", None],
    2: ["DT00002", "DT00003", "DT00003 ", "DT00004", "DT000041"],
    4: ["DT00001", "DT0000", None],
    7: ["DT00004", "DT00005", "DT1", "dt00001", "\uff5e", "\U0001f697/..'"],
}
VALUES_BY_COLUMN = {
    "branch_id": ["B1", "B1", "B2", "b1", "B1 ", "Bé", "B9", "", None],
    "dealer_id": ["D1", "D1", "D1", "D2", "D3", "dß", "", None],
    "model_id": ["Ax-M1", "Ax-M1", "Ax-M2-x", "BoM3", "-M4", "Bo\u2013M5", "", None],
    "revenue": [100, 100, 120, 301, 90_000, 3, 0, -100, None],
    "units_sold": [1, 1, 1, 2, 3, 0, -1, None],
    "sale_day": [1, 15, 29, 31, 0, None],
    "sale_month": [1, 2, 3, 12, 13, None],
    "sale_year": [2023, 2023, 2024, 2024, 1900, 2100, 2101, 24, None],
    "branch_name": EDGE_CASE_NAMES,
    "dealer_name": EDGE_CASE_NAMES,
    "product_name": ["Axel", "Bolt", "", None],
}

NUMERIC_FIELDS = [
    "",
    '""',
    " ",
    "+7",
    "-0.9",
    " 12.75 ",
    '"5"',
    "007",
    "5.",
    ".5",
    "1e3",
    "true",
    '"1,250"',
    "\u0663",
    "1\t",
]
BOUNDARY_NUMBERS = [
    "2147483647",
    "2147483648",
    "-2147483648.9",
    "9223372036854775808",
    "0" * 40 + "1",
]
MALFORMED_LINES = [
    " ",
    "a,b",
    line() + ",",
    line(branch_name='"open'),
    line(branch_name='a"b'),
    line(branch_name='"a"b'),
]
TEXT_FIELDS = [
    '"a,b"',
    '"a""b"',
    '""""',
    '""',
    " padded ",
    '" q "',
    "back\\slash",
    "#hash",
    "\U0001f697",
    "x" * 5000,
]


def build_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    sales = [
        make_sale(
            load_no=load_no,
            date_id=rng.choice(dates),
            **{c: rng.choice(values) for c, values in VALUES_BY_COLUMN.items()},
        )
        for load_no, dates in DATES_BY_LOAD.items()
        for _ in range(90)
    ]
    sales += [row | {"load_no": 7} for row in sales[::15]] + [
        make_sale(date_id="DT00004", load_no=2)
    ] * 190
    foreign_key_choices = [
        [5, 5, 6, 2**40, -1, 77, None],
        [-3, 1, 2, 3, 4, 5, None],
        [1, 2, 3, 9, None],
        [1, 2, 3, 500, 501, 8, None],
    ]
    fact_choices = [
        VALUES_BY_COLUMN["revenue"],
        VALUES_BY_COLUMN["units_sold"],
        [0.1, None],
        *foreign_key_choices,
    ]
    facts = [tuple(map(rng.choice, fact_choices)) for _ in range(600)]
    dealers = [
        (5, "D1", " x "),
        (2**40, "D1", "Twin"),
        (6, None, None),
        (-1, "D2", "North"),
        (7, "D8", "TWIN"),
    ]
    return {
        "source_cars": sales,
        "factsales": facts + facts[::10] + [(7, 1, 7.0, 5, 1, 1, 500)] * 330,
        "water_table": [
            ("other", "DT99999"),
            ("source_cars", "DT00003"),
            ("unset", None),
        ],
        "dim_branch": [
            (1, "B1", "Old"),
            (2, "B1", None),
            (3, None, "Lost"),
            (4, "B0", MULTI_LINE_NAME),
            (-3, "", ""),
        ],
        "dim_dealer": dealers,
        "dim_model": [
            (1, "Ax-M1", "Ax"),
            (2, "BoM3", None),
            (3, "-M4", ""),
            (4, "Zz-M0", "Ax"),
        ],
        "dim_date": [
            (1, "DT00001"),
            (2, "DT00002"),
            (3, "DT00002"),
            (500, "DT00004"),
            (501, None),
            (502, ""),
        ],
        "feed_lines": _build_feed_lines(),
        "upload_files": _build_upload_files(),
    }


def _build_feed_lines() -> list[tuple]:
    valid_lines = [HEADER, line(), "", line(dealer_id="D2", date_id="DT00002"), line()]
    files = {
        "numbers": [HEADER]
        + [line(revenue=n) for n in NUMERIC_FIELDS + BOUNDARY_NUMBERS]
        + [line(sale_day=n) for n in BOUNDARY_NUMBERS],
        "shapes": [
            HEADER,
            *MALFORMED_LINES,
            "," * 11,
            line(units_sold="x", sale_year="y"),
            HEADER,
        ],
        "texts": [line()]
        + [line(dealer_name=text, dealer_id=text) for text in TEXT_FIELDS],
        "clean": valid_lines,
        "Clean again": valid_lines,
        "swapped": [
            valid_lines[0],
            valid_lines[1],
            valid_lines[2],
            valid_lines[4],
            valid_lines[3],
        ],
        "only header": [HEADER],
    }
    return numbered(files) + [
        ("with gaps", 1 + 50_000 * index, text)
        for index, text in enumerate(valid_lines)
    ]


def _build_upload_files() -> list[tuple]:
    reversed_column_lines = [
        ",".join(reversed(text.split(",")))
        for text in (HEADER.upper(), line(revenue=5))
    ]
    quoted_header = ",".join(f'"{name}"' for name in HEADER_NAMES)
    multi_line_record = line(branch_name=f'"{MULTI_LINE_NAME}"')
    files = {
        "plain": "\n".join(
            [
                HEADER,
                *(line(dealer_name=text) for text in TEXT_FIELDS),
                *(line(revenue=n) for n in NUMERIC_FIELDS),
            ]
        ),
        "marked": "\ufeff\r\n\n" + "\r\n\r\n".join(reversed_column_lines) + "\r\n",
        "spanning": f'{quoted_header},Note,\n{multi_line_record},"a\n\nb",\n""\n ',
        "missing": HEADER.replace("Day,", "") + "\n" + line(),
        "doubled": f"{HEADER},day,YEAR\n{line()},1,2",
        "padded": HEADER.replace("Revenue", " Revenue").replace("Units", "Unit\u017f"),
        "only header": HEADER,
        "empty": "",
        "blank": "\ufeff\n\r\n",
    }
    return list(files.items())
