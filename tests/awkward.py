"""Edge-case rows for the source tables. Their keys do not overlap with the generated data.

All of this data, including the malformed CSV records, is synthetic.
"""

from tests.handmade import make_change_row

EDGE_CASE_TEXTS = [
    "NA",
    "null",
    "",
    " ",
    "  padded  ",
    "a,b",
    '"',
    '""',
    '"quoted", then more',
    'ends with a quote"',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "\n",
    "carriage\rreturn",
    "both\r\nendings\r\n",
    "tab\there",
    "#not a comment",
    "Café",
    "Café",
    "﻿marked",
    "～",
    "\U0001f9c0",
    "long " * 9000,
]

_LARGE_INT = 2**62
_CSV_ROW_SUFFIX = (
    "1994-07-02,1994-07-14,Co,Ann,Buyer,Town,Land,Lee,Kim,Seller,1989-11-02,Town,Vans"
)

EDGE_CASE_ROWS = {
    "categories": [
        (-1, "", "empty name"),
        (-2, "\U0001f9c0", None),
        (-3, "～", "sorts before the emoji"),
    ],
    "shippers": [(-1, ""), (-2, "Never Ships")],
    "suppliers": [
        (-1 - n, text, text, None, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "employees": [
        (-1, "Leap", "", "", "1984-02-29", None),
        (-2, None, None, "Field Seller"),
        (-3, "Untitled", "Ilvane"),
    ],
    "customers": [
        *(
            (f"odd {n}", text, text, text, text, text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        ("", "Blank  Key", "Ada", None, "Port Amsel", "Veldoria"),
        ("chain 3", " blank key", "BEA", None, "Elsewhere", "VELDORIA "),
        ("chain 2", "Other", "bea", None, " elsewhere", "Nowhere"),
        ("chain 1", "OTHER", None, None, None, "nowhere"),
    ],
    "products": [
        (-1, "", -1, -1, "0.00", 2**31 - 1, 2**31 - 1),
        (-2, None, -99, -2),
        (-3, "Orphan", None, -99, "1.00", 1, 1),
        (_LARGE_INT, "\U0001f9c0", -2, -3, "-1.50", -5, 0),
    ],
    "order_headers": [
        *(
            (-100 - n, f"odd {n}", -1 - n % 3, "1997-03-04", "1997-03-06", -1)
            for n in range(len(EDGE_CASE_TEXTS))
        ),
        (-1, "", 1, "1996-10-11", "1996-10-01", -1),
        (-2, "", -2, "1997-12-27", None, -2),
        (-3, "nobody", -99, "1997-12-28", "1997-12-28", -99),
        (-4, "", -1, None, "1999-01-01", -1),
        (-5, "chain 1", -3, "1995-02-28"),
        (-6, "chain 2", -3, "1998-06-30", None, -2),
        (-7,),
        (_LARGE_INT, "chain 3", -1, "1996-02-29", "1996-03-01", 1),
    ],
    "order_details": [
        *(
            (-100 - n, -1 - n % 3, "10.00", n - 3, "0.10")
            for n in range(len(EDGE_CASE_TEXTS))
        ),
        *(
            (-100 - n, product, "2.50", 4, "0.00")
            for n in range(6)
            for product in (-70, -64, _LARGE_INT)
        ),
        *[(-1, 1, "0.01", 1, "0.01")] * 3,
        (-2, -2),
        (-2, -2),
        (-2, -1, "5.00", 2),
        (-3, -99, "-4.00", -3, "-0.50"),
        (-4, _LARGE_INT, "7.00", 0, "9.99"),
        (-5, -1, None, 3, "0.00"),
        (-7, 1, "1.00", 1, "1.00"),
        (-8, -1, "3.00", 3, "0.00"),
        (-8, -4, "3.00", 3, "0.00"),
        (-9, -2, "3.00", 1, "0.00"),
        (_LARGE_INT, -3, "99999.99", 20000, "0.33"),
    ],
    "order_changes": [
        *[make_change_row(-10, "I", 5, -8, "", 1, "1998-06-01", None, -1, delay_days=3)]
        * 2,
        make_change_row(-11, "U", 3, -8, "", 1, "1998-06-01", "1998-07-03", -1),
        make_change_row(-12, "U", 15, -8, "odd 0", 1, "1998-05-15", "1998-07-15", -1),
        make_change_row(-13, "D", 2, -9),
        make_change_row(-14, "I", 4, -9),
        make_change_row(-16, "D", 6, -1),
        make_change_row(-15, "U", 6, -1, None, None, "1993-01-01"),
        make_change_row(-17, "D", 7, -5),
        make_change_row(-18, "D", 7, -999),
        make_change_row(-19, "U", 8, -4, "", -1, "1998-06-30", "1999-01-01", -1),
    ],
    "product_changes": [
        make_change_row(-10, "D", 1, -4),
        make_change_row(-11, "D", 2, -4),
        *[make_change_row(-12, "I", 5, -4, "New", None, -1, "2.00", 0, 0)] * 2,
        make_change_row(-14, "U", 3, -1, "Loses the tie", -1, -1, "9.00"),
        make_change_row(-13, "U", 3, -1, "", -1, -1, None, 7, 7),
        make_change_row(-15, "D", 3, -2),
        make_change_row(-16, "I", 9, -2, None, -99, -2),
        make_change_row(-17, "U", 9, -3, "Orphan", None, -3, "1.00", 1, 1),
        make_change_row(-18, "U", 9, _LARGE_INT, "\U0001f9c0", -2, None, "-1.50"),
    ],
    "archive_records": [
        (-1, "header_only.csv", 1, "anything"),
        *(
            (-2 - n, "awkward.csv", 2 + n, text)
            for n, text in enumerate(
                [
                    f'"1","2.0","3.500",-0,0.050,{_CSV_ROW_SUFFIX}',
                    f'9223372036854775807,-2,9999999999.99,-2147483648,-9.99,{_CSV_ROW_SUFFIX.replace("Co", chr(34) * 4)}',
                    f'007,2,,"",,{_CSV_ROW_SUFFIX.replace("-02,", "-02 23:59:59,")}',
                    f"9223372036854775808,2,1,1,0,{_CSV_ROW_SUFFIX}",
                    f"1,2,1.005,1,0,{_CSV_ROW_SUFFIX}",
                    f"1,2,1,1.5,0,{_CSV_ROW_SUFFIX}",
                    f"1,2,1., 1,+0,{_CSV_ROW_SUFFIX}",
                    f"1,2,1,١,0,{_CSV_ROW_SUFFIX}",
                    f'1,2,1,"1\n",0,{_CSV_ROW_SUFFIX}',
                    f'"",2,x,1,0,{_CSV_ROW_SUFFIX}',
                    f"1,2,1,1,0,{_CSV_ROW_SUFFIX.replace('07-14', '02-29')}",
                    f"1,2,1,1,0,{_CSV_ROW_SUFFIX.replace('07-14', '07-14 24:00:00')}",
                    f"1,2,1,1,0,{_CSV_ROW_SUFFIX},",
                    f'1,2,1,1,0,{_CSV_ROW_SUFFIX}"',
                    "",
                    None,
                ]
            )
        ),
    ],
    "filter_presets": [
        (-1,),
        (-2, "", "", None, None, "", ""),
        (-3, None, None, "", ""),
        (
            -4,
            "All",
            "All",
            "line\nbreak",
            "All",
            "All",
            "All",
            "1997-03-04",
            "1997-03-04",
        ),
        (-5, None, None, None, None, None, "Ilvane", None, "1990-01-01"),
    ],
}
