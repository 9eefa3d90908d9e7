"""Small synthetic versions of all input tables, designed to cover edge cases."""

import csv
import random
from datetime import date, datetime, timedelta

from tests.support import EXAMPLE_SETTINGS, arrow_schema

EARLY = datetime(2014, 8, 1)
LATE = datetime(2014, 10, 1, 5)

SIDECARS = {
    "batch/video/stream/d1/a.schema": "udate|pageviews",
    "batch/video/stream/z/.schema": "udate| country code |episodeid|\nuniquevisitors\r\n",
    "auto_upload/video/stream/.schema": "episodeid|udate",
    "batch/tv/streaming_qp/.schema": "udate|date|loanamount|uniqueguids",
    "batch/auction/checkouts_qp/.schema": (
        "params|path|domain|udate|countrycode|platform|gender|age|uniqueguids|extra"
    ),
    "batch/market/checkouts/.schema.txt": "udate|feed|path|PageViews|uniqueguids",
    "batch/market/checkouts/app/.schema": "udate",
    "batch/it's odd/na.mes/.schema": "Object_Key|a.b|select|x`y|month_start|batch|fields|t\tb|${x}",
    "batch/broken/blank/.schema": "udate|pageviews|",
    "batch/broken/twice/.schema": "udate|city|City",
    "batch/no/data/.schema": "",
}

_TRAFFIC = "|h|US|m|C|f|18|"

EARLY_FILES = {
    "batch/video/stream/d1/a.txt": [
        "2014-12-29|US|e1|100",
        "2014-12-29|US|e1|0",
        "|US|e1|1",
    ],
    "batch/video/stream/d1/b c+%20[1].txt.gz": [
        r"\N|US|e1|2",
        '2014-12-30|ÄÖÜ😀ß|"q",\\ |0',
    ],
    "batch/video/stream/d1/_hidden.txt": ["2014-12-31|US|hidden|"],
    "batch/video/stream/_tmp/.dot.txt.gz": ["2014-01-02||dot|+7"],
    "batch/video/stream/d1/at 12:30.txt": ["2014-01-03|\\N|colon|007"],
    "batch/video/stream/d1/plain.bz2": ["2014-01-04|US|not compressed|1"],
    "batch/video/stream/a/b/c/deep.txt": ["2014-01-05|US|deep|-3"],
    "batch/video/stream/d1/empty.txt": [],
    "batch/video/stream/d1/empty.gz": [],
    "batch/video/stream/d1/_SUCCESS": ["not data"],
    "batch/video/stream/d1/.a.txt.crc": [],
    "batch/video/stream/d1/": [],
    "batch/video//d1/lost.txt": ["2014-01-06|US|lost|1"],
    "batch/video/stream//lost.txt": ["2014-01-06|US|lost|1"],
    "auto_upload/video/stream/d2/a.txt": [
        "|US|e1|1",
        "2014-12-29|US|e1|0",
        "2014-12-29|US|e1|100",
    ],
    "batch/Video/stream/d1/a.txt": [f"1582-10-10{_TRAFFIC}2147483647|2147483647"],
    "auto_upload/Video/stream/d1/a.txt": [f"9999-12-31{_TRAFFIC}-2147483648|"],
    "batch/tv/streaming_qp/d1/a.txt": ["2014-03-02|2014-03-01|7|1"],
    "auto_upload/tv/streaming_qp/d1/a.txt": ["2014-03-02|2014-03-01|+007|2"],
    "batch/auction/checkouts_qp/d1/a.txt": [
        "success|/xo/view|mbuy.auction.example|2014-05-01|US|m|f|18|3|x",
        r"success|/xo/view|\N||US|m|f|18||x",
        "SUCCESS|/xo/view|www|2014-05-01|US|m|f|18|5|x",
    ],
    "auto_upload/auction/checkouts_qp/d1/nothing.txt": [],
    "batch/market/checkouts/d1/a.txt": [
        "2014-05-01|own|/a|many|1",
        "",
        "2014-3-7|own|/a|1|1",
    ],
    "batch/market/checkouts/d1/.early": [
        "2014-05-02|own|/hidden|1|1",
        "hidden and bad",
    ],
    "batch/market/checkouts/app/d1/a.txt": [
        "2014-05-01|own|/nested|1|1",
        "2014-05-01",
        "",
    ],
    "batch/it's odd/na.mes/d1/a.txt": ["1|2|3|4|5|6|7|8|9"] * 2,
    "auto_upload/it's odd/na.mes/d1/a.txt": ["1|2|3|4|5|6|7|8|9"] * 2,
    "batch/_under/score/d1/a.txt": [f"2014-06-01{_TRAFFIC}1|1"],
    "auto_upload/_under/score/d1/a.txt": [f"2014-06-02{_TRAFFIC}1|1"],
    "batch/broken/blank/d1/a.txt": ["2014-01-01|1|"],
    "auto_upload/broken/blank/d1/a.txt": ["2014-01-01|1|"],
    "batch/broken/twice/d1/a.txt": [],
    "auto_upload/not/listed/d1/a.txt": ["anything"],
    "Batch/video/stream/d1/a.txt": ["2014-12-29|US|e1|100"],
    "batch/readme.txt": [],
    "manifest.json": [],
}

LATE_FILES = {
    "auto_upload/market/checkouts/d2/b.txt.gz": [
        "2014-11-01|own|/b|1|2",
        "2014-11-01|own|/b|1|2",
    ],
    "auto_upload/market/checkouts/d2/_late": ["2014-11-02|own|/hidden|1|3"],
    "auto_upload/_under/score/d2/spoiled.txt": [
        f"2014-02-30{_TRAFFIC}1|1",
        f"2014{_TRAFFIC} 7|12.5",
        f"2014-06-03{_TRAFFIC}3000000000|1",
        f"2014-06-03{_TRAFFIC}٧|1",
        "2014-06-03|h|TOOLONG|m|C|f|18|1|1",
        f"2014-06-03{_TRAFFIC}1|1|",
    ],
}

QUOTED_SIDECARS = {
    "batch/outlet/checkouts/.schema": "path|udate|countrycode|uniqueguids"
}

QUOTED_FILES = {
    "batch/outlet/checkouts/d1/a.txt": [
        '"/a|""b"""|"2014-05-01"|"\\N"|"+1"',
        '\\N|""|""|',
        "",
    ],
    "batch/outlet/checkouts/_d/.b.gz": [
        'a"b|2014-05-01| "x"|1',
        '"open|2014-05-01|US|1',
        '"|"',
    ],
    "auto_upload/outlet/checkouts/d2/_c": [
        '"a"b|||',
        '||"TOOLONG"|x',
        '|"\\N"||',
        '|||"1" ',
    ],
    "auto_upload/outlet/checkouts/d2/_SUCCESS": ["not data"],
}

ALLOWLIST = [
    "Video$stream",
    "it's odd$na.mes",
    "_under$score",
    "broken$blank",
    "never$sent",
] * 2

VALUES = {
    "feed": ["batch", "auto_upload"],
    "topic": ["auction", "Auction", "é"],
    "countrycode": ["US", "us", "", None],
    "city": ["Öde", " öde", "Öde ", None],
    "platform": ["mobile", "Mobile", None],
    "gender": ["f", None],
    "episodeid": ["e1", "E1", "～", "😀", None],
    "domain": [
        "mbuy.auction.example",
        "PAY.auction.test",
        "order2.auction.example",
        "",
        None,
    ],
    "path": [
        "/xo/view",
        "/Xsparkrop/orderconfirm",
        "/frontend/payment/success",
        "",
        None,
    ],
    "params": ["success", "SUCCESS", "", None],
    "loanamount": [2_000_000_000, 1000, 0, None],
    "creditscore": ["good", None],
    "approved": ["yes", "YES", "No", "yes ", "", None],
    "uniquevisitors": [0, 0, 1, 10, 11, 2000, -5, None],
    "uniqueguids": [0, 1, 2, -1, None],
    "pageviews": [1, 2_000_000_000, None],
}

DAYS = [
    *(date(2014, 12, 26) + timedelta(days=n) for n in range(7)),
    *(date(2014, 7, 14) + timedelta(weeks=n) for n in range(5)),
    *(date(2014, 1, 1), date(2014, 1, 2), date(2014, 11, 2), date(2013, 12, 31), None),
]

ARRIVALS = [
    datetime(2014, 7, 24, 23, 59, 59),
    datetime(2014, 8, 5, 5),
    datetime(2014, 9, 30, 4, 59, 59, 999_999),
    datetime(2014, 11, 1),
    datetime(2014, 12, 30, 4),
    datetime(2015, 1, 2),
]


def _typed_rows(table: str) -> list[dict]:
    """Generate rows with repeated keys and varying measures, a skewed key and exact duplicates."""
    rng = random.Random(table)
    value_pools = VALUES | {"date": DAYS, "udate": DAYS, "delivered_at": ARRIVALS}
    non_key_columns = (
        "feed",
        "delivered_at",
        "uniquevisitors",
        "uniqueguids",
        "pageviews",
    )

    def sample_values(columns) -> dict:
        return {name: rng.choice(value_pools.get(name, [None])) for name in columns}

    keys = [sample_values(arrow_schema(table).names) for _ in range(80)]
    rows = [
        key | sample_values(non_key_columns)
        for key in rng.choices(keys, k=160) + keys[:1] * 80
    ]
    return rows + rows[:20]


def _read_settings_csv(name: str) -> list[dict]:
    with open(f"{EXAMPLE_SETTINGS}/{name}.csv", encoding="utf-8") as file:
        return [
            {key: value or None for key, value in row.items()}
            for row in csv.DictReader(file)
        ]


def tables() -> dict[str, list[dict]]:
    files = EARLY_FILES | LATE_FILES
    unlisted_files = {"batch/video/stream/d1/unlisted.txt": ["not in the listing"]}
    typed_tables = (
        "video_stream",
        "tv_streaming",
        "checkout_hits",
        "site_traffic",
        "loan_applications",
    )
    return {
        "feed_objects": [
            {
                "object_key": key,
                "size_bytes": len(files.get(key, ())),
                "modified_at": LATE if key in LATE_FILES else EARLY,
            }
            for key in (*SIDECARS, *files)
        ],
        "feed_sidecars": [
            {"object_key": key, "body": body} for key, body in SIDECARS.items()
        ],
        "feed_lines": [
            {"object_key": key, "line_no": index * 50_001 - 7, "line": line}
            for key, lines in (files | unlisted_files).items()
            for index, line in enumerate(lines)
        ],
        "quoted_objects": [
            {"object_key": key, "size_bytes": 1, "modified_at": EARLY}
            for key in (*QUOTED_SIDECARS, *QUOTED_FILES)
        ],
        "quoted_sidecars": [
            {"object_key": k, "body": body} for k, body in QUOTED_SIDECARS.items()
        ],
        "quoted_lines": [
            {"object_key": key, "line_no": index, "line": line}
            for key, lines in QUOTED_FILES.items()
            for index, line in enumerate(lines)
        ],
        "column_types": _read_settings_csv("column_types"),
        "upload_allowlist": _read_settings_csv("upload_allowlist")
        + [{"table_name": n} for n in ALLOWLIST],
        "checkout_rules": [
            r | {"rule_id": int(r["rule_id"])}
            for r in _read_settings_csv("checkout_rules")
        ],
        **{name: _typed_rows(name) for name in typed_tables},
    }
