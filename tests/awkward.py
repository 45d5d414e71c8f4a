"""Generate a synthetic export dominated by ties, nulls and deliberately corrupted values.

Values are sampled with a fixed seed from short lists of edge cases, so collisions are common too.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from checklake.schemas import (
    BOOLEAN,
    CHECK_FIELDS,
    DOUBLE,
    ITEM_FIELDS,
    LINE_FIELDS,
    STRING,
    TAX_FIELDS,
)
from tests import samples
from tests.samples import check, document, item, line, tax

DATES = [
    f"2025-{day}"
    for day in ("02-20", "02-27", "02-28", "03-01", "03-09", "03-09", "04-02")
]
BAD_DATES = [
    "",
    "2025-02-30",
    "0000-01-01",
    "2025-3-1",
    " 2025-03-01",
    "2025-03-01\n",
    "1/3/2025",
]
# 02:30 on March 9 does not exist in the test session's time zone (DST gap).
TIMES_OF_DAY = [
    "00:00:00",
    "02:30:00",
    "02:45:00",
    "07:30:00",
    "12:00:00",
    "12:00:01",
    "23:59:59",
]
BAD_TIMES = [
    "",
    "2025-03-01T24:00:00",
    "2025-03-01 12:00:00",
    "2025-03-01T12:00:00Z",
    "é",
    "😀",
]
AMOUNTS = [
    0.0,
    1.005,
    -1.005,
    2.675,
    0.125,
    10.0,
    11.0,
    11.01,
    11.02,
    -11.0,
    5e-05,
    0.0005,
    1e7,
]
BAD_AMOUNTS = [math.nan, math.inf, -math.inf, 1.5e14, 123456789012.345]
LABELS = ["", "  ", "007", 'say "hi"', "a\tb\r\nc", "寿司😀", "é", "é", "None", "\\"]
TAX_LISTS = ["1", "1,2", " 2 , 1 ", "", "01", "1 2", "x,1,1", "1234567890", "2\n"]
STORES = ["A", "A", "A", "a", "A ", "B", None]


class RandomDataGenerator(random.Random):
    def value(self, name: str, data_type):
        if self.random() < 0.08:
            return None
        use_bad_value = self.random() < 0.12
        if name.endswith("usDt"):
            return self.choice(BAD_DATES if use_bad_value else DATES)
        if name.endswith(("UTC", "Lcl")):
            timestamp = f"{self.choice(DATES[3:6])}T{self.choice(TIMES_OF_DAY)}"
            return self.choice(BAD_TIMES) if use_bad_value else timestamp
        if name.startswith("guestCheck"):
            return self.choice([-5, 2**62, *range(1, 40_000_000, 300_000)])
        if data_type == STRING:
            return self.choice(TAX_LISTS if name == "activeTaxes" else LABELS)
        if data_type == DOUBLE:
            return self.choice(BAD_AMOUNTS if use_bad_value else AMOUNTS)
        if data_type == BOOLEAN:
            return self.random() < (0.8 if name == "clsdFlag" else 0.3)
        if name == "miNum":
            return self.choice([1, 2, 3, 10, 20, self.randint(1, 30)])
        return self.choice([-1, 0, 2**31 - 1]) if use_bad_value else self.randint(1, 3)

    def record(self, fields: dict) -> dict:
        return {name: self.value(name, data_type) for name, data_type in fields.items()}

    def some(self, factory, max_size: int) -> list | None:
        if self.random() < 0.06:
            return None
        return [
            None if self.random() < 0.05 else factory()
            for _ in range(self.randint(0, max_size))
        ]

    def line(self) -> dict:
        menu_item = self.record(ITEM_FIELDS) if self.random() < 0.9 else None
        return self.record(LINE_FIELDS) | {"menuItem": menu_item}

    def check(self) -> dict:
        taxes = self.some(lambda: self.record(TAX_FIELDS), 3)
        return self.record(CHECK_FIELDS) | {
            "taxes": taxes,
            "detailLines": self.some(self.line, 8),
        }

    def documents(self, n: int) -> list[dict]:
        ingestion_dates = [
            date(2024, 12, 30) + timedelta(offset) for offset in (0, 1, 2, 4, 40, 41)
        ]
        return [
            {
                "doc_id": doc_id,
                "curUTC": self.choice(
                    [None, "", *(f"{d}T{t}" for d in DATES for t in TIMES_OF_DAY)]
                ),
                "locRef": self.choice(STORES),
                "ingestion_date": self.choice(ingestion_dates),
                "guestChecks": self.some(self.check, 8),
            }
            for doc_id in self.sample(range(-20, 1000), n)
        ]

    def table(self, fields: dict, n: int) -> list[dict]:
        rows = [self.record(fields) for _ in range(n)]
        return [*rows, *self.choices(rows, k=n // 4), {}, {}]


def _bronze_rows(generator: RandomDataGenerator) -> list[dict]:
    check_overflow_doc = document(check(1, chkNum=2**31), check(2))
    item_overflow_doc = document(
        check(3, detailLines=[line(menuItem=item(prcLvl=-(2**31) - 1))])
    )
    huge_rate_doc = document(check(7, taxes=[tax(taxRate=2**62, txblSlsTtl=1e9)]))
    empty_docs = [document(), document(guestChecks=None)]
    return [
        *generator.documents(90),
        *samples.make_bronze_rows(*empty_docs, day=date(2025, 1, 5), first_id=2000),
        *samples.make_bronze_rows(
            check_overflow_doc, huge_rate_doc, day=date(2025, 1, 6), first_id=2010
        ),
        *samples.make_bronze_rows(
            item_overflow_doc, day=date(2024, 12, 29), first_id=2020
        ),
    ]


def _drifted_rows() -> list[dict]:
    line_type_fields = {
        "discount": {"dscNum": 4},
        "tenderMedia": {"tmedNum": None},
        "errorCode": 9,
    }
    castable_checks = [
        check(
            1,
            gstCnt="2",
            dscTtl=-3.0,
            ocNum="-007.00",
            nonTxblSlsTtl="1.50",
            TblName="x",
        ),
        check(
            2,
            balDueTtl=12,
            detailLines=[line(aggQty=2.0, dtlOcNum="3", **line_type_fields), None],
        ),
        check(None, dscTtl=-(2.0**31), taxes=[None], detailLines=[line(menuItem=None)]),
        None,
    ]
    bad_strings = [
        "",
        "n/a",
        "2+1",
        " 2",
        "2\n",
        "+2",
        "1e2",
        "2.",
        ".5",
        "2.5",
        "2147483648",
        "٢",
    ]
    bad_numbers = [2.5, 2.0**31, math.nan, math.inf, 1e300]
    bad_checks = [check(3, gstCnt=text, nonTxblSlsTtl=text) for text in bad_strings]
    bad_checks += [check(4, dscTtl=number) for number in bad_numbers]
    fractional_qty_line = line(aggQty=0.5, dspQty=0.5)
    bad_nested_check = check(
        5, taxes=[None, tax(taxRate=7.5)], detailLines=[fractional_qty_line]
    )
    bad_error_code_check = check(6, detailLines=[line(errorCode=2**40)])
    batches = [
        castable_checks,
        [*castable_checks, *bad_checks],
        [bad_nested_check],
        [bad_error_code_check],
    ]
    return [
        row
        for i, checks in enumerate(batches)
        for row in samples.make_bronze_rows(
            document(*checks),
            document(*checks),
            day=date(2025, 4, 8 + i),
            first_id=10 * i,
        )
    ]


def _delivery_rows() -> list[dict]:
    def to_json(payload, **options) -> str:
        return json.dumps(payload, **options)

    valid_body = to_json(document(check(1), check(2, tipTtl=1.5)), indent=2)
    edge_amount_lines = [
        line(menuItem=item(inclTax=amount))
        for amount in (5e-05, 15, 0.000385, 1e16, -0.0)
    ]
    bodies_by_day = [
        [
            valid_body,
            valid_body,
            valid_body.replace("\n", "\r\n"),
            valid_body + " trailing words",
            valid_body[:-20],
            to_json(
                [document(check(3, tblName="寿司\n")), document(guestChecks=None), {}]
            ),
            to_json(
                document(
                    None, check(4, taxes=None, detailLines=[None, line(menuItem=None)])
                )
            ),
            to_json(
                document(check(5, gstCnt=2.0, tblName=7, detailLines=edge_amount_lines))
            ),
            '{"locRef": "first", "locRef": "last", "guestChecks": [{"chkNum": 1e2}]}',
        ],
        [
            None,
            "",
            " \r\n\t",
            "<html>down</html>",
            "[]",
            "null",
            "42",
            "{'a': 1}",
            '[{"a": 1}, 2]',
        ],
        [
            to_json(document(check(6, gstCnt="n/a"))),
            valid_body,
            '[{"a": 1}, null]',
            '{"status": 429}',
        ],
        [
            to_json(
                document(
                    check(7, TblName="x", tblname="y", tblName="z", TipTtl=1),
                    doc_id="own",
                )
            ),
            to_json(
                document(
                    check(8, taxes={"taxNum": 1}, extra={"list": [1, 2.5], "none": {}})
                )
            ),
            to_json(
                document(
                    check(9, taxes="none", extra={"list": [], "odd `key`": 10**20})
                )
            ),
            to_json(
                document(
                    guestChecks="closed", paging={"warnings": [{"code": 1}, "slow"]}
                )
            ),
            valid_body,
        ],
        [
            to_json(document(check(10, detailLines=[line(aggQty=3_000_000_000)]))),
            valid_body,
        ],
        [
            to_json(document(check(11, taxes=[], detailLines=[]))),
            to_json(document(check(12, taxes=[]))),
        ],
    ]
    start = datetime(2025, 3, 7, 23, 59, 59)
    return [
        {
            "file_id": 1000 - 50 * day - index,
            "folder": "store",
            "file_name": "checks.json",
            "arrived_at": start + timedelta(days=day, hours=-(index // 2)),
            "body": body,
        }
        for day, bodies in enumerate(bodies_by_day)
        for index, body in enumerate(bodies)
    ]


def _chain_block_rows() -> list[dict]:
    """Split files into 7-character blocks, two per `block_no`; the last arrive after midnight."""
    checks = (
        check(2**53 + 1, tblName='"}],[{\\', tipTtl=2),
        None,
        check(12.0, taxes=None, locRef=1),
    )
    full_body = json.dumps(
        [{"guestChecks": checks, "locRef": "寿司"}, {}, document(*checks)]
    )
    bodies = [
        full_body,
        full_body[:-1],
        json.dumps(document(*checks), indent=1),
        "[{}, 1]",
    ]
    return [
        {
            "block_id": 10_000 * file_id + start,
            "file_id": file_id,
            "arrived_at": datetime(2025, 5, 1 + file_id % 2, 23)
            + timedelta(minutes=start // 7),
            "block_no": 1 + start // 14,
            "text": body[start : start + 7],
        }
        for file_id, body in enumerate(bodies)
        for start in reversed(range(0, len(body), 7))
    ]


def write_export(output_dir: Path) -> str:
    generator = RandomDataGenerator(7)
    return samples.write_export(
        output_dir,
        raw_files=_delivery_rows(),
        raw_chain_blocks=_chain_block_rows(),
        bronze_docs=_bronze_rows(generator),
        bronze_drifted=_drifted_rows(),
        silver_guest_checks=generator.table(CHECK_FIELDS, 300),
        silver_taxes=generator.table(TAX_FIELDS, 100),
        silver_detail_lines=generator.table(LINE_FIELDS, 400),
        silver_menu_items=generator.table(ITEM_FIELDS, 200),
    )
