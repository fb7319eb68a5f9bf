"""Small input tables covering edge cases and malformed data.

All names, values and malformed strings are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelfolio.queries.shared_sql import RATIO_NAMES
from tests.support import month

NAN, INF = float("nan"), float("inf")
MAX_INT32 = 2**31 - 1

MONTHS = [month(number, first_year=2014) for number in range(1, 55)]
SECURITIES = [*range(1, 19), -5, 2**62]
(
    CONSTANT,
    ALWAYS_HALTED,
    SHARE_CLASS_A,
    SHARE_CLASS_B,
    RUINED,
    NO_SECTOR,
    LATE_SECTOR,
) = range(1, 8)
ZERO_VECTOR, WITHOUT_RATIOS, WITHOUT_PRICES, LISTED_LATE = range(8, 12)
NO_RATIOS_MONTH = MONTHS[13]
NO_PRICES_MONTH = MONTHS[44]
NO_RETURNS_MONTH = MONTHS[29]

MALFORMED_NUMBERS = [
    "C",
    "NaN",
    "inf",
    "1d",
    "1e999",
    "0,05",
    "−.02",
    "٣",
    ".",
    "",
    ".05\n",
    "\t.1",
    None,
]
MALFORMED_DATES = [
    "31feb2015",
    "2016-03-31",
    "31mar16",
    "30june2015",
    "001jan2015",
    "31jan2015\n",
    "",
    None,
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all eight input tables to ``output_dir`` as Parquet files."""
    for name, table in build_edge_case_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def build_edge_case_tables() -> dict[str, pa.Table]:
    """Build all eight input tables with shuffled rows."""
    rng = random.Random(7)
    int64 = pa.int64()
    int32 = pa.int32()
    float64 = pa.float64()
    string = pa.string()
    date32 = pa.date32()
    id_fields = {"record_id": int64, "permno": int64}
    load_fields = {"loaded_at": pa.timestamp("us")}
    price_fields = {
        "date": string,
        "year": int32,
        "month": int32,
        "ret": string,
        "sic2": int32,
        "comnam": string,
    }
    ratio_fields = {
        "adate": string,
        "qdate": string,
        "public_date": string,
        **dict.fromkeys(RATIO_NAMES, float64),
    }
    line_fields = {"file_id": int64, "line_no": int64, "line_text": string}

    def build_table(rows: list, **fields: pa.DataType) -> pa.Table:
        records = [
            row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
            for row in rows
        ]
        rng.shuffle(records)
        return pa.Table.from_pylist(records, pa.schema(fields))

    return {
        "raw_prices": build_table(
            _generate_prices(rng),
            **id_fields,
            **price_fields,
            prc=float64,
            shrout=int64,
            **load_fields,
        ),
        "raw_ratios": build_table(
            _generate_ratios(rng), **id_fields, **ratio_fields, **load_fields
        ),
        "price_lines": build_table(_build_line_rows(PRICE_FILES), **line_fields),
        "ratio_lines": build_table(_build_line_rows(RATIO_FILES), **line_fields),
        "allocations": build_table(
            _generate_allocations(rng),
            portfolio_id=int64,
            buy_date=date32,
            permno=int64,
            weight=float64,
        ),
        "return_series": build_table(
            _generate_series(rng), series_id=int64, date=date32, ret=float64
        ),
        "trials": build_table(
            TRIAL_ROWS, run_id=int64, n=int32, f=int32, v=float64, k=int32
        ),
        "snapshot_requests": build_table(
            REQUEST_ROWS,
            request_id=int64,
            asof_date=date32,
            n_prices=int32,
            n_ratios=int32,
        ),
    }


def _format_vendor_date(month_end: date, rng: random.Random) -> str:
    text = f"{rng.choice([1, 9, 15, month_end.day])}{month_end:%b}{month_end.year:04}"
    return rng.choice([text.lower(), text.upper(), f"  {text} "])


def _simulate_delivery(rows: list[dict], rng: random.Random) -> list[dict]:
    """Assign record IDs and random load timestamps, then add duplicate records."""
    for record_id, row in enumerate(rows, start=-3):
        loaded_at = datetime(2014, 1, 1, 23, 59) + timedelta(days=rng.randrange(1800))
        row.update(record_id=record_id, loaded_at=loaded_at)
    return rows + rng.choices(rows, k=60) + rows[-12:] * 2


def _generate_prices(rng: random.Random) -> list[dict]:
    rows = []
    for month_end in MONTHS:
        shared_ret = f"{rng.gauss(0.03, 0.05):.6f}"
        ret_overrides = {
            CONSTANT: ".25",
            ALWAYS_HALTED: "B",
            SHARE_CLASS_A: shared_ret,
            SHARE_CLASS_B: shared_ret,
        }
        ret_overrides[RUINED] = {MONTHS[0]: "-1.5", MONTHS[20]: "-1"}.get(
            month_end, f"{rng.gauss(0, 0.1):.5E}"
        )
        sector_overrides = {
            NO_SECTOR: None,
            LATE_SECTOR: 20 if month_end.year > 2017 else None,
            ZERO_VECTOR: 0,
        }
        for permno in SECURITIES:
            is_unlisted = permno == WITHOUT_PRICES or (
                permno == LISTED_LATE and month_end.year < 2017
            )
            if is_unlisted or month_end == NO_PRICES_MONTH or rng.random() < 0.02:
                continue
            default_ret = f"{rng.gauss(0.01, 0.08):+.6f}".replace(
                "+0.", rng.choice([".", " 0.", "+0."])
            )
            default_ret = (
                rng.choice(MALFORMED_NUMBERS) if rng.random() < 0.06 else default_ret
            )
            default_sector = rng.choice([10 + permno % 3] * 8 + [None, 99])
            rows.append(
                {
                    "permno": permno,
                    "date": _format_vendor_date(month_end, rng),
                    "ret": (
                        None
                        if month_end == NO_RETURNS_MONTH
                        else ret_overrides.get(permno, default_ret)
                    ),
                    "sic2": sector_overrides.get(permno, default_sector),
                    "comnam": rng.choice(
                        ['TAB\tAND "QUOTE"', "TWO\nLINES\\", "Größe ", "", None]
                    ),
                    "prc": rng.choice(
                        [rng.uniform(-50, 200)] * 6 + [0.0, None, NAN, INF]
                    ),
                    "shrout": rng.choice([rng.randrange(1000, 9000)] * 6 + [None, -4]),
                }
            )
    rows += [
        {**row, "ret": rng.choice([None, ".0712"])}
        for row in rng.sample(rows[:400], 20)
    ]
    rows += [
        {"permno": 12, "date": text, "ret": "5."}
        for text in ("15jan1500", "1jan2023", "3may2400")
    ]
    rows += [{"permno": 13, "date": text, "ret": ".1"} for text in MALFORMED_DATES]
    rows += [
        {"permno": None, "date": text, "ret": ".1"} for text in ("31jan2015", "junk")
    ]
    return _simulate_delivery(rows, rng)


def _generate_ratios(rng: random.Random) -> list[dict]:
    def sample_ratio() -> float | None:
        if rng.random() < 0.004:
            return rng.choice([None, NAN, INF, -INF, 1e6])
        return round(rng.gauss(1, 2), rng.choice([0, 3]))

    rows = []
    for month_end in MONTHS[1:]:
        shared = {name: sample_ratio() for name in RATIO_NAMES}
        overrides = {
            SHARE_CLASS_A: shared,
            SHARE_CLASS_B: shared,
            ZERO_VECTOR: dict.fromkeys(RATIO_NAMES, 0.0),
        }
        for permno in SECURITIES:
            if permno != WITHOUT_RATIOS and month_end != NO_RATIOS_MONTH:
                values = overrides.get(permno) or {
                    name: sample_ratio() for name in RATIO_NAMES
                }
                key = {
                    "permno": permno,
                    "adate": "junk",
                    "public_date": _format_vendor_date(month_end, rng),
                }
                rows.append({**key, **values, "rd_sale": 0.0})
    rows += [
        {**row, "pe": rng.choice([None, row["pe"], 3.0])}
        for row in rng.sample(rows, 30)
    ]
    rows += [
        {**rows[0], "public_date": text} for text in ("28feb2031", *MALFORMED_DATES)
    ]
    rows += [{**rows[0], "permno": None}]
    return _simulate_delivery(rows, rng)


def _generate_allocations(rng: random.Random) -> list[tuple]:
    rows = []
    for portfolio_id in range(1, 9):
        for month_end in rng.sample(MONTHS, 12):
            buy_date = month_end - timedelta(
                days=rng.choice([0, 0, 1, 14, month_end.day - 1])
            )
            for permno in rng.sample([*SECURITIES, 777, None], rng.randrange(1, 9)):
                weight = rng.choice([rng.uniform(-1, 2)] * 8 + [0.0, None, NAN, INF])
                rows.append((portfolio_id, buy_date, permno, weight))
    rows += [(20, *row[1:]) for row in rows if row[0] == 1]
    rows += [(21, buy_date, None, 1.0) for buy_date in (MONTHS[3], MONTHS[50])]
    rows += [(22, MONTHS[5], 1, 1.0)]
    rows += [(23, date(2015, 3, day), 12, 0.5) for day in (2, 9, 30, 31)]
    rows += [
        (24, buy_date, 14, 0.3)
        for buy_date in (date(1400, 1, 1), MONTHS[2], date(2999, 1, 1))
    ]
    rows += [(25, buy_date, CONSTANT, 1.0) for buy_date in (MONTHS[41], MONTHS[43])]
    return rows + rng.choices(rows, k=40)


def _generate_series(rng: random.Random) -> list[tuple]:
    def sample_returns(count: int) -> list[float]:
        return [rng.gauss(0.01, 0.05) for _ in range(count)]

    duplicate_history = sample_returns(54)
    histories = [
        *(
            [rng.choice([ret] * 30 + [None, NAN, INF]) for ret in sample_returns(54)]
            for _ in range(12)
        ),
        *(sample_returns(count) for count in (1, 2, 3, 4)),
        duplicate_history,
        duplicate_history,
        [0.1] * 40,
        [None, NAN, -INF],
        sample_returns(5) + [0.013] * 14 + sample_returns(20),
        [-1.0, *sample_returns(15)],
        [-1.35, *sample_returns(15)],
        sample_returns(6) + [-1.0] + sample_returns(6),
        [0.0] * 30 + [0.0417],
    ]
    rows = [
        (series_id, month_end, ret)
        for series_id, history in enumerate(histories)
        for month_end, ret in zip(MONTHS, history, strict=False)
        if series_id > 11 or rng.random() > 0.05
    ]
    rows += [(99, date(2019, 1, 15), None), (99, date(2015, 6, 15), 0.0213)]
    return rows + rng.choices(rows, k=40)


def _build_line_rows(files: dict[int, list[str | None]]) -> list[tuple]:
    """Build one row per line, replacing pipes with tabs. ``None`` marks a missing line."""
    return [
        (file_id, line_no, text.replace("|", "\t"))
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


PRICE_FILES = {
    1: [
        "permno|date|ret|sic2\r",
        "1|31jan2014|.25|10\r",
        "12|28feb2014|NA|1234567890\r",
        "",
        "\r",
        " ",
        "\r\r",
        "13|31mar2014",
        "13|31mar2014|.1|10|extra",
        "13|31mar2014|.1|10|",
        "+13|31mar2014|.1",
        "１３|31mar2014|.1",
        "9999999999999999999|31mar2014|.1",
        "000500| 1APR2023 | -.02 |007",
        "500|30apr2023|.5\r\r",
        "14|31apr2014|.1",
        "permno|date|ret|sic2",
        "-- page 2 --",
    ],
    2: [
        " ret |ret|date|permno",
        ".11|.22|30apr2023|500",
        ".3||15feb2014|14",
        "|.1|1jan2014|2",
    ],
    3: ["permno|date|RET", "1|31jan2014|.9"],
    4: [None, "permno|date|ret", "1|31jan2014|.9"],
    5: ["", "1|31jan2014|.9"],
    6: ["permno|date|ret"],
}

RATIO_FILES = {
    1: [
        "permno|adate|qdate|public_date|bm|pe|quick_ratio\r",
        "12|x|y|28feb2014|.5|NA|1.5\r",
        "12|x|y|1feb2014|.6",
        "600|||30jun2023|NaN|.|",
        "12|x|y|28feb2014|1|2|3|4",
        "12|x|y|30feb2014|1|2|3",
        "id|x|y|28feb2014|1|2|3",
        "",
    ],
    2: [
        "BM|bm|bm||a.b `c`|größe|date|part|sic2|%41%|public_date|permno",
        "1|2|3|4|5|6|7|8|9|10|31mar2014|13",
        "1||3|4|5|6|7|8|9|10|28feb2014|12",
    ],
    3: ["permno|public_date", "14|31mar2014", "601|31mar2014"],
    4: ["permno|bm", "14|1"],
    5: [None, "14|31mar2014|1"],
}

TRIAL_ROWS = [
    (0, 3, 2, 0.5, 1),
    (1, 3, 2, 0.9, 1),
    (2, 2, 12, 0.999, 50),
    (3, 12, 5, 0.01, 3),
    (4, 1, 1, 0.5, 3),
    (5, 3, 0, 0.5, 3),
    (6, None, 1, 0.5, 3),
    (7, 3, 1, NAN, 3),
    (8, 3, 1, 1.0, 3),
    (9, 4, 3, 0.5, None),
    (10, MAX_INT32, 1, 0.5, 3),
    (11, 2, MAX_INT32, 0.5, 3),
]

REQUEST_ROWS = [
    (1, date(2015, 4, 15), 4, 2),
    (2, date(2015, 4, 15), 4, 2),
    (3, MONTHS[20], 1, 5),
    (4, MONTHS[20] + timedelta(days=1), 1, 1),
    (5, MONTHS[4], MAX_INT32, 9),
    (6, MONTHS[1], 1, 1),
    (7, date(9999, 12, 31), 3, 1),
    (8, None, 1, 1),
    (9, MONTHS[20], 0, 1),
    (10, MONTHS[20], 1, None),
    (11, MONTHS[46], 3, 1),
]
