"""Small input tables with many edge cases. All names and corrupted files are synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.helpers import HEADER, write_tables

INT64_MAX, INT64_MIN = 2**63 - 1, -(2**63)

IDS = [
    None,
    None,
    0,
    0,
    -5,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    INT64_MAX,
    INT64_MIN,
]
NAMES = [
    None,
    "",
    " ",
    "null",
    "Unknown",
    "Ada Ost",
    "ADA OST ",
    "Ost, Ada",
    'Bo "B" Lind',
    '"',
]
NAMES += [
    "𠮷" * 100,
    "𠮷" * 101,
    "x" * 100 + " ",
    "back\\slash\\",
    "#hash",
    "Weiß",
    "WEISS",
]
DEPARTMENTS = [
    None,
    "",
    " ",
    "Ops",
    "OPS",
    "ops ",
    " Ops",
    "Ops\N{NO-BREAK SPACE}",
    "Opz",
    "Straße",
]
DEPARTMENTS += [
    "STRASSE",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Склад",
    "A, B",
    "d" * 100,
    "d" * 101,
]
LOCATIONS = [None, "", "Oslo", "OSLO", "Lima", "l" * 100, "l" * 101, 'say "hi"\\']
SALARIES = [None, 0, -700, 2**55 + 1, 90_000, 90_000]
DATES = [
    None,
    "",
    "2020-02-29",
    "2021-02-29",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
]
DATES += [
    "2020-2-3",
    "03/02/2020",
    "2020-02-03 ",
    "2020-02-03T00:00:00",
    "２０２０-02-03",
    "j" * 50,
    "j" * 51,
]
NUMERIC_STRINGS = [
    "",
    " ",
    "08",
    "8",
    "+8",
    "-0",
    " 9",
    "9 ",
    "1.5",
    "1e3",
    "1,000",
    "1_000",
    "TMP-1",
    "١٢",
    "-",
]
NUMERIC_STRINGS += [str(INT64_MAX), str(INT64_MAX + 1), str(INT64_MIN), "0" * 30 + "7"]

# The DST gap and overlap in Los Angeles, and both sides of the ingest date boundaries.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30, 0, 120_000),
    datetime(2024, 1, 11),
]
TIMESTAMPS += [
    datetime(2024, 1, 10, 23, 59, 59, 999_999),
    datetime(2024, 1, 21),
    datetime(1969, 12, 31, 23, 0, 0, 1),
]
DELAYS = [
    timedelta(0),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(days=-400),
]
DELAYS += [timedelta(hours=48), timedelta(hours=48, microseconds=1)]

# Strings that only the feeds can contain, and boundary values for `row_seq` and timestamps.
CONTROL_CHAR_STRINGS = [
    "a\nb",
    "tab\there",
    "nul\0x",
    "\r",
    "\N{LINE SEPARATOR}",
    "\\u0041",
    "%s",
]
BOUNDARY_TIMESTAMPS = {
    INT64_MIN: datetime(1, 1, 1),
    INT64_MAX: datetime(9999, 12, 28, 23, 59, 59, 999_999),
}

HEADERS = [HEADER] * 4 + [
    "emp_id,department,name,salary,joining_date",
    '"emp_id","name",department,salary,joining_date',
    "emp_id,name,department,salary,name,shift,shift",
    "EMP_ID, name,,salary",
    "salary",
]
CSV_EDGE_CASES = [
    "",
    "",
    " \n\r\n  ",
    HEADER,
    f"\n \n{HEADER}\r\n",
    f'{HEADER}\n{HEADER}\n,,,,\n""\n,\n77,Cut sho',
]
JSON_EDGE_CASES = [
    "",
    " ",
    "[]",
    " [ ]\n",
    "[{}]",
    "null",
    '{"dept_name": "Ops"}',
    '[{"dept_name": "Ops"}, 1]',
]
JSON_EDGE_CASES += [
    '[{"dept_name": "Ops"}, null]',
    '[{"dept_name": "Ops"}, {"dept',
    '[{"dept_name": "Ops"}] x',
]
JSON_EDGE_CASES += [
    '[{"dept_name": "Ops"}],[]',
    '[[{"dept_name": "Ops"}]]',
    "[{'dept_name': 'Ops'}]",
]
JSON_NUMBERS = [
    None,
    1,
    2,
    3,
    -4,
    2.0,
    2.5,
    1e30,
    "7",
    True,
    [1],
    INT64_MAX,
    INT64_MAX + 1,
]


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def odd_or(self, edge_cases, default):
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.45 else default
        )

    def employee(self):
        randrange = self.random.randrange
        return {
            "emp_id": self.odd_or(IDS, randrange(1, 300)),
            "name": self.odd_or(NAMES, f"Person {randrange(60)}"),
            "department": self.odd_or(DEPARTMENTS, f"Team {randrange(4)}"),
            "salary": self.odd_or(SALARIES, randrange(400, 600) * 100),
            "joining_date": self.odd_or(
                DATES, f"202{randrange(3)}-0{randrange(1, 4)}-15"
            ),
        }

    def feed_record(self, row_seq):
        landed_at = self.odd_or(
            TIMESTAMPS,
            datetime(2024, 1, 1) + timedelta(hours=self.random.randrange(400)),
        )
        exported_at = self.random.choice(
            [None, *(landed_at - delay for delay in DELAYS)]
        )
        source_system = self.random.choice([None, "", "api", "api", "sftp"])
        timestamps = {"exported_at": exported_at, "landed_at": landed_at}
        return {
            "row_seq": row_seq,
            **self.employee(),
            "source_system": source_system,
            **timestamps,
        }

    def department(self):
        randrange = self.random.randrange
        return {
            "dept_id": self.odd_or(IDS, randrange(1, 90)),
            "dept_name": self.odd_or(DEPARTMENTS, f"team {randrange(1, 25)}"),
            "location": self.random.choice(LOCATIONS),
            "budget": self.odd_or([None, 0, -1], randrange(1, 900) * 1000),
        }

    def csv_file(self):
        def format_field(value):
            text = "" if value is None else str(value)
            needs_quotes = "," in text or '"' in text or self.random.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        def make_line():
            record = self.employee()
            for name in ("emp_id", "salary"):
                record[name] = self.odd_or(NUMERIC_STRINGS, record[name])
            values = [*record.values(), "night", "more"][
                : self.random.choice([5] * 8 + [1, 3, 4, 6, 7])
            ]
            return self.random.choice(
                [",".join(map(format_field, values))] * 12 + ["", "  "]
            )

        lines = [
            self.random.choice(HEADERS),
            *(make_line() for _ in range(self.random.randrange(60))),
        ]
        line_ending = self.random.choice(["\n", "\r\n"])
        return line_ending.join(lines) + self.random.choice(["", line_ending])

    def json_file(self):
        def make_record():
            values = self.department()
            for name in ("dept_id", "budget"):
                values[name] = self.odd_or(JSON_NUMBERS, values[name])
            extra_fields = {
                "Budget": 1,
                "a.b": 0.5,
                "": None,
                "site": {"x": [1]},
                "tags": [],
                "open": False,
            }
            pairs = [
                pair
                for pair in (values | extra_fields).items()
                if self.random.random() < 0.8
            ]
            return dict(self.random.sample(pairs, len(pairs)))

        records = [make_record() for _ in range(self.random.randrange(1, 15))]
        json_options = {
            "indent": self.random.choice([None, 2]),
            "ensure_ascii": self.random.random() < 0.5,
        }
        return json.dumps(records, **json_options)

    def files(self, contents, file_ids):
        return [
            {
                "file_id": file_id,
                "source_system": self.random.choice([None, "api"]),
                "dropped_at": self.random.choice(TIMESTAMPS),
                "content": content,
            }
            for file_id, content in zip(
                self.random.sample(file_ids, len(contents)), contents
            )
        ]

    def manifest_entry(self, entry_id):
        raw_keys = [
            "raw/a.csv",
            "raw/A.csv",
            "raw/ü b/100%+.csv.gz",
            *(f"raw/{n}/x.json" for n in range(15)),
        ]
        due_at = self.random.choice(TIMESTAMPS) - self.random.choice(DELAYS)
        return {
            "entry_id": entry_id,
            "file_id": self.random.randrange(-15, 50),
            "raw_key": self.random.choice(raw_keys),
            "due_at": self.random.choice([None, due_at, due_at, due_at]),
        }

    def loaded_row(self, record):
        row = {
            **record,
            **self.department(),
            "ingestion_timestamp": "2023-12-30 02:00:00",
        }
        row["department"] = row["department"] and row["department"].upper()
        return {
            name: None if len(str(value)) > 50 else value for name, value in row.items()
        }


def write_edge_case_tables(folder, seed=1):
    generator = EdgeCaseGenerator(seed)
    choice = generator.random.choice
    sample = generator.random.sample
    employees = [
        generator.feed_record(row_seq) for row_seq in sample(range(-500, 5000), 700)
    ]
    departments = [
        {
            "row_seq": row_seq,
            **generator.department(),
            "exported_at": choice([None, *TIMESTAMPS]),
        }
        for row_seq in sample(range(-50, 500), 70)
    ]
    csv_files = [generator.csv_file() for _ in range(18)]
    json_files = [generator.json_file() for _ in range(9)]
    warehouse_rows = [
        generator.loaded_row(record)
        for record in employees[::3] + [generator.employee() for _ in range(40)]
    ]
    employees += [
        {
            **generator.feed_record(row_seq),
            "emp_id": row_seq,
            "name": text,
            "department": text,
        }
        for row_seq, text in enumerate(CONTROL_CHAR_STRINGS, start=6000)
    ]
    employees += [
        {**generator.feed_record(n), "exported_at": ts, "landed_at": ts}
        for n, ts in BOUNDARY_TIMESTAMPS.items()
    ]
    departments += [
        {"row_seq": n, "dept_name": text, "location": text}
        for n, text in enumerate(CONTROL_CHAR_STRINGS, 600)
    ]
    return write_tables(
        folder,
        employees=employees,
        departments=departments,
        employee_files=generator.files(
            csv_files + csv_files[:2] + CSV_EDGE_CASES, range(-12, 25)
        ),
        department_files=generator.files(
            json_files + json_files[:1] + JSON_EDGE_CASES, range(8, 40)
        ),
        upload_manifest=[
            generator.manifest_entry(entry_id)
            for entry_id in sample(range(-20, 300), 80)
        ],
        warehouse_employees=warehouse_rows + warehouse_rows[:25] + [{}, {}],
    )
