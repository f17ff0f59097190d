"""Generate a synthetic dataset with frequent key collisions and deliberately malformed records.

Many requests share a few users, sessions and timestamps, so ties, duplicates, reused IDs and values
on time limit boundaries are common. The data is skewed: one user and one session each account for
about a third of it.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from logloom.messages import FAMILIES, IGNORED_TEMPLATES, TEMPLATES, Kind
from logloom.schema import PROMOTED_KEYS
from logloom.sources.tables import TABLES
from tests.builders import make_arrow_table, uuid_of

_SERVED_TEMPLATE = "Request served. Status:{Status} Elapsed:{Elapsed:N0}"
_MESSAGE_SEQUENCES = [
    *(list(family.roles.values()) for family in (FAMILIES[0], *FAMILIES)),
    [Kind.HINTS_SEARCH, Kind.HINTS_FOUND],
    [Kind.LOGIN, _SERVED_TEMPLATE],
    [Kind.UNAUTHORIZED] * 5,
    [Kind.CONCEPT_CHILDREN, Kind.REDCAP_EXPORT, Kind.QUERY_DELETE],
    [
        None,
        "",
        "{{Id}} {@Error} {Terms:l} {} {",
        " cte sqlstatement:{sql}",
        IGNORED_TEMPLATES[0],
    ],
]
_TEXTS = [
    "a b",
    " A\tB ",
    "",
    "{",
    '{"a": 1}',
    "[]",
    "größe",
    7,
    1.5,
    True,
    None,
    [1],
    {"a": 1},
]
_NUMBERS = [
    0,
    3,
    5,
    12,
    14,
    900,
    "12",
    "007",
    -4,
    2**31,
    "n/a",
    "",
    " 5",
    12.5,
    None,
    [5],
]
_FLAGS = [True, False, 1, 0, "true", "0", "True", 2, None]
_URNS = ["urn:portal:query:{}:h", "urn:portal:query:{}", "x urn:portal:query: {}:a:b"]
_TIMES = [
    "2024-03-10T02:30:00",
    "2024-03-09T23:59:59.9999999-05:00",
    "2024-04-07T00:00:00Z",
    "2024-02-30T00:00:00",
    "0001-01-01T00:00:00",
    "2024-03-10",
    None,
]
_ERRORS = [
    "Lock on 'a 1'  lost to 12\r\n  at line 3",
    f"Cohort {uuid_of(1).upper()} isn't there",
    " ANN is not a Portal user. is not a Portal user",
    "ann is not a Portal user.",
    "is not a Portal user.",
    "\nlate",
    None,
    {"Code": 1},
]
_STATEMENTS = [
    "SELECT a1 FROM mart.x WHERE b = 'it''s FROM no.table' AND c > 1.5",
    "select  a1 from Mart.X\njoin db.mart.y ON 12 WHERE b = 'open",
    "SELECT 1 FROM picked xFROM a.b",
    None,
]


class _LogGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def uuid(self):
        valid_uuid = uuid_of(self.random.randrange(12))
        return self.pick(
            [valid_uuid] * 6 + [valid_uuid.upper(), valid_uuid[:-1], "", None]
        )

    def many(self, factory):
        elements = [factory() for _ in range(self.random.randint(1, 3))]
        return self.pick(
            [elements] * 12 + [[], [None, 3, *elements], elements[0], {}, None, "x"]
        )

    def time(self) -> datetime:
        # 2024-03-10 is a DST transition in New York, so one local hour does not exist.
        base_time = datetime(2024, 3, 10, 1, 55) + timedelta(
            self.pick([0, 0, 0, 1, 2, 7, 27, 28, 29])
        )
        return base_time + timedelta(minutes=self.pick([0, 0, 1, 5, 5, 35, 65]))

    def item(self) -> dict:
        urn = self.pick(["urn:portal:concept:a"] * 3 + ["urn:portal:query:a", None])
        bounds = self.pick([[], [1], [2.5, "9"], [None, 1], None])
        return {
            "Index": self.pick(_NUMBERS),
            "Resource": {"Id": self.uuid(), "UniversalId": urn},
            "NumericFilter": self.pick(
                [None, {"FilterType": "Above", "Filter": bounds}]
            ),
        }

    def sub_panel(self) -> dict:
        return {
            "IncludeSubPanel": self.pick(_FLAGS),
            "MinimumCount": self.pick(_NUMBERS),
            "JoinSequence": {
                "SequenceType": self.pick(_TEXTS),
                "Increment": self.pick(_NUMBERS),
            },
            "PanelItems": self.many(self.item),
        }

    def panel(self) -> dict:
        bounds = {
            key: {"Date": self.pick(_TIMES), "Increment": -1}
            for key in ("Start", "End")
        }
        return {
            "IncludePanel": self.pick(_FLAGS),
            "DateFilter": self.pick([bounds, {}, None, "x"]),
            "SubPanels": self.many(self.sub_panel),
        }

    def context(self) -> dict:
        return {
            "DatasetId": self.uuid(),
            "Shape": self.pick(_TEXTS),
            "CompiledQuery": self.pick(_STATEMENTS),
            "Parameters": [
                {"Value": self.pick(_TIMES)} for _ in range(self.random.randrange(4))
            ],
            "DatasetQuery": {
                key: self.pick(["a", "b", None]) for key in ("Name", "Category")
            },
        }

    def attestation(self) -> dict:
        document = {"ExpirationDate": self.pick(_TIMES), "Title": self.pick(_TEXTS)}
        return {"IsIdentified": self.pick([True, *_FLAGS]), "Documentation": document}

    def properties(self, kind: str | None) -> dict:
        urn = self.pick(_URNS)
        numeric_keys = ("Patients", "Records", "Exported", "Total", "Status", "Elapsed")
        return {
            **{name: self.pick(_NUMBERS) for name in numeric_keys},
            **{
                name: self.pick(_TEXTS)
                for name in ("Terms", "Project", "Id", "QueryRef", "user")
            },
            **{name: self.uuid() for name in ("QueryId", "DatasetRef", "Parent")},
            "Query": (
                urn.format(self.uuid()) if kind == Kind.QUERY_DELETE else self.uuid()
            ),
            "Force": self.pick(_FLAGS),
            "Error": self.pick(_ERRORS),
            "Sql": self.pick(_STATEMENTS),
            "Cohort": {"Count": self.pick(_NUMBERS)},
            "Payload": {"Ver": self.pick(_NUMBERS), "Name": self.pick(_TEXTS)},
            "Hints": self.many(lambda: {"Text": "t", "ConceptId": None}),
            "Context": self.many(self.context),
            "Attestation": self.many(self.attestation),
            "DTO": (
                {"Panels": self.many(self.panel)} if kind == Kind.COUNT_START else None
            ),
        }

    def request(self, index: int) -> list[dict]:
        start_time = self.time()
        context = {
            "request_id": f"r{index - self.pick([0] * 9 + [1])}",
            "session_id": f"s{self.pick([0, self.random.randrange(40), index])}",
            "connection_id": f"c{self.random.randrange(500)}",
            "user_name": self.pick(["ann", "ann", "ANN", "bo", "Émile", ""]),
            "request_path": self.pick(
                ["/a/12/", f"/A/{uuid_of(1)}?x=/1", "/a/1/2b/3", "/", "7"]
            ),
            "source_context": self.pick(["web", "core"]),
        }
        entries = []
        for kind in self.pick(_MESSAGE_SEQUENCES):
            delay = timedelta(
                seconds=self.pick([0, 0, 0.0009, 0.045, 1, 10, 10.000001, 3600, -1])
            )
            text = json.dumps(self.properties(kind), indent=self.pick([None, None, 1]))
            entry = {
                **context,
                "logged_at": start_time + delay,
                "log_level": self.pick(["Information"] * 6 + ["ERROR", "Fatal"]),
                "message_template": TEMPLATES.get(kind, kind),
                "properties_json": self.pick(
                    [text] * 30 + [text[:-9], text + "]", "[1]", ""]
                ),
                "renderings_json": self.pick(
                    ['{"Elapsed": [{"Rendering": "1,2"}]}', "{", None]
                ),
            }
            entry = {
                name: value
                for name, value in entry.items()
                if self.random.random() > 0.03
            }
            is_failure = str(kind).endswith("failed")
            entries += [entry] * self.pick(
                [0, 0, 0, 1] if is_failure else [0, 1, 1, 1, 1, 1, 2]
            )
        return entries

    def record(self, entry: dict) -> str:
        placeholder = self.pick([" ", "\u00a0", 5])
        promoted = {
            key: entry.get(name, placeholder) for name, key in PROMOTED_KEYS.items()
        }
        timestamp = f"{entry.get('logged_at', self.time()).isoformat()}{self.pick(['', 'Z', '-00:30'])}"
        fields = {
            "Timestamp": self.pick([timestamp] * 12 + _TIMES[:4] + [5]),
            "MessageTemplate": entry.get("message_template"),
            "Properties": self.pick(
                [{**promoted, "Sql": '}{"Timestamp":'}] * 20 + [None, [], "{}"]
            ),
            "Renderings": self.pick([None, {"a": [{"Timestamp": 1}]}]),
        }
        text = json.dumps(fields, ensure_ascii=False)
        return self.pick([text] * 20 + [text[:-3], f"{text} junk", f" {text}\r"])


def write_tables(output_dir: Path, requests: int, seed: int = 1) -> str:
    """Write all input tables to ``output_dir``. With zero requests, only lookup tables have rows."""
    generator = _LogGenerator(seed)
    entries = [entry for index in range(requests) for entry in generator.request(index)]
    generator.random.shuffle(entries)
    records = [generator.record(entry) for entry in entries]

    def make_file_row(index: int) -> dict:
        day = generator.pick(["09", "09", "10"])
        suffix = generator.pick([".log"] * 5 + [".LOG", ".log.tmp"])
        header, separator = generator.pick(
            ["", "\ufeff", "# opened\n", "\n\n"]
        ), generator.pick(["", "\n", "\r\n"])
        return {
            "file_name": f"api-202411{day}-{index}{suffix}",
            "modified_at": generator.time(),
            "file_text": header
            + separator.join(generator.random.sample(records, generator.pick([0, 90]))),
        }

    def make_file_rows(count: int) -> list[dict]:
        return [make_file_row(index) for index in range(count)]

    lines = [
        {
            "line_id": index,
            "file_name": f"feed-{index % 3}.log",
            "line_no": generator.random.randrange(1, 600),
            "received_at": generator.time(),
            "line_text": generator.pick([text] * 20 + [None, " ", text + text]),
        }
        for index, text in enumerate(records)
    ]
    parents = {0: None, 1: 0, 2: 1, 3: 2, 4: 2, 5: 99, 6: 7, 7: 8, 8: 6, 9: 8, 20: 20}
    tables = {
        "usage_log": [
            {**entry, "entry_id": f"{n:08x}"} for n, entry in enumerate(entries)
        ],
        "analyst_log": [
            {**entry, "entry_id": f"a{index}-{n}"}
            for index in range(requests // 4)
            for n, entry in enumerate(_LogGenerator(-index).request(index))
        ],
        "source_files": make_file_rows(requests // 10),
        "remote_files": make_file_rows(requests // 10),
        "archived_files": make_file_rows(requests // 40),
        "log_lines": lines + lines[::7],
        "message_kinds": [
            {"message_template": t, "event_kind": k} for k, t in TEMPLATES.items()
        ],
        "concepts": [
            {
                "concept_id": uuid_of(n),
                "parent_id": None if parent is None else uuid_of(parent),
            }
            for n, parent in parents.items()
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
