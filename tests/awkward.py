"""Generate a small edge-case dataset covering all input tables.

All data is synthetic, including the corrupted lines. Values are sampled from short lists of edge cases
so that nulls, ties, duplicates and boundary timestamps frequently occur together.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from docketry import schemas
from docketry.schemas import Table

DAY = 86_400
NEW_YEAR_2024 = 1_704_067_200
NEW_YEAR_2025 = 1_735_689_600
ABSENT = object()

ENVIRONMENTS = ["prod"] * 6 + ["staging", "sand box/é"]
DOCUMENT_IDS = [f"d{number}" for number in range(70)] + ["d1"] * 25
DOCUMENT_IDS += ["", " ", "D1", "unknown", "ü", "\U0001f600", "\uffee"]
FIRMS = [
    "Acme Law",
    "ACME LAW ",
    "Acme Lav",
    "Bolt & Co.",
    "Bolt Co",
    "Zoë\tLLP",
    'Say "hi",\r\nInc\\',
]
FIRMS += ["", "***", None]
CLAIMS = ["AB-12", "ab 12", "AB-13", "7", "TBD", "", None] + [
    f"C{number}" for number in range(12)
]
NAMES = ["Ann Lee", "ann lee", "Bo Li", " Bo Li", "Émile Roy", "", None]
TEMPLATE_IDS = ["t1", "t2", "t3", "t4", "t5", " ", ""]
TIME_OFFSETS = [
    0,
    0,
    1,
    -1,
    300,
    301,
    -300,
    1_800,
    1_801,
    14 * DAY,
    14 * DAY + 1,
    30 * DAY,
    31 * DAY,
    90 * DAY,
    365 * DAY,
]
INVALID_NUMBERS = [
    "3d",
    "NaN",
    "Infinity",
    "",
    " ",
    "0x10",
    "1_000",
    "١٢",
    "1e999",
    True,
    [],
    {},
    {"N": "1"},
    None,
]
LIMITS = [
    25_000.0,
    25_000.0,
    50_000.0,
    0.5,
    0.0,
    -1.0,
    float("nan"),
    float("inf"),
    None,
]


class _RandomDataGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases, odds: float = 0.1):
        return self.choice(edge_cases) if self.random() < odds else default

    def ts(self, base: int = NEW_YEAR_2024) -> int:
        return base + self.choice(TIME_OFFSETS) + self.choice(TIME_OFFSETS)

    def moment(self, base: int = NEW_YEAR_2024) -> datetime:
        return datetime(1970, 1, 1) + timedelta(
            seconds=self.ts(base), microseconds=self.pick(0, 0, 0, 500_000)
        )

    def number(self, value: int):
        """Return ``value`` in one of the source systems' numeric formats, sometimes with a fractional offset."""
        return self.mostly(
            value,
            str(value),
            f"\xa0+{value}.5\n",
            value + 0.5,
            value + 0.25,
            f"{value}0e-1",
            odds=0.3,
        )

    def text(self, value):
        return self.mostly(
            value,
            {"S": value},
            {"N": "1"},
            {"S": 7},
            12,
            True,
            [1, "a"],
            None,
            odds=0.25,
        )

    def person(self):
        def random_name_part():
            edge_cases = [
                {"S": "Zoë"},
                {"S": 1},
                " ",
                "\N{EM SPACE}Al ",
                5,
                None,
                ABSENT,
            ]
            return self.mostly(self.pick("Ann", "Bo"), *edge_cases, odds=0.4)

        full_name = {"firstName": random_name_part(), "lastName": random_name_part()}
        return self.mostly(
            full_name, {}, {"role": 1}, "Ann", [], None, ABSENT, odds=0.5
        )

    def maybe_encoded(self, value):
        text = self.dump(value)
        return self.mostly(
            value,
            text,
            text,
            text[:-1],
            text + "}",
            json.dumps(text),
            3,
            None,
            ABSENT,
            odds=0.4,
        )

    def dump(self, value) -> str:
        def drop_absent(node):
            if isinstance(node, dict):
                return {
                    key: drop_absent(child)
                    for key, child in node.items()
                    if child is not ABSENT
                }
            return (
                [drop_absent(child) for child in node if child is not ABSENT]
                if isinstance(node, list)
                else node
            )

        json_options = {
            "ensure_ascii": self.pick(True, False),
            "sort_keys": self.pick(True, False),
        }
        return json.dumps(
            drop_absent(value), indent=self.mostly(None, 1, odds=0.05), **json_options
        )


def _random_document_item(dice: _RandomDataGenerator, inject_errors: bool) -> dict:
    def maybe_invalid(value, *edge_cases):
        return dice.mostly(value, None, ABSENT, *edge_cases, odds=0.04)

    def random_people():
        return {
            role: dice.person() for role in ("claimant", "primaryContact", "attorney")
        }

    def random_attachment():
        size = maybe_invalid(dice.pick(dice.number(90), -0.5, "big"))
        return maybe_invalid(
            {"sourceFileSize": size, "createdTs": maybe_invalid(5, "x")}, "f"
        )

    managers = [
        dice.mostly(dice.person(), {"M": dice.person()}, odds=0.4)
        for _ in range(dice.randrange(5))
    ]
    attachments = [random_attachment() for _ in range(dice.randrange(3))]
    firm = {
        "firmName": maybe_invalid(dice.pick(*FIRMS, " Acme Law\xa0\t")),
        "caseManagers": dice.maybe_encoded(dice.pick(managers, {"L": managers})),
        **random_people(),
    }
    claim = {
        "claimCoverage": maybe_invalid(dice.text("BI")),
        "claimNumber": maybe_invalid(dice.text(dice.choice(CLAIMS))),
        "lossState": dice.text("TX"),
        **random_people(),
    }
    matter_keys = (
        "relatedInsuranceId",
        "clientId",
        "matterId",
        "matterTechId",
        "matterName",
    )
    matter = {key: dice.text(key[:7]) for key in matter_keys}
    deadline = dice.mostly(
        dice.number(dice.pick(30, 365)), 0, -1, False, 1e-9, *INVALID_NUMBERS, odds=0.2
    )
    return {
        "documentId": maybe_invalid(dice.pick(*DOCUMENT_IDS, "new1", "new2"), 7),
        "customerId": maybe_invalid(dice.pick("c1", "c2", "")),
        "version": maybe_invalid(
            dice.number(dice.randrange(4)), -2.5, 3e9, *INVALID_NUMBERS
        ),
        "createdTs": maybe_invalid(
            dice.number(dice.ts(NEW_YEAR_2025)), *INVALID_NUMBERS
        ),
        "attachments": maybe_invalid(attachments, {}, "[]"),
        "demandDetails": maybe_invalid(
            {"demandResponseRelativeDueDate": maybe_invalid(deadline)}
        ),
        "recipientCarrier": maybe_invalid(
            {"carrierCommonName": maybe_invalid("North Mutual")}
        ),
        "claimInfo": maybe_invalid(claim, {"M": claim}),
        "sendingFirm": maybe_invalid(firm, dice.dump(firm)),
        "caseManagementMetadata": dice.maybe_encoded(matter | random_people()),
    }


def _random_metadata_item(dice: _RandomDataGenerator, inject_errors: bool) -> dict:
    def random_history_entry():
        status = dice.pick(
            "DocumentSent",
            "DocumentReceived",
            "DocumentArchived",
            "documentarchived",
            4,
            None,
        )
        timestamp = dice.mostly(
            dice.number(dice.ts(NEW_YEAR_2025)), ABSENT, *INVALID_NUMBERS
        )
        return dice.mostly(
            {"documentStatus": status, "timestamp": timestamp},
            None,
            "x",
            [],
            {},
            odds=0.04,
        )

    history = [random_history_entry() for _ in range(dice.randrange(6))]
    return {
        "documentId": dice.mostly(
            dice.pick(*DOCUMENT_IDS, "new1", "new2"),
            ABSENT,
            7,
            None if inject_errors else "d2",
        ),
        "documentType": dice.mostly("Demand", "", None if inject_errors else 1),
        "demandIsDeliverable": dice.pick(True, False, "true", 1, None, ABSENT),
        "demandTemplateId": dice.pick(*TEMPLATE_IDS, "t9", None, ABSENT),
        "demandTemplatePinnedVersion": "2",
        "createdTs": dice.mostly(
            dice.number(dice.ts(dice.pick(NEW_YEAR_2024, NEW_YEAR_2025))),
            -0.5,
            *INVALID_NUMBERS,
        ),
        "documentStatusHistory": dice.mostly(
            history, dice.dump(history), {}, None, ABSENT
        ),
    }


def _random_template_item(dice: _RandomDataGenerator, inject_errors: bool) -> dict:
    error_rate = 0.3 if inject_errors else 0
    return {
        "templateId": dice.mostly(
            dice.pick(*TEMPLATE_IDS, "t9"), None, ABSENT, odds=error_rate
        ),
        "templateName": dice.mostly(
            dice.pick("Standard", "Short", "For CLIENTS", ""), None, odds=error_rate
        ),
        "version": dice.mostly(
            dice.number(dice.randrange(5)), *INVALID_NUMBERS, odds=error_rate
        ),
        "defaultDemandConfig": dice.pick(
            {"z": 1.25, "a": [None, {"b": None}], "é": 10**20}, "plain", None, ABSENT
        ),
    }


def _random_audit_item(dice: _RandomDataGenerator, inject_errors: bool) -> dict:
    action = dice.pick(
        "DemandSent",
        "DemandReceived",
        "DemandArchived",
        "DemandArchived ",
        "DemandViewed",
        "",
        None,
    )
    # Add jitter to archive timestamps, because a tie would block the marts for the entire source system.
    timestamp = dice.ts(NEW_YEAR_2025) + (
        dice.randrange(10**6) if action == "DemandArchived" else 0
    )
    payload = {
        "archiveReason": dice.text("Settled"),
        "archiveComments": dice.pick(dice.text("a\nb"), 1.5, ABSENT),
    }
    return {
        "auditRecordId": dice.mostly(
            f"a{dice.randrange(400)}",
            "a1",
            "",
            9,
            None if inject_errors else "a2",
            odds=0.3,
        ),
        "documentId": dice.mostly(
            dice.choice(DOCUMENT_IDS), 7, None if inject_errors else "d2"
        ),
        "createdTs": dice.mostly(dice.number(timestamp), *INVALID_NUMBERS),
        "actionType": action,
        "actorId": dice.pick("robot", "robot", "u1", "U1", "", 5, None),
        "payload": dice.mostly(
            payload, dice.dump(payload), {}, [], None, ABSENT, odds=0.3
        ),
        "lastArchiveReason": dice.pick("top level", {"S": "é"}, None, ABSENT),
    }


def _corrupt_json(dice: _RandomDataGenerator, text: str) -> str:
    return dice.pick(
        text[:-1],
        text[1:],
        text + "}",
        text + " x",
        f"{text},{text}",
        f"[{text}]",
        "",
        "null",
        '"{}"',
    )


def _random_export(
    dice: _RandomDataGenerator, item_factory, num_lines: int
) -> list[dict]:
    lines = []
    for line_id in dice.sample(range(-5, 10 * num_lines), num_lines):
        env = dice.choice(ENVIRONMENTS)
        inject_errors = env not in ("prod", "staging")
        text = dice.dump(item_factory(dice, inject_errors)).replace(
            "DemandA", dice.pick("DemandA", "Demand\\u0041")
        )
        lines.append(
            {
                "line_id": line_id,
                "source_env": env,
                "scan_segment": dice.pick(0, 0, 0, 1, 4),
                "written_at": dice.moment(NEW_YEAR_2025),
                "item": dice.mostly(
                    text, _corrupt_json(dice, text), odds=0.3 if inject_errors else 0
                ),
            }
        )
    return lines


def _random_report(dice: _RandomDataGenerator) -> tuple[list[dict], list[dict]]:
    labels = {
        str(index): name.replace("_", " ").title()
        for index, name in enumerate(schemas.REQUESTS.columns)
    }
    extra_labels = {
        "a'\"b": "FIRM  name*",
        "07": "Notes",
        "A": "notes!",
        "a": "",
        "": "Ünder\tscore_d 2nd",
    }
    timestamps = [
        "2025-03-09T02:30:00Z",
        " 2025-01-31 23:59:59.999-05:00\xa0",
        "2025-01-01T08:02",
        "2025-01-01",
        "2/7/2025",
    ]
    timestamps += [
        "2025-02-30",
        "13/1/2025",
        "2025-1-5",
        "2025-01-01 soon",
        "2025-01-01T25:00",
        "NaT",
        "nan",
        " ",
        5,
        None,
    ]
    values_by_type = {
        "string": ["text", "", " é\n", 12, True, {"id": "u1"}, None],
        "double": [
            1,
            2.5,
            "3",
            " $ 2,400.75",
            "-$90",
            "1.5e+3",
            "(750)",
            "25/50",
            "$",
            *INVALID_NUMBERS,
        ],
        "boolean": [True, False, "true", 0, None],
        "date": timestamps,
        "timestamp_ntz": timestamps,
    }
    request_ids = iter(range(150, 10_000))

    def random_row(inject_errors: bool):
        column_types = list(schemas.REQUESTS.types.values())
        cells = {
            str(index): dice.mostly(
                {"value": dice.choice(values_by_type[column_types[index]])},
                {},
                5,
                None,
                ABSENT,
            )
            for index in range(1, len(column_types))
        }
        cells["0"] = {"value": dice.pick(int, str, float)(next(request_ids))}
        if not inject_errors:
            return cells
        cells["0"] = {"value": dice.pick(1, 2, 2.5, 2**53 + 1, 2**63, None)}
        unexpected_cells = {
            field_id: dice.mostly(ABSENT, {"value": "x"}, odds=0.2)
            for field_id in ("a'\"b", "07", "990")
        }
        return dice.mostly(cells | unexpected_cells, 7, None, {})

    pages = []
    for page_id in range(45):
        env = dice.pick(
            "prod", "prod", "staging", "sand box/é", "sand box/é", "only reports"
        )
        inject_errors = env not in ("prod", "staging")
        text = dice.dump(
            {
                "data": [random_row(inject_errors) for _ in range(dice.randrange(7))],
                "metadata": {},
            }
        )
        invalid_responses = [
            _corrupt_json(dice, text),
            '{"error": 1}',
            '{"data": {}}',
            '{"data": "[]"}',
        ]
        response = dice.mostly(
            text, *invalid_responses, odds=0.3 if inject_errors else 0
        )
        pages.append(
            {
                "page_id": page_id,
                "source_env": env,
                "fetched_at": dice.moment(),
                "response": response,
            }
        )
    return pages, [
        {"field_id": field_id, "field_label": label}
        for field_id, label in (labels | extra_labels).items()
    ]


def _random_case_row(dice: _RandomDataGenerator) -> dict:
    return {
        column: dice.pick("x", "y", "", None) for column in schemas.CASES.columns
    } | {
        "document_id": dice.pick(*DOCUMENT_IDS, "case only", None),
        "customer_id": dice.pick("c1", f"c{dice.randrange(150)}", "", None),
        "version": dice.mostly(
            dice.randrange(4), None, -(2**31), 2**31 - 1, dice.randrange(99)
        ),
        "claim_coverage": dice.pick("BI", "UM", "bi", "", None),
        "claim_number": dice.pick("AB-12", dice.choice(CLAIMS)),
        "sending_firm": dice.pick("Acme Law", dice.choice(FIRMS)),
        "recipient_carrier": dice.pick(
            "North", "north", "South", "East", "West", "", None
        ),
        "assigned_attorney": dice.choice(NAMES),
        "assigned_case_collaborator": dice.mostly(
            dice.choices(NAMES, k=dice.randrange(4)), None
        ),
        "assigned_case_manager": dice.choice(NAMES),
        "client_name": dice.pick("Ann Lee", dice.choice(NAMES)),
        "matter_id": dice.pick(f"m{dice.randrange(40)}", "AB12", "", None),
    }


def _random_metadata_row(dice: _RandomDataGenerator) -> dict:
    return {
        "document_id": dice.pick(*DOCUMENT_IDS, "metadata only"),
        "document_type": dice.pick("Demand", " ", ""),
        "receipt_ack_ts": dice.pick(dice.ts(), None),
        "demand_is_deliverable": dice.pick(True, False, None),
        "demand_template_id": dice.pick(*TEMPLATE_IDS, "t9", "", None, None, None),
        "demand_template_pinned_version": dice.pick("1", None),
        "demand_uploaded_ts": dice.mostly(
            dice.ts(), None, NEW_YEAR_2024 - 200 * DAY, NEW_YEAR_2025, odds=0.25
        ),
        "demand_archived_ts": dice.mostly(
            dice.ts(), None, None, NEW_YEAR_2025, odds=0.4
        ),
    }


def _random_audit_row(dice: _RandomDataGenerator) -> dict:
    return {
        "audit_record_id": f"a{dice.randrange(150)}",
        "document_id": dice.pick(*DOCUMENT_IDS, "audit only"),
        "created_ts": dice.mostly(dice.ts(), None, -1, NEW_YEAR_2024 - DAY, odds=0.3),
        "action_type": dice.pick("DemandArchived", None),
        "last_archive_reason": dice.pick(
            "Suit filed", " SUIT\xa0\tfiled\n", "Settled", "ÉTÉ", " ", "", None
        ),
        "last_archive_comment": dice.pick(
            "offer accepted", "complaint\nfiled", "✔", "\u3000", "", None
        ),
    }


def _random_request_row(dice: _RandomDataGenerator, request_id: int) -> dict:
    generators_by_type = {
        "string": lambda: dice.pick("x", "X", " x\xa0", "é", "", None),
        "double": lambda: dice.pick(0.0, 1.0, 2.0, float("nan"), None),
        "boolean": lambda: dice.pick(True, False, False, False, None, None),
        "date": lambda: dice.mostly(
            date(2024, 1, 1) + timedelta(dice.randrange(-2, 40)), None
        ),
        "timestamp_ntz": lambda: dice.mostly(
            dice.moment() + timedelta(dice.pick(0, 0, 4, 5, 6, -40)), None
        ),
        "bigint": lambda: request_id,
    }
    assignee = dice.dump(
        {
            "id": dice.pick("u1", "u2", "", 3, None),
            "name": dice.pick("Al", "Bo", 4, None, ABSENT),
        }
    )
    return (
        {
            column: generators_by_type[data_type]()
            for column, data_type in schemas.REQUESTS.types.items()
        }
        | {column: dice.choice(LIMITS) for column in schemas.POLICY_LIMITS}
        | {
            "firm_name": dice.pick(
                *FIRMS, "Acme La", "cAme Law", "Bolt", "Bo", "Zoe L.L.P."
            ),
            "client_names": dice.pick("Lee, Ann; B. Li", "Ann Lee;", ";", "", None),
            "reporting_claim_number": dice.pick("AB-12", dice.choice(CLAIMS)),
            "claim_set_up_assignee": dice.mostly(
                assignee, _corrupt_json(dice, assignee), None, odds=0.2
            ),
        }
    )


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    dice = _RandomDataGenerator(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + dice.sample(rows, len(rows) // 10)

    templates = [
        {
            "template_id": template_id,
            "template_name": dice.pick("A", "B", "b", "subClients"),
            "version": dice.randrange(3),
        }
        for template_id in TEMPLATE_IDS * 3
    ]
    pages, fields = _random_report(dice)
    return {
        schemas.DOCUMENT_ITEMS: _random_export(dice, _random_document_item, 500),
        schemas.METADATA_ITEMS: _random_export(dice, _random_metadata_item, 120),
        schemas.TEMPLATE_ITEMS: _random_export(dice, _random_template_item, 30),
        schemas.AUDIT_ITEMS: _random_export(dice, _random_audit_item, 700),
        schemas.REPORT_PAGES: pages,
        schemas.REPORT_FIELDS: fields,
        schemas.CASES: add_duplicates([_random_case_row(dice) for _ in range(300)]),
        schemas.METADATA: add_duplicates(
            [_random_metadata_row(dice) for _ in range(220)]
        ),
        schemas.TEMPLATES: add_duplicates(templates),
        schemas.AUDIT: add_duplicates([_random_audit_row(dice) for _ in range(250)]),
        schemas.REQUESTS: [
            _random_request_row(dice, request_id) for request_id in range(-3, 200)
        ],
    }
