"""Generate small synthetic input tables full of key collisions and malformed values."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse import vocabulary
from tallyhouse.contract import DATASETS, PAYMENTS
from tallyhouse.functions.csv_text import BOM
from tests import rows
from tests.rows import PAN, uuid

AMOUNTS = [
    None,
    "",
    "0",
    "-0",
    "-1",
    "555",
    "5000.0",
    "5000.50",
    "0.00005",
    "4999.99995",
    "5000\n",
    " 5000",
    "+5",
    "5.",
    ".5",
    "1e3",
    "５０００",
    "NULL",
    "9999999999.99",
    "100000000000000",
    PAN,
]
TIMESTAMPS = [
    None,
    "2026-03-08T02:30:00Z",
    "2026-03-02T12:59:59Z",
    "2026-03-02T13:00:00Z",
    "2026-02-30T00:00:00Z",
    "2026-03-02T24:00:00Z",
    "2026-03-02T03:00:60Z",
    "2026-03-02 03:00:00",
    "2026-04-16T00:00:00Z",
    "1500-01-01T00:00:00Z",
]
DATES = [
    None,
    "2026-03-19",
    "2026-05-01",
    "2024-02-29",
    "2026-02-29",
    "2026-3-2",
    "2026-03-02\n",
    "0000-01-01",
    "-",
]
INTEGERS = [None, "101", "-1", "007", "1234567890", "1.0", ""]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    "None",
    "ÄÖ𝒳",
    'say "no", twice',
    "two\nlines",
    "cr\r\nlf",
    PAN,
    f"card {PAN}.",
    f"x{PAN}",
    f"{PAN}1234",
    f"{PAN[:13]}-{PAN}123",
    uuid(7).upper(),
]
CURRENCIES = [None, "USD", "EUR", "jpy", "ZZZ", "JPY "]
INGESTION_TIMESTAMPS = [
    rows.INGESTED_AT,
    "2026-04-06T00:00:00+00:00",
    rows.LATER_INGESTED_AT,
]
BATCH_IDS = [rows.BATCH_ID, "B20260303001", "B20261399001"]
CATEGORIES = [
    rows.category("5812", "0.0345", "0.0210", "0.0032"),
    rows.category("7011", travel=True),
    rows.category("5411", "3.1000", travel=None),
    rows.category("4111", "0.0100"),
    rows.category("8398", None),
    rows.category("5999", "1.0000", "0.0000", "-0.0010"),
]
MCCS = [*(category["mcc"] for category in CATEGORIES), "0000", "58"]
PAYMENT_IDS = [
    *map(uuid, range(60)),
    "ffffffff-ffff-7fff-bfff-fffffffffff0",
    uuid(1).replace("-7", "-4"),
    "p",
]

# Gaps exactly at, and one microsecond either side of, the hour, day and week window boundaries.
WINDOW_BOUNDARY_GAPS = [
    timedelta(hours=hours, microseconds=offset)
    for hours in (1, 24, 168)
    for offset in (-1, 0, 1)
]
SHORT_GAPS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(seconds=1),
    timedelta(minutes=15),
]


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self):
        raw = {f"raw_{dataset.name}": self._raw(dataset, 260) for dataset in DATASETS}
        return {
            **raw,
            "landing_lines": self._shuffled(rows.landing_lines(self._files(raw))),
            "payment_operations": self._with_copies(self._operations()),
            "audit_events": self._with_copies(self._events()),
            "api_requests": self._requests(),
            "cards": [self._card(index) for index in range(12)],
            "accounts": [self._account(index) for index in range(8)],
            "merchants": [self._merchant(index) for index in range(6)],
            "merchant_categories": CATEGORIES,
            "followup_lines": rows.landing_lines(self._files(raw)),
            "fx_rates": self._with_copies([self._rate() for _ in range(60)]),
            "settlement_approvals": self._with_copies(
                [self._decision(n, raw["raw_clearing"]) for n in range(80)]
            ),
            "transfer_results": self._with_copies(
                [self._answer(n, raw["raw_clearing"]) for n in range(80)]
            ),
        }

    def _rate(self):
        return {
            "currency": self.pick(["USD", "EUR", "INR", "usd"]),
            "rate_date": rows.offset_from_start(
                days=self.random.randrange(-9, 9)
            ).date(),
            "yen_per_unit": self.pick(
                [None, *map(Decimal, ("0", "-1", "1.805", "150.25", "162.000001"))]
            ),
            "published_at": rows.offset_from_start(hours=self.random.randrange(2)),
        }

    def _position(self, records):
        record = self.pick(records)
        participant_type = self.pick(["issuer", "acquirer", "network"])
        business_date = (
            rows.BUSINESS_DATE
            if record["business_date"] in DATES
            else record["business_date"]
        )
        return {
            "business_date": datetime.fromisoformat(business_date).date(),
            "participant_type": participant_type.upper(),
            "participant_id": record.get(f"{participant_type}_id") or "NETWORK",
        }

    def _decision(self, index, records):
        decision = self._mostly("APPROVE", ["HOLD", "approve", None], 0.6)
        ts = rows.offset_from_start(hours=index % 3)
        return self._position(records) | {
            "approval_id": index,
            "decision": decision,
            "decided_at": ts,
        }

    def _answer(self, index, records):
        outcome = self.pick(["PAID", "REFUSED", "TIMEOUT", "paid", None])
        attempt = self.pick([1, 1, 2, 3, 4])
        transfer_result = {
            "result_id": index,
            "attempt": attempt,
            "outcome": outcome,
            "answered_at": rows.START_TIME,
        }
        return self._position(records) | transfer_result

    def _mostly(self, default, alternatives, default_probability=0.8):
        return (
            default
            if self.random.random() < default_probability
            else self.pick(alternatives)
        )

    def _one_of(self, prefix, count):
        return self._mostly(
            f"{prefix}{self.random.randrange(count)}", [None, "unknown"], 0.9
        )

    def _shuffled(self, items):
        return self.random.sample(items, len(items))

    def _with_copies(self, items):
        return self._shuffled(items + self.random.choices(items, k=len(items) // 8))

    def _times(self, count, start=datetime(2026, 3, 7, 12)):
        for _ in range(count):
            start += self._mostly(self.pick(SHORT_GAPS), WINDOW_BOUNDARY_GAPS)
            yield start

    def _sound_row(self, dataset):
        index = self.random.randrange(90)
        payment_id = self.pick(PAYMENT_IDS)
        merchant_id = self._one_of("m", 6)
        if dataset.name == "payments":
            return rows.make_payment(
                payment_id,
                merchant_id=merchant_id,
                terminal_id=self._one_of("t", 4),
                mcc=self.pick(MCCS),
                card_token=self._one_of("tok_", 9),
                decline_reason=self.pick(TEXTS),
                status=self.pick(
                    [*vocabulary.PAYMENT_STATES, *vocabulary.AUTHORIZED_STATES * 2]
                ),
                captured_amount=self.pick(["5000", "555", "50.5", "0"]),
                refunded_amount=self.pick(["0", "0", "50"]),
            )
        if dataset.name == "ledger_entries":
            return rows.make_ledger_entry(
                uuid(index),
                self.pick(vocabulary.DIRECTIONS),
                journal_id=uuid(index // 2),
                payment_id=payment_id,
                journal_type=self.pick(vocabulary.JOURNAL_TYPES),
            )
        if dataset.name == "clearing":
            txn_type = self._mostly("PURCHASE", ["REFUND"])
            return rows.clearing(
                uuid(index),
                payment_id=payment_id,
                merchant_id=merchant_id,
                transaction_type=txn_type,
            )
        return rows.make_settlement_row(
            self.pick(vocabulary.PARTICIPANT_TYPES),
            self.pick([4900, -4885, 0]),
            settlement_id=uuid(index % 2),
            status=self._mostly("EXECUTED", vocabulary.SETTLEMENT_STATUSES),
        )

    def _raw(self, dataset, count):
        value_pools = {"currency": CURRENCIES}
        for columns, pool in zip(
            (dataset.money, dataset.times, dataset.dates, dataset.integers),
            (AMOUNTS, TIMESTAMPS, DATES, INTEGERS),
            strict=True,
        ):
            value_pools |= dict.fromkeys(columns, pool)
        records = []
        for _ in range(count):
            batch_id = (
                rows.BATCH_ID if dataset.name == "settlement" else self.pick(BATCH_IDS)
            )
            row = self._sound_row(dataset) | {
                "correlation_id": self._one_of(self.pick(["trace", "TRACE"]), 9),
                "business_date": f"2026-03-{self.random.randint(2, 22):02d}",
                "batch_id": batch_id,
                "source_file": rows.file_name(dataset.name, batch=batch_id),
                "ingested_at": self.pick(INGESTION_TIMESTAMPS),
                "rescued_data": self._mostly(None, [f"cut,{PAN},", ""], 0.97),
            }
            for column in self.random.sample(
                dataset.columns, self.pick([0, 1, 1, 2, 3])
            ):
                row[column] = self.pick(
                    TEXTS[:6]
                    if column == "batch_id"
                    else value_pools.get(column, TEXTS)
                )
            records.append(row)
        return self._with_copies(records)

    def _files(self, raw):
        files = {
            "notes.txt": "hello",
            "_hidden file: 100%.csv": "a,b\n",
            rows.file_name("payments") + ".tmp": "a\n",
        }
        for dataset in DATASETS:
            file_name, columns = rows.file_name(dataset.name), list(dataset.columns)
            loaded = [
                row
                for row in raw[f"raw_{dataset.name}"]
                if row["source_file"] == file_name
            ]
            files[file_name] = rows.format_csv(columns, loaded[2:] + loaded[-1:])
            headers = [
                columns,
                columns,
                [*columns, "tier"],
                columns[:-1],
                [columns[0], *columns],
                columns[::-1],
            ]
            for index, header in enumerate(
                headers if dataset is PAYMENTS else headers[:3]
            ):
                batch_id = f"B2026050100{index}"
                records = [
                    row | {"batch_id": batch_id, "schema_version": "1", "tier": "a,b"}
                    for row in self._raw(dataset, 16)
                ]
                text = rows.format_csv(header, records, self.pick(["\n", "\r\n"]))
                text += self.pick(["", "\n\r\n", "cut", " \n"])
                files[rows.file_name(dataset.name, "2026-04-30", batch_id)] = (
                    self.pick(["", BOM]) + text
                )
            files[rows.file_name(dataset.name, "2026-02-30", "B20260502001")] = (
                ",".join(columns)
            )
            files[rows.file_name(dataset.name, "2026-05-03", "B20260503001", 2)] = (
                rows.format_csv(columns, loaded[:3])
            )
        return files

    def _operations(self):
        operations = []
        for index, payment_id in enumerate(PAYMENT_IDS):
            lifecycle = ["AUTHORIZE", "CAPTURE", "CLEAR", "SETTLE", *["REFUND"] * 12][
                : self.pick([1, 1, 2, 3, 6, 16])
            ]
            start = self.pick(
                [
                    datetime(2026, 3, 8, 2),
                    datetime(2026, 4, 24),
                    datetime(2026, 4, 28, 12, 45),
                ]
            )
            for operation_type, ts in zip(
                lifecycle, self._times(len(lifecycle), start), strict=True
            ):
                operation_type = self._mostly(
                    operation_type,
                    [*vocabulary.OPERATION_TYPES, "REVERSE", "capture"],
                    0.85,
                )
                amounts = {
                    "AUTHORIZE": self.pick([5000, 1_500_000]),
                    "REFUND": self.pick([50, 500, 2500, 4000]),
                }
                row = rows.operation(
                    uuid(self.random.getrandbits(40)),
                    operation_type,
                    self._mostly(
                        amounts.get(operation_type), [None, 0, -5, "0.005", 6000], 0.9
                    ),
                    ts,
                    payment_id=payment_id,
                    correlation_id=self._mostly(
                        f"trace{index}", [None, f"trace{index + 1}"], 0.85
                    ),
                    received_at=ts
                    + self._mostly(
                        timedelta(0), [timedelta(days=40), timedelta(days=-3)]
                    ),
                    reason=self.pick([None, "returned", "𝒳" * 200, "x" * 201]),
                )
                row["currency"] = self._mostly(row.get("currency"), CURRENCIES, 0.9)
                if operation_type == "AUTHORIZE":
                    row |= {
                        "approved": self._mostly(True, [False, None]),
                        "card_id": self._one_of("card", 12),
                        "merchant_id": self._one_of("m", 6),
                        "terminal_id": self._one_of("t", 4),
                    }
                operations.append(row)
        authorization_burst = (
            rows.operation(
                f"b{n}",
                "AUTHORIZE",
                5,
                rows.offset_from_start(minutes=n // 2 * 10),
                payment_id=f"b{n}",
            )
            for n in range(18)
        )
        return [*operations, *authorization_burst]

    def _events(self):
        payloads = [
            None,
            "",
            "[]",
            "null",
            '"text"',
            '{"risk":{"score":1}} and more',
            '{"issuer":{"responseCode":"00"},"risk":',
            '{"issuer":{"responseCode":"57"},"risk":{"score":41,"rules":["A","B","A",7,null,["C"]]}}',
            ' {\n"risk": {"rules": [], "score": -3}, "other": [1, {}], "issuer": {"responseCode": "00"}} ',
            '{"issuer":{"responseCode":57},"risk":{"score":"41","rules":"A"}}',
            '{"issuer":"57","risk":{"score":4.5,"rules":{"a":"A"}}}',
            '{"issuer":null,"risk":[{"score":1}]}',
        ]
        lifecycle = [
            "RECEIVED",
            "VALIDATED",
            "RISK_CHECK",
            "AUTHORIZED",
            "CAPTURED",
            "CLEARED",
            "SETTLED",
            "REFUNDED",
            "FAILED",
        ]
        histories = [
            ("PAYMENT", payment_id, lifecycle[: self.pick([1, 4, 4, 6, 9])])
            for payment_id in PAYMENT_IDS[5:]
        ]
        histories += [
            ("CARD", f"card{index}", ["BLOCKED", "ACTIVE"] * index)
            for index in range(13)
        ]
        noise_actions = [
            *vocabulary.PAYMENT_STATES,
            *vocabulary.CARD_STATUSES,
            "DECLINED",
            "EXPIRED",
            "authorized",
        ]
        return [
            rows.event(
                uuid(self.random.getrandbits(40)),
                self._mostly(action, noise_actions, 0.85),
                ts,
                entity_type=entity_type,
                entity_id=entity_id,
                payload=self.pick(payloads),
                actor_type=self._mostly("SYSTEM", ["OPERATOR", "system"], 0.6),
                reason=self.pick([None, "", "routine"]),
                published_at=ts
                + self._mostly(timedelta(0), [timedelta(hours=1), timedelta(days=30)]),
            )
            for entity_type, entity_id, actions in histories
            for action, ts in zip(actions, self._times(len(actions)), strict=True)
        ]

    def _requests(self):
        def make_body(fields):
            parts = [
                f'"{name}":{self._mostly(default, others, 0.88)}'
                for name, (default, *others) in fields.items()
            ]
            text = (
                "{"
                + self.pick([",", " ,\n"]).join(
                    self._shuffled(parts)[self._mostly(0, [1], 0.9) :]
                )
                + "}"
            )
            return self._mostly(
                text,
                [
                    None,
                    "",
                    "[]",
                    text[:-1],
                    text + "}",
                    f"[{text}]",
                    text.replace('"', "'"),
                ],
                0.9,
            )

        ids = [
            json.dumps(uuid(10)),
            json.dumps(uuid(10).upper()),
            "null",
            "7",
            '"shop"',
        ]
        payment = {
            "cardId": ids,
            "merchantId": ids,
            "terminalId": ids,
            "note": ['"x"', "[1]"],
            "amount": [
                "100",
                "100.0",
                "1e2",
                '"100"',
                "100.5",
                "0.001",
                "0",
                "-1",
                "99999999999999",
                "100000000000000",
            ],
            "currency": ['"JPY"', '"USD"', '"USD"', '"GBP"', '"jpy"', "392"],
        }
        enrolment = {
            "accountId": ['"account1"', '"nobody"', "1"],
            "cardScheme": ['"VISA"', '"visa"', "null"],
            "pan": [
                f'"{PAN}"',
                f'"{PAN[:14]}"',
                f'"{PAN}123"',
                f'"{PAN[:13]}"',
                f'"{PAN} "',
                PAN,
            ],
            "expiryMonth": ["12", "13", '"12"', "1.5"],
            "expiryYear": ["2030", "1999", "99999999999"],
        }
        requests = []
        for index, ts in zip(self._shuffled(range(400)), self._times(400), strict=True):
            endpoint = self._mostly(
                "POST /payments",
                ["POST /cards", "POST /cards", "POST /payments/1/refund"],
                0.6,
            )
            requests.append(
                rows.make_request(
                    index,
                    make_body(enrolment if endpoint == "POST /cards" else payment),
                    ts,
                    endpoint=endpoint,
                    idempotency_key=self._mostly(
                        "key", [None, "", " \t\v", "　", "k" * 255, "k" * 256, "KEY"]
                    ),
                    completed_at=self._mostly(ts + self.pick(SHORT_GAPS), [None]),
                    correlation_id=self._one_of("Trace", 9),
                )
            )
        return requests

    def _card(self, index):
        return rows.card(
            f"card{index}",
            account_id=f"account{self.random.randrange(9)}",
            card_token=f"tok_{index % 8}",
            status=self._mostly("ACTIVE", [*vocabulary.CARD_STATUSES, "active"], 0.6),
            pan_masked=self._mostly(rows.MASKED_PAN, [PAN]),
            created_at=self.pick([rows.START_TIME, datetime(2026, 3, 7, 12)]),
            expiry_month=self.pick([0, 3, 4, 12, 13]),
            expiry_year=self.pick([26, 2026, 2026, 2030, 2**31 - 1]),
        )

    def _account(self, index):
        return rows.account(
            f"account{index}",
            customer_id=f"customer{index // 2}",
            currency=self._mostly("JPY", ["USD", "jpy"]),
            email=self.pick(
                [
                    None,
                    "A@example.test",
                    "a@example.test",
                    "a@b",
                    "a b@c.d",
                    "a@b.c\n",
                    "Ä@b.c.d",
                ]
            ),
            balance=Decimal(self.pick(["-1", "10.5", "10.005"])),
            status=self._mostly("ACTIVE", ["FROZEN", "?"]),
        )

    def _merchant(self, index):
        terminals = [
            {
                "terminal_id": self._one_of("t", 4),
                "terminal_ref": self._one_of("till", 2),
                "status": status,
            }
            for status in ("ACTIVE", "INACTIVE", None, "?", "?")
        ]
        return rows.make_merchant(
            f"m{index}",
            mcc=self.pick(MCCS),
            country=self.pick(["JP", "JPN"]),
            acquirer_id=self._one_of("bank", 2),
            status=self._mostly("ACTIVE", ["SUSPENDED", "?"]),
            terminals=self._mostly(terminals, [None, [], [None]], 0.6),
        )
