"""Generate deliberately dirty synthetic fleet data. The only invariant is unique (partition, offset) pairs.

The data is skewed: one hot key accounts for a third of the rows. Timestamps are coarse-grained, so they
produce ties and fall exactly on window boundaries. They follow neither offset order nor row order.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.topics import at, change, append_to_topic, make_list_payload, make_message

_IDS = [
    *(f"P{index}" for index in range(24)),
    "p1",
    "P1 ",
    "",
    "7",
    7,
    None,
    "größe",
    *["HOT"] * 16,
]
_TEXTS = ["Hall", "Hall", "Hall", "hall", "", None, 'say "é"\n', "日本", 5, ["a", 1]]
_STATUSES = ["running", "running", "idle", "fault", " Fault ", "", " ", None, 3]
_VOLTAGES = [
    11.5,
    12,
    "12.0",
    11.25,
    "11.49",
    " 12.75 ",
    "1.2e1",
    "NaN",
    "-Infinity",
    "11,9",
    "",
    -1,
    0,
    655.35,
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    0,
    -5,
    "2025-03-09",
    "2025-02-30",
    "1969-12-31T23:59:59.999999Z",
    10**17,
    True,
]
_EDGE_CASE_PAYLOADS = [None, [], {}, [5], [{}, "text"], [[]], "[]", 7]


class _MessageGenerator:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def instant(self) -> datetime:
        return at(
            6 * self.chance.randrange(32) + self.pick([0, 0, 0, 1]),
            microseconds=self.pick([0, 0, 0, 1, -1]),
        )

    def event_time(self) -> object:
        event_ts = self.instant()
        epoch_seconds = int(event_ts.timestamp())
        return self.pick(
            [
                event_ts.isoformat(),
                f"{event_ts:%F %T}",
                epoch_seconds,
                str(1000 * epoch_seconds),
                self.pick(_EDGE_CASE_TIMESTAMPS),
            ]
        )

    def record(self, **members: object) -> dict:
        """Build a record from the given fields, occasionally dropping some or adding one that is not in the schema."""
        if self.chance.random() < 0.15:
            members[self.pick(["signal_dbm", "Device_ID", ""])] = self.pick(
                [-70, "[1]", None, False, [1], {"a": 1}]
            )
        return {
            name: value
            for name, value in members.items()
            if self.chance.random() < 0.95
        }

    def device(self, id_field: str = "id") -> dict:
        text_fields = dict.fromkeys(
            ["device_name", "manufacturer", "description"], self.pick(_TEXTS)
        )
        text_fields.update(dict.fromkeys(["model", "location"], self.pick(_TEXTS)))
        measurement = {
            "timestamp": self.event_time(),
            "battery_voltage": self.pick(_VOLTAGES),
        }
        return self.record(
            **{id_field: self.pick(_IDS)},
            **self.pick([text_fields | measurement] * 4 + [{"model": "Hall"}, {}]),
        )

    def registration(self) -> dict:
        return self.device("device_id")

    def report(self) -> dict:
        return self.record(
            device_id=self.pick(_IDS),
            timestamp=self.event_time(),
            status=self.pick(_STATUSES),
        )

    def devices(self, make_device: Callable[[], dict]) -> dict:
        elements = (
            self.pick([make_device()] * 9 + [None])
            for _ in range(self.chance.randint(1, 5))
        )
        return (
            make_list_payload(*elements)
            if self.chance.random() < 0.9
            else {"payload": self.pick(_EDGE_CASE_PAYLOADS)}
        )

    def announcements(self) -> dict:
        return self.devices(self.device)

    def readings(self) -> dict:
        sensor = {
            "kind": "oil",
            "level": self.pick([0.125, -3, "1", 1e9]),
            "samples": self.pick([4, 2**31, 1.5]),
        }
        sensors = self.pick([[sensor], [sensor, None], *_EDGE_CASE_PAYLOADS[:4]])
        gateway = {
            "id": 1,
            "installed": self.pick(["2024-02-29", "2023-02-29"]),
            "site": {"indoor": True},
        }
        readings = self.devices(lambda: {**self.registration(), "sensors": sensors})
        return {
            **readings,
            "gateway": self.pick([gateway, {"site": 5}, "G1"]),
            "uptime_ms": self.pick([2**40, "9"]),
        }

    def change(self) -> dict:
        before, after = self.device(), self.device()
        updates = [({**before, "id": after.get("id")}, after)] * 12
        return change(
            *self.pick(
                [
                    *updates,
                    *[(None, after), (before, None)] * 3,
                    (before, after),
                    ("{}", []),
                ]
            )
        )

    def anything(self) -> dict:
        return self.pick([self.registration, self.report, self.readings, self.change])()

    def encoded(self, value: dict) -> str | bytes | None:
        text = json.dumps(
            value,
            separators=self.pick([(",", ":"), None]),
            ensure_ascii=self.pick([True, False]),
        )
        malformed_values = [
            None,
            "",
            " ",
            b"\xff\x00",
            "null",
            text[:-1],
            text + text,
            json.dumps(text),
            f"[{text},1,{text}]",
        ]
        return self.pick(malformed_values) if self.chance.random() < 0.1 else text

    def topic(self, make_value: Callable[[], dict], count: int) -> list[dict]:
        records = [
            (
                self.pick([None, b"", b"\xff", "HOT", "HOT", "P1"]),
                self.encoded(make_value()),
            )
            for _ in range(count)
        ]
        offsets = {0: -1, 1: 40, 7: 2**40}
        messages = []
        for key, value in records + self.chance.choices(records, k=count // 10):
            partition = self.pick(list(offsets))
            offsets[partition] += self.pick([1] * 8 + [2, 30])
            messages.append(
                make_message(value, offsets[partition], self.instant(), partition, key)
            )
        return self.chance.sample(messages, len(messages))

    def backup(self, live_messages: list[dict]) -> list[dict]:
        """Copy a subset of the messages, with some corrupted, moved to an unknown partition or duplicated."""
        corruptions = [
            {"msg_key": b""},
            {"msg_value": None},
            {"ts_type": 0},
            {"msg_ts": at(-30)},
            {"partition_no": -1},
        ]
        copies = [
            {**message, **self.pick([{}] * 10 + corruptions)}
            for message in live_messages[: len(live_messages) // 2]
        ]
        copies = list(
            {
                (copy["partition_no"], copy["msg_offset"]): copy for copy in copies
            }.values()
        )
        return copies + copies[:20]

    def name_origins(self, changes: list[dict]) -> None:
        source_tables = [{"db": "plant", "table": "devices"}] * 4 + [
            {"db": "Plant", "table": ""},
            {"db": 7, "table": "a/b"},
        ]
        for message in changes:
            source = json.dumps(
                self.pick([*source_tables, {"db": "plant"}, "plant", None])
            ).encode()
            if message["msg_value"]:
                message["msg_value"] = message["msg_value"].replace(
                    b'{"before"', b'{"source":%s,"before"' % source
                )


def write_dirty_fleet_data(folder: Path, seed: int = 0) -> str:
    generator = _MessageGenerator(seed)
    topics = {
        "device_messages": generator.topic(generator.registration, 150),
        "reading_batches": generator.topic(generator.readings, 300),
        "device_lists": generator.topic(generator.announcements, 60),
        "status_messages": generator.topic(generator.report, 400),
        "status_archive": 2 * generator.topic(generator.report, 60),
        "device_changes": generator.topic(generator.change, 400),
        "mixed_messages": generator.topic(generator.anything, 200),
    }
    topics["status_backup"] = generator.backup(topics["status_messages"])
    generator.name_origins(topics["device_changes"])
    for name, messages in topics.items():
        append_to_topic(folder / f"{name}.parquet", messages)

    text_fields = dict.fromkeys(
        ["device_name", "manufacturer", "model", "description", "device_location"],
        "Hall",
    )
    snapshot_rows = [
        {"id": device_id, **text_fields, "device_ts": at(-1), "battery_voltage": 12.0}
        for device_id in ("HOT", "P2", "spare")
    ]
    snapshot_rows += [{"id": ""}, {"id": "unmeasured", "battery_voltage": float("nan")}]
    pq.write_table(
        pa.Table.from_pylist(snapshot_rows), folder / "device_snapshot.parquet"
    )
    return str(folder)
