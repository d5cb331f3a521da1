"""Parse and validate settings files. See the README for the format.

Error messages report where the problem is and never include connection details or credentials.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import yaml

from millrace.schema import SIMPLE_TYPES, Array, Field, Leaf, Object, is_leaf_type

# Maps each operation to its required keys.
OPERATIONS = {
    "select_expr": ("value",),
    "from_json": ("from_value", "to_value"),
    "select_column": ("value",),
    "explode_column": ("value",),
    "select_columns": (),
}
# Maps each container type to its class and the key that lists its children.
_CONTAINERS = {
    "object": (Object, "fields"),
    "array": (Array, "items"),
    "list": (Array, "items"),
}


class SettingsError(ValueError):
    """Raised when the settings do not describe a runnable job."""


@dataclass(frozen=True)
class Step:
    operation: str
    # A single column path, or one or more SQL expressions for `select_expr`.
    values: Sequence[str] = ()
    from_value: str = ""
    to_value: str = ""


@dataclass(frozen=True)
class SourceSettings:
    topic: str
    servers: str = ""
    batch_limit: int | None = None
    fail_on_loss: bool = True
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class SinkSettings:
    table: str
    # Upsert key columns; if empty, rows are appended.
    key: Sequence[str] = ()
    sequence_column: str = ""
    frontends: str = ""
    user: str = field(default="", repr=False)
    password: str = field(default="", repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class JobSettings:
    source: SourceSettings
    steps: Sequence[Step]
    fields: Sequence[Field]
    sink: SinkSettings
    # Message columns that pass through every step.
    keep: Sequence[str] = ()


def load_settings(path: str | Path) -> JobSettings:
    """Read a local file and parse it with `parse_settings`."""
    return parse_settings(Path(path).read_text(encoding="utf-8"))


def parse_settings(text: str) -> JobSettings:
    """Parse YAML settings or raise `SettingsError`. Step compatibility is validated separately by `check_steps`."""
    root = _Section(_read_yaml(text), "settings")
    source = root.section("source")
    process = root.section("process")
    sink = root.section("sink")
    batch_limit = source.typed("maxOffsetsPerTrigger", int, None)
    if batch_limit is not None and batch_limit < 1:
        raise SettingsError("source: maxOffsetsPerTrigger must be at least 1")
    return JobSettings(
        source=SourceSettings(
            topic=source.required("topic"),
            servers=",".join(source.texts("bootstrapServers")),
            batch_limit=batch_limit,
            fail_on_loss=source.typed("failOnDataLoss", bool, True),
            options=source.named_texts("options"),
        ),
        steps=tuple(_read_step(step) for step in process.sections("steps")),
        fields=_read_fields(process.sections("fields")),
        sink=SinkSettings(
            table=sink.required("table"),
            key=sink.texts("key"),
            sequence_column=sink.text("sequenceColumn"),
            frontends=",".join(sink.texts("feNodes")),
            user=sink.text("user"),
            password=sink.text("password"),
            options=sink.named_texts("options"),
        ),
        keep=process.texts("keep"),
    )


class _Section:
    """A YAML mapping and its location in the file, for error messages."""

    def __init__(self, entries: object, location: str):
        if not isinstance(entries, Mapping):
            raise SettingsError(f"{location} is missing or is not a mapping")
        self.entries = entries
        self.place = location

    def section(self, name: str) -> _Section:
        return _Section(self.entries.get(name), name)

    def sections(self, name: str) -> list[_Section]:
        items = self.entries.get(name)
        if not isinstance(items, list) or not items:
            raise SettingsError(f"{self.place} lacks a list of {name}")
        return [
            _Section(item, f"{self.place}.{name}[{index}]")
            for index, item in enumerate(items)
        ]

    def texts(self, name: str) -> tuple[str, ...]:
        """Return a scalar or list entry as a tuple of non-empty strings."""
        entry = self.entries.get(name)
        values = entry if isinstance(entry, list) else [entry]
        if any(isinstance(value, (Mapping, list)) for value in values):
            raise SettingsError(f"{self.place}: {name} must be text")
        return tuple(
            str(value) for value in values if value is not None and value != ""
        )

    def text(self, name: str) -> str:
        if isinstance(self.entries.get(name), list):
            raise SettingsError(f"{self.place}: {name} must be a single value")
        return "".join(self.texts(name))

    def named_texts(self, name: str) -> dict[str, str]:
        """Return an optional mapping of scalars, such as connector options, as a dict of strings."""
        section = _Section(self.entries.get(name) or {}, f"{self.place}.{name}")
        return {str(key): section.text(key) for key in section.entries}

    def required(self, name: str) -> str:
        if not self.text(name):
            raise SettingsError(f"{self.place} lacks a {name}")
        return self.text(name)

    def typed(self, name: str, expected_type: type, default: object):
        value = self.entries.get(name)
        if value is not None and type(value) is not expected_type:
            raise SettingsError(
                f"{self.place}: {name} must be of type {expected_type.__name__}"
            )
        return default if value is None else value


def _read_yaml(text: str) -> object:
    try:
        return yaml.safe_load(text)
    except (yaml.YAMLError, ValueError, RecursionError) as error:
        # Suppress the parser's message: it quotes the offending line, which may contain a password.
        mark = getattr(error, "problem_mark", None)
        location = f" (line {mark.line + 1}, column {mark.column + 1})" if mark else ""
        raise SettingsError(f"the text is not valid YAML{location}") from None


def _read_step(step: _Section) -> Step:
    operation = step.text("operation")
    if operation not in OPERATIONS:
        raise SettingsError(
            f"{step.place} has unknown operation '{operation}'; known are {', '.join(OPERATIONS)}"
        )
    for name in OPERATIONS[operation]:
        if not step.texts(name):
            raise SettingsError(f"{step.place} ({operation}) lacks a {name}")
    if operation != "select_expr" and len(step.texts("value")) > 1:
        raise SettingsError(f"{step.place} ({operation}) takes a single value")
    return Step(
        operation, step.texts("value"), step.text("from_value"), step.text("to_value")
    )


def _read_fields(
    sections: list[_Section], parents: tuple[_Section, ...] = ()
) -> tuple[Field, ...]:
    fields = tuple(_read_field(section, parents) for section in sections)
    names = [field_spec.name for field_spec in fields]
    duplicate = next((name for name in names if names.count(name) > 1), None)
    if duplicate:
        raise SettingsError(f"field '{duplicate}' is declared twice")
    return fields


def _read_field(section: _Section, parents: tuple[_Section, ...]) -> Field:
    name = section.required("name")
    from_type = section.text("from_type")
    to_type = section.text("to_type")
    path = ".".join(level.text("name") for level in (*parents, section))
    if any(parent.entries is section.entries for parent in parents):
        raise SettingsError(f"field '{path}' contains itself")
    for type_name in (from_type, to_type or from_type):
        if not is_leaf_type(type_name) and not (
            type_name in _CONTAINERS and from_type in _CONTAINERS
        ):
            supported_types = ", ".join((*SIMPLE_TYPES, "decimal(p,s)", *_CONTAINERS))
            raise SettingsError(
                f"field '{path}' has unknown type '{type_name}'; known are {supported_types}"
            )
    if from_type in _CONTAINERS:
        container_cls, children_key = _CONTAINERS[from_type]
        return container_cls(
            name, _read_fields(section.sections(children_key), (*parents, section))
        )
    return Leaf(name, from_type, to_type or None, section.text("alias") or None)
