"""Named deployment profiles that configure the message source and storage locations.

A profile is a TOML file, `<name>.toml`. `${variable}` placeholders in strings are resolved from the
arguments to `load_profile`, falling back to the environment, which keeps passwords out of the file.
"""

from __future__ import annotations

import datetime as dt
import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path
from string import Template

_SOURCE_KINDS = ("kafka", "files")


@dataclass(frozen=True)
class SourceSettings:
    """Message source settings: Kafka brokers or a folder, plus extra Spark reader `options`."""

    kind: str
    address: str
    group: str
    topics: tuple[str, ...]
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.kind not in _SOURCE_KINDS:
            raise ValueError(
                f"the source kind must be one of {_SOURCE_KINDS}, not {self.kind!r}"
            )
        if not self.topics:
            raise ValueError("a profile must name at least one topic")


@dataclass(frozen=True)
class StreamSettings:
    """Streaming job settings."""

    batch_seconds: int = 300

    @property
    def batch_interval(self) -> dt.timedelta:
        return dt.timedelta(seconds=self.batch_seconds)


@dataclass(frozen=True)
class DatabaseSettings:
    """Reporting database settings. Table names default to report names; `tables` overrides them."""

    url: str
    user: str = ""
    password: str = field(default="", repr=False)
    connections: int = 8
    tables: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """Layout shared with other systems: folders under the root and the order timestamp column."""

    landing: str = "landing"
    archive: str = "archive"
    store: str = "store"
    order_time_column: str = "created_at"


@dataclass(frozen=True)
class Profile:
    """Configuration for one deployment. All its folders are under `root`."""

    name: str
    root: str
    source: SourceSettings
    streaming: StreamSettings = StreamSettings()
    layout: Layout = Layout()
    database: DatabaseSettings | None = None


def _substitute_variables(value: object, variables: Mapping[str, str]) -> object:
    if isinstance(value, dict):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    return Template(value).substitute(variables) if isinstance(value, str) else value


def _parse_profile(name: str, config: dict) -> Profile:
    topics = tuple(filter(None, map(str.strip, config["source"]["topics"].split(","))))
    return Profile(
        name=name,
        root=config["root"].rstrip("/"),
        source=SourceSettings(**config["source"] | {"topics": topics}),
        streaming=StreamSettings(**config.get("streaming", {})),
        layout=Layout(**config.get("layout", {})),
        database=(
            DatabaseSettings(**config["database"]) if "database" in config else None
        ),
    )


def load_profile(name: str, folder: str | None = None, **variables: str) -> Profile:
    """Load the profile `name` from `folder`, defaulting to the package's bundled profiles."""
    path = (Path(folder) if folder else resources.files(__name__)) / f"{name}.toml"
    if not path.is_file():
        raise FileNotFoundError(f"there is no profile {path}")
    try:
        config = _substitute_variables(
            tomllib.loads(path.read_text("utf-8")), {**os.environ, **variables}
        )
    except KeyError as missing:
        raise ValueError(f"profile {name} needs the variable {missing}") from None
    try:
        return _parse_profile(name, config)
    except (KeyError, TypeError) as error:
        raise ValueError(
            f"profile {name} lacks a setting or has an unknown one: {error}"
        ) from None
