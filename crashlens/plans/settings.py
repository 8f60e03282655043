"""The settings file of a batch run, in YAML or JSON. See ``settings.example.yml``."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from crashlens.sources import files
from crashlens.sources.csv_tables import CsvLayout
from crashlens.sources.schemas import DATASETS

try:
    import yaml
except ImportError:
    yaml = None


@dataclass(frozen=True)
class Settings:
    """Batch run configuration: inputs, the ordered list of analyses and the output location."""

    input_path: str
    output_path: str
    inputs: Mapping[str, tuple[str, ...]]
    analyses: tuple[str, ...]
    log_level: str = "INFO"
    keep_bad_lines: bool = False
    csv: CsvLayout = CsvLayout()

    @classmethod
    def from_sections(cls, sections: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed file. Raises a ``KeyError`` naming a missing required key."""
        data = _required(sections, "data")
        return cls(
            analyses=_as_tuple(_required(sections, "analyses")),
            input_path=_required(data, "input_path"),
            output_path=_required(data, "output_path"),
            inputs={name: _as_tuple(_required(data, name)) for name in DATASETS},
            log_level=sections.get("log_level", cls.log_level).upper(),
            keep_bad_lines=data.get("keep_bad_lines", cls.keep_bad_lines),
            csv=CsvLayout(**data.get("csv", {})),
        )

    def to_json(self) -> str:
        """Serialize to JSON in the settings file format."""
        data = {
            "input_path": self.input_path,
            "output_path": self.output_path,
            **self.inputs,
        }
        data |= {"keep_bad_lines": self.keep_bad_lines, "csv": asdict(self.csv)}
        sections = {
            "data": data,
            "analyses": self.analyses,
            "log_level": self.log_level,
        }
        return json.dumps(sections, indent=2)


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Read a settings file from the local file system, falling back to the cluster's."""
    if Path(path).is_file():
        text = Path(path).read_text(encoding="utf-8")
    elif files.exists(spark, path):
        text = files.read_text(spark, path)
    else:
        raise FileNotFoundError(f"There is no settings file at {path}")

    if path.endswith(".json"):
        return Settings.from_sections(json.loads(text))
    if yaml is None:
        raise RuntimeError(
            f"Reading {path} needs PyYAML; install it or use a .json file"
        )
    return Settings.from_sections(yaml.safe_load(text))


def _required(section: Any, name: str) -> Any:
    if not isinstance(section, Mapping) or section.get(name) is None:
        raise KeyError(f"The settings lack {name!r}")
    return section[name]


def _as_tuple(value: str | list[str]) -> tuple[str, ...]:
    return (value,) if isinstance(value, str) else tuple(value)
