"""Pipeline configuration: input and output locations, keyed by dataset name."""

import os
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, fields
from pathlib import Path
from typing import Any, Self

import yaml

from lodgewatch.schemas import DATASETS
from lodgewatch.sources import files
from lodgewatch.sources.tables import table_path


class ConfigError(ValueError):
    """Raised when the configuration is unreadable, incomplete or inconsistent."""


@dataclass(frozen=True)
class DatasetConfig:
    """A dataset's bronze folder, its silver table, and the web addresses or storage paths of its feed files."""

    bronze: str
    silver: str
    urls: tuple[str, ...] = ()


@dataclass(frozen=True)
class AddressServiceConfig:
    """Settings for the paid geocoding service. `key_variable` names the environment variable holding the API key."""

    endpoint: str
    key_variable: str
    reply_log: str
    daily_quota: int
    requests_per_second: float = 50.0

    def __post_init__(self) -> None:
        for name in ("daily_quota", "requests_per_second"):
            value = getattr(self, name)
            if not isinstance(value, int | float) or value <= 0:
                raise ConfigError(f"{name} must be a number above zero.")

    def read_key(self) -> str:
        """Read the API key from the environment, so it never has to be stored in a configuration file."""
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise ConfigError(
                f"The environment variable {self.key_variable} must hold the address service's key."
            )
        return api_key


@dataclass(frozen=True)
class PipelineConfig:
    """Settings for an end-to-end run from feed files to silver, validated on construction.

    Files come from the `feed_files` table, the datasets' `urls`, or both. Addresses come from either the
    `address_points` table or the `address_service`. A `strict` run fails before any write if a file is invalid or a
    dataset has no files; a non-strict run quarantines invalid files and loads the rest.
    """

    datasets: Mapping[str, DatasetConfig]
    rejected_files: str
    feed_files: str | None = None
    address_points: str | None = None
    address_service: AddressServiceConfig | None = None
    silver_format: str = "parquet"
    single_file: bool = False
    strict: bool = True

    def __post_init__(self) -> None:
        if set(self.datasets) != set(DATASETS):
            raise ConfigError(
                f"datasets must be exactly {', '.join(DATASETS)}; found: {', '.join(self.datasets)}"
            )
        if not self.feed_files and not all(
            dataset.urls for dataset in self.datasets.values()
        ):
            raise ConfigError("Give feed_files, or urls for every dataset.")
        if bool(self.address_points) == bool(self.address_service):
            raise ConfigError("Give either address_points or address_service.")
        self._check_paths()

    def _check_paths(self) -> None:
        """Reject output paths that are empty or that equal or contain another path, since outputs are overwritten."""
        outputs = [self.rejected_files]
        inputs = [
            self.feed_files,
            self.address_points,
            self.address_service and self.address_service.reply_log,
        ]
        for dataset in self.datasets.values():
            outputs += [dataset.bronze, dataset.silver]
            inputs += dataset.urls
        if not all(outputs):
            raise ConfigError("An output path is empty.")
        for index, output in enumerate(outputs):
            for other_path in filter(
                None, outputs[:index] + outputs[index + 1 :] + inputs
            ):
                if files.join(other_path, "").startswith(files.join(output, "")):
                    raise ConfigError(
                        f"Overwriting {output} would destroy {other_path}."
                    )

    @property
    def file_count(self) -> int | None:
        """Number of files to write per output, or None to let Spark decide."""
        return 1 if self.single_file else None

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> Self:
        """Build a configuration from nested dictionaries keyed by field name."""
        settings = _validate_section(cls, settings, "the configuration")
        if not isinstance(settings["datasets"], Mapping):
            raise ConfigError("datasets must be a mapping.")
        datasets = {}
        for name, section in settings["datasets"].items():
            section = _validate_section(DatasetConfig, section, f"dataset {name}")
            urls = section.pop("urls", None) or ()
            datasets[name] = DatasetConfig(
                **section, urls=(urls,) if isinstance(urls, str) else tuple(urls)
            )
        if service := settings.get("address_service"):
            service = AddressServiceConfig(
                **_validate_section(AddressServiceConfig, service, "address_service")
            )
        return cls(**{**settings, "datasets": datasets, "address_service": service})

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a configuration from a YAML or JSON file."""
        try:
            return cls.from_mapping(
                yaml.safe_load(Path(path).read_text(encoding="utf-8"))
            )
        except (OSError, yaml.YAMLError) as error:
            raise ConfigError(
                f"Cannot read the configuration {path}: {error}"
            ) from error

    @classmethod
    def for_folders(cls, data_dir: str, output_dir: str, **options: Any) -> Self:
        """Configure the default layout: input tables in `data_dir` and one directory per layer in `output_dir`."""
        return cls(
            datasets={
                name: DatasetConfig(
                    files.join(output_dir, "bronze", name),
                    files.join(output_dir, "silver", name),
                )
                for name in DATASETS
            },
            rejected_files=files.join(output_dir, "rejected_files"),
            feed_files=table_path(data_dir, "feed_files"),
            address_points=table_path(data_dir, "address_points"),
            **options,
        )


def _validate_section(schema: type, section: Any, section_name: str) -> dict[str, Any]:
    """Check `section` for missing required fields and unknown fields against dataclass `schema`, and return a copy."""
    if not isinstance(section, Mapping):
        raise ConfigError(f"Expected a mapping for {section_name}.")
    missing = [
        field.name
        for field in fields(schema)
        if field.default is MISSING and section.get(field.name) is None
    ]
    if missing:
        raise ConfigError(f"Missing from {section_name}: {', '.join(missing)}")
    unknown = sorted(map(str, set(section) - {field.name for field in fields(schema)}))
    if unknown:
        raise ConfigError(f"Unknown in {section_name}: {', '.join(unknown)}")
    return dict(section)
