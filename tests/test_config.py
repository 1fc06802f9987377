"""Tests that incomplete or unsafe pipeline configurations are rejected."""

from pathlib import Path

import pytest
import yaml

from lodgewatch.config import AddressServiceConfig, ConfigError, PipelineConfig

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "pipeline.yaml"
SETTINGS = yaml.safe_load(EXAMPLE_CONFIG_PATH.read_text())
SERVICE_SETTINGS = {
    "endpoint": "https://geocoder.example",
    "key_variable": "MADE_UP_KEY",
    "reply_log": "/log",
    "daily_quota": 9,
}


def override_crimes_config(**dataset_config: str) -> dict:
    return {"datasets": SETTINGS["datasets"] | {"crimes": dataset_config}}


def test_example_config_is_valid():
    config = PipelineConfig.from_file(str(EXAMPLE_CONFIG_PATH))
    assert [len(dataset.urls) for dataset in config.datasets.values()] == [1, 2, 1]
    assert config.file_count is None


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"rejected_files": None}, "Missing from the configuration: rejected_files"),
        ({"single_files": True}, "Unknown in the configuration: single_files"),
        ({"datasets": ["crimes"]}, "must be a mapping"),
        ({"datasets": {}}, "must be exactly listings, crimes, comments"),
        (
            override_crimes_config(urls="/in", bronze="/b"),
            "Missing from dataset crimes: silver",
        ),
        (override_crimes_config(bronze="/b", silver="/s"), "urls for every dataset"),
        (override_crimes_config(urls="/in", bronze="", silver="/s"), "path is empty"),
        (
            override_crimes_config(urls="/in", bronze="/b", silver="/b/"),
            "would destroy",
        ),
        (
            override_crimes_config(urls="/b/landed.csv", bronze="/b", silver="/s"),
            "would destroy /b/landed.csv",
        ),
        ({"address_points": None}, "either address_points or address_service"),
        (
            {"address_service": SERVICE_SETTINGS},
            "either address_points or address_service",
        ),
        (
            {
                "address_points": None,
                "address_service": SERVICE_SETTINGS | {"daily_quota": 0},
            },
            "daily_quota must be a number",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(change, message):
    with pytest.raises(ConfigError, match=message):
        PipelineConfig.from_mapping(SETTINGS | change)


@pytest.mark.parametrize("text", ["datasets: [", "", "just text"])
def test_rejects_malformed_or_empty_config_file(tmp_path, text):
    (tmp_path / "pipeline.yaml").write_text(text)
    with pytest.raises(ConfigError):
        PipelineConfig.from_file(str(tmp_path / "pipeline.yaml"))


def test_reads_api_key_from_environment(monkeypatch):
    service_config = AddressServiceConfig(**SERVICE_SETTINGS)
    with pytest.raises(ConfigError, match="MADE_UP_KEY"):
        service_config.read_key()
    # Dummy API key, not a real credential.
    monkeypatch.setenv("MADE_UP_KEY", "not-a-key")
    assert service_config.read_key() == "not-a-key"
