import os
import random
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

# Use deterministic examples and disable timing checks so results don't depend on machine load.
settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(0)


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(autouse=True)
def joins_as_on_large_tables(configure) -> None:
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
