"""Fixtures for the sample tables, the tokenizer and a session with the library on its executors."""

import pytest
from hypothesis import HealthCheck, settings

from pricedock.llm.queries import load_text_encoder
from pricedock.llm.tokenizing import TextEncoder
from pricedock.session import ship_library

# Hypothesis examples run alongside a busy JVM, so timing checks are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(spark):
    ship_library(spark)
    return spark


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def encoder() -> TextEncoder:
    return load_text_encoder()
