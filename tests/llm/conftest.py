from __future__ import annotations

from collections.abc import Iterator

import pytest

from tests.support import scalable_plans_only


@pytest.fixture(autouse=True)
def checked_plans() -> Iterator[None]:
    with scalable_plans_only():
        yield
