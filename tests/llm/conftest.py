from __future__ import annotations

import pytest


@pytest.fixture
def folder(spark):
    """A new folder for what one test writes."""
    from encore.session import fresh_work_dir

    return fresh_work_dir(spark, "test")
