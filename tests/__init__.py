"""Test suite for loanloom."""

import pytest

pytest.register_assert_rewrite("tests.support")
