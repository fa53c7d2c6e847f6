"""Test suite for the library. Enables pytest assertion rewriting for the shared assertion helpers."""

import pytest

pytest.register_assert_rewrite("tests.model_expectations")
