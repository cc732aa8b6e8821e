"""Library tests. All marketplaces, people and places in the test data are fictional."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
