"""Tests that the shared assert_same_rows helper detects mismatched rows."""

import pytest

from tests.support.tables import assert_same_rows


def test_assert_same_rows_ignores_row_order_and_rounding_error():
    assert_same_rows([{"a": [0.1 + 0.2]}, {"a": None}], [{"a": None}, {"a": [0.3]}])


@pytest.mark.parametrize(
    "other",
    [
        [],
        [("a", 1.0)] * 2,
        [("a", 1.00001)],
        [("a", None)],
        [("A", 1.0)],
        [("a", float("nan"))],
    ],
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
