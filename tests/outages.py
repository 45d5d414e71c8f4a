"""Fault injection helpers that simulate storage failures in tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from checklake.sources.catalog import CatalogTables


@contextmanager
def failing(
    target, name: str, should_fail: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method or function to raise OSError on calls that match `should_fail`."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if should_fail(*args):
            raise OSError("storage unreachable")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, name, wrapper)
        yield


@contextmanager
def lines_unreachable(layer: str) -> Iterator[None]:
    """Simulate a partial write to a layer: `guest_checks` is written, but `detail_lines` fails."""

    def is_detail_lines(tables: CatalogTables, name: str, *_) -> bool:
        return tables.database.endswith(layer) and name == "detail_lines"

    with failing(CatalogTables, "replace", is_detail_lines), failing(
        CatalogTables, "take_in", is_detail_lines
    ):
        yield
