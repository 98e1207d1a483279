"""Fault injection helpers that simulate a node failure at a chosen step of a job."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest.mock import patch


class Stopped(Exception):
    """Raised by tests to simulate a job failure."""


def stopped_at(owner: object, name: str) -> AbstractContextManager:
    """Temporarily patch a function to raise :class:`Stopped` instead of running."""
    return patch.object(owner, name, side_effect=Stopped)


def stopped_after(owner: object, name: str) -> AbstractContextManager:
    """Temporarily patch a function to run normally and then raise :class:`Stopped`."""
    original = getattr(owner, name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise Stopped

    return patch.object(owner, name, call_then_raise)
