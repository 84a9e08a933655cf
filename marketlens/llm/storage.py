"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from marketlens.session import stored

__all__ = ["stored"]
