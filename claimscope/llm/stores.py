"""Intermediate tables in the shared work folder."""

from claimscope.session import stored

__all__ = ["stored"]
