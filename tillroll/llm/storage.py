"""Intermediate tables, written once to the folder that all executors share."""

from tillroll.sources.storage import written_once

__all__ = ["written_once"]
