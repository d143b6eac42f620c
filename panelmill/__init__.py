"""Spark jobs that clean, aggregate, rank and publish panels: tables with one value per entity and period."""

from panelmill.errors import CheckFailed, HeaderError, StepFailed
from panelmill.spec import PanelSpec

__all__ = ["CheckFailed", "HeaderError", "PanelSpec", "StepFailed"]
